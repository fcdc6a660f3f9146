"""Denied procedure-code lists per invoice and work date.

The list keeps file order (``source_file`` then ``row_no``) and repeats.  It is
built in two aggregation steps so that no task ever holds a whole hot group:
first one partial list per (group, file), whose size is bounded by one work
file, then the ordered concatenation of those partial lists, one element per
file.  A very common invoice (a placeholder typed on a tenth of all lines)
therefore costs one small element per file, not one array of all its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["invoice", "file_date"]


def denied_code_lists(lines: DataFrame) -> DataFrame:
    """Per (invoice, file_date): ``denied_list`` of non-NULL CPTs joined by ``', '`` and ``n_lines``.

    ``lines`` carries invoice (the key), file_date, source_file, row_no, cpt.
    NULL invoice or date form their own groups; a group without any CPT
    gets a NULL list.
    """
    per_file = lines.groupBy(*GROUP, "source_file").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("cpt").isNotNull(), F.struct("row_no", "work_folder", "cpt")))
        ).alias("_cpts"),
        F.count(F.lit(1)).alias("_n"),
    )
    per_file = per_file.select(
        *GROUP,
        "_n",
        F.struct(
            F.col("source_file"),
            F.array_join(F.transform("_cpts", lambda x: x["cpt"]), ", ").alias("part"),
            (F.size("_cpts") > 0).alias("has"),
        ).alias("_p"),
    )
    groups = per_file.groupBy(*GROUP).agg(
        F.array_sort(F.collect_list("_p")).alias("_parts"),
        F.sum("_n").cast("bigint").alias("n_lines"),
    )
    parts = F.transform(F.filter("_parts", lambda p: p["has"]), lambda p: p["part"])
    return groups.select(
        *GROUP,
        F.when(F.size(parts) > 0, F.array_join(parts, ", ")).alias("denied_list"),
        "n_lines",
    )


def attach_denied_list(lines: DataFrame, lists: DataFrame) -> DataFrame:
    """Give every line its group's list; NULL keys match NULL keys (they are one group)."""
    l = lists.select(F.col("invoice").alias("_g_inv"), F.col("file_date").alias("_g_date"), "denied_list")
    cond = lines["invoice"].eqNullSafe(F.col("_g_inv")) & lines["file_date"].eqNullSafe(F.col("_g_date"))
    return lines.join(l, cond, "left").drop("_g_inv", "_g_date")
