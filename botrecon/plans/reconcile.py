"""The evidence table: items joined to runs, postings and file counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botrecon.functions.dates import period_of
from botrecon.operators.matching import join_counts, match_evidence
from botrecon.schemas import BUNDLING_EVIDENCE_COLUMNS, RECORDS_EVIDENCE_COLUMNS


def reconcile(
    items: DataFrame, runs: DataFrame, postings: DataFrame, counts: DataFrame, mode: str
) -> DataFrame:
    """One row per item x matching run x matching posting, with the item's file counts.

    Output columns follow the item layout: records items give the records
    evidence columns, bundling items (with ``cpt_list`` and ``denied_list``)
    the bundling ones; ``mode='invoice'`` adds ``in_window``.
    """
    cols = BUNDLING_EVIDENCE_COLUMNS if "denied_list" in items.columns else RECORDS_EVIDENCE_COLUMNS
    if mode == "invoice":
        cols = [*cols, "in_window"]
    joined = join_counts(match_evidence(items, runs, postings, mode), counts)
    return joined.select(*cols)


def reconcile_periods(items: DataFrame, runs: DataFrame, postings: DataFrame, counts: DataFrame, periods: list[str]) -> DataFrame:
    """The ``window`` evidence of many periods at once, led by a ``period`` column.

    Items, runs and postings are those dated in the periods, and counts carry
    the ``period`` of their month folder.  An item meets only runs of its own day,
    and a run only postings of its own month, so dates alone keep the periods apart.
    Files count only where their date folder lies in its own month's folder.
    Undated items match nothing; they are repeated for every period after the joins.
    """
    own = counts.where(F.col("period") == period_of("file_date")).drop("period")
    rows = reconcile(items, runs.where("request_date IS NOT NULL"), postings.where("post_date IS NOT NULL"), own, "window")
    month = period_of("file_date")
    tags = F.when(month.isNull(), F.array(*[F.lit(p) for p in periods])).otherwise(F.array(month))
    return rows.select(F.explode(tags).alias("period"), *rows.columns)
