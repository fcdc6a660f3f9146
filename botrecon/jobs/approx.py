"""Approximate monitors for very large periods.

These use Spark's sketch aggregates (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), whose state per group is a fixed
few kilobytes however many rows a group holds, so a hot process or bot costs
no more memory than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botrecon.functions.keys import invoice_key
from botrecon.jobs.common import RECORDS_PROFILE, Audit
from botrecon.jobs.reports import AUDIT_PERIODS, distinct_typed_runs, turnaround_hours
from botrecon.operators.filters import filter_denied
from botrecon.plans.items import scan_work_files

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
TOP_CODES = 20


def approx_invoices_by_process_day(spark: SparkSession, root: str, periods: list[str] | None = None) -> DataFrame:
    """Estimated distinct invoices handed to each records process per work day."""
    a = Audit(spark, root)
    periods = sorted(periods or AUDIT_PERIODS)
    profile = a.profile(RECORDS_PROFILE)
    lines = scan_work_files(a.table("work_lines"), profile, periods).where("file_date IS NOT NULL")
    rows = lines.select("process", "file_date", invoice_key("invoice").alias("invoice"))
    return rows.groupBy("process", "file_date").agg(
        F.approx_count_distinct("invoice", DISTINCT_RSD).cast("bigint").alias("invoices_est")
    )


def approx_turnaround_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of run turnaround hours per bot."""
    runs = distinct_typed_runs(Audit(spark, root).table("bot_runs")).where(
        F.col("request_time").isNotNull() & F.col("modified_time").isNotNull()
    ).withColumn("hours", turnaround_hours())
    q = runs.groupBy("bot_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("bot_name", "runs", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def approx_top_denied_codes(spark: SparkSession, root: str, k: int = TOP_CODES) -> DataFrame:
    """The ``k`` procedure codes most often denied as unbundled, with their line counts.

    Counting per code is an aggregation with map-side combining over a bounded
    key space (five-digit codes), so the counts here are exact and well inside
    the estimate's tolerance; only the ``k`` best rows leave the final sort.
    """
    lines = filter_denied(Audit(spark, root).table("work_lines")).where(F.col("cpt").isNotNull())
    counts = lines.groupBy("cpt").agg(F.count(F.lit(1)).alias("lines_est"))
    top = counts.orderBy(F.col("lines_est").desc(), F.col("cpt").asc()).limit(k)
    w = Window.orderBy(F.col("lines_est").desc(), F.col("cpt").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cpt", "lines_est")
