"""Postings matched to the runs they fall inside, with both sides streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botrecon.plans.postings import typed_postings
from botrecon.plans.profiles import Profile
from botrecon.plans.runs import prepare_bot_runs
from botrecon.functions.dates import in_period_or_null
from botrecon.operators.filters import filter_codes

MATCH_COLUMNS = ["invoice", "bot_name", "request_time", "modified_time", "line_id", "post_date", "code"]


def run_posting_matches_stream(
    runs: DataFrame, postings: DataFrame, allowed: list[str], profile: Profile, period: str
) -> DataFrame:
    """Stream-stream join of prepared runs and postings on invoice and day inside the run.

    Each run is expanded into the days it covers, so the join is an equality
    join on ``(invoice, day)`` and both state stores are keyed by it; repeated
    run rows give repeated matches.
    """
    r = prepare_bot_runs(runs, profile, period).where(
        F.col("invoice").isNotNull() & (F.col("request_date") <= F.col("modified_date"))
    )
    r = r.select(
        F.col("invoice").alias("_r_inv"), "bot_name", "request_time", "modified_time",
        F.explode(F.sequence("request_date", "modified_date")).alias("_day"),
    )
    p = typed_postings(filter_codes(postings, allowed)).where(in_period_or_null("post_date", period))
    p = p.where(F.col("invoice").isNotNull()).select("invoice", "line_id", "post_date", "code")
    j = r.join(p, (r["_r_inv"] == p["invoice"]) & (r["_day"] == p["post_date"]), "inner")
    return j.select(*MATCH_COLUMNS)


def start_matches(df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
