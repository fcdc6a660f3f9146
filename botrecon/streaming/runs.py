"""Run report deduplicated as it streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botrecon.functions.dates import parse_run_time

RAW_COLUMNS = ["invoice", "reason", "bot_name", "retrieval_status", "retrieval_description", "request_time", "modified_time"]


def bot_runs_dedup_stream(runs: DataFrame) -> DataFrame:
    """Drop rows repeating an earlier row in all seven raw columns, then type the times."""
    d = runs.dropDuplicates(RAW_COLUMNS)
    return d.select(
        "invoice", "reason", "bot_name", "retrieval_status", "retrieval_description",
        F.col("request_time").alias("request_text"), F.col("modified_time").alias("modified_text"),
        parse_run_time("request_time").alias("request_time"), parse_run_time("modified_time").alias("modified_time"),
    ).withColumns({"request_date": F.to_date("request_time"), "modified_date": F.to_date("modified_time")})


def start_bot_runs_dedup(runs: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return (
        bot_runs_dedup_stream(runs).writeStream.format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
