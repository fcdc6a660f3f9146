"""Distinct record requests maintained from a stream of work lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from botrecon.plans.items import records_items
from botrecon.plans.profiles import Profile

ITEM_KEY = ["invoice", "file_date", "payer", "process"]


def work_items_stream(lines: DataFrame, profile: Profile, period: str) -> DataFrame:
    """Streaming records items; each distinct item is emitted once however often its lines arrive.

    The deduplication state holds one entry per distinct item of the period.
    """
    return records_items(lines, profile, period).dropDuplicates(ITEM_KEY)


def start_work_items(lines: DataFrame, profile: Profile, period: str, sink: str, checkpoint: str) -> StreamingQuery:
    return (
        work_items_stream(lines, profile, period).writeStream.format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
