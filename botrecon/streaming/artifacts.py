"""Per-invoice file counts kept current while the bots keep dropping files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from botrecon.plans.artifacts import artifact_counts
from botrecon.plans.profiles import Profile
from botrecon.schemas import ARTIFACT_COUNTS
from botrecon.streaming import keyed

COUNT_KEY = ["invoice", "file_date", "process"]


def artifact_counts_stream(listing: DataFrame, profile: Profile, period: str) -> DataFrame:
    """Streaming counts per (invoice, file_date, process); state holds one running total per group."""
    return artifact_counts(listing, profile, period)


def start_artifact_counts(listing: DataFrame, profile: Profile, period: str, base: str, checkpoint: str) -> StreamingQuery:
    """Emit changed groups each micro-batch and store them as keyed updates under ``base``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch, batch.select(*COUNT_KEY), base, batch_id, ARTIFACT_COUNTS, COUNT_KEY)

    return (
        artifact_counts_stream(listing, profile, period).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint).foreachBatch(store).trigger(availableNow=True).start()
    )


def current_counts(spark: SparkSession, base: str) -> DataFrame:
    return keyed.current(spark, base, ARTIFACT_COUNTS, COUNT_KEY)
