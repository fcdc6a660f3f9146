"""Streaming readers of the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from botrecon.schemas import INPUTS


def stream_table(spark: SparkSession, landing_dir: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files of one input table as they land, with its declared schema."""
    return (
        spark.readStream.schema(INPUTS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to process everything present, then stop it."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
