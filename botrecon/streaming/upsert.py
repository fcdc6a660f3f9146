"""File counts kept current by merging batches of newly listed files.

Each batch stores only its own counts, in a folder named by its id, and the
current table is their sum.  So batches may come in any order, and a batch that
was interrupted is simply written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botrecon.schemas import ARTIFACT_COUNTS
from botrecon.sources.store import is_complete, list_subdirs

COUNT_KEY = ["invoice", "file_date", "process"]
COUNTS = ["ack", "form_letter", "records"]


def merge_counts(spark: SparkSession, base: str, batch_id: int, counts: DataFrame) -> bool:
    """Add one batch of counts to the stored table; False when the batch was already merged."""
    folder = f"{base}/counts/batch={batch_id}"
    if is_complete(spark, folder):
        return False
    counts.select(*ARTIFACT_COUNTS.fieldNames()).write.mode("overwrite").parquet(folder)
    return True


def current_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts per key over all finished batches."""
    folders = [f"{base}/counts/{n}" for n in list_subdirs(spark, f"{base}/counts")]
    done = [f for f in folders if is_complete(spark, f)]
    if not done:
        return spark.createDataFrame([], ARTIFACT_COUNTS)
    totals = spark.read.schema(ARTIFACT_COUNTS).parquet(*done).groupBy(*COUNT_KEY)
    return totals.agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS]).select(*ARTIFACT_COUNTS.fieldNames())
