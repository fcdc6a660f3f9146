"""Keyed results maintained batch by batch, without rewriting the whole table.

Each micro-batch writes only the rows of the keys it changed, into
``<dir>/updates/batch=<id>``, together with the list of changed keys in
``<dir>/keys/batch=<id>``.  A write is replaced when its batch is replayed, so
replays are harmless.  The current table is, for each key, the rows written
by the latest batch that changed the key.  NULL is a key value like any
other.

Every ``COMPACT_EVERY`` batches the current table is written as a snapshot
``<dir>/snapshot/batch=<id>``; readers start from the newest finished
snapshot and only look at later updates, so reading stays proportional to
the table plus the recent batches, not to the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from botrecon.sources.store import is_complete, list_subdirs


COMPACT_EVERY = 16


def _batches(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in list_subdirs(spark, folder) if n.startswith("batch="))


def write_batch(
    rows: DataFrame, keys: DataFrame, base: str, batch_id: int, schema: StructType | None = None,
    key_cols: list[str] | None = None,
) -> None:
    """Store one batch's rows and changed keys (idempotent per batch id); compact now and then."""
    rows.write.mode("overwrite").parquet(f"{base}/updates/batch={batch_id}")
    keys.write.mode("overwrite").parquet(f"{base}/keys/batch={batch_id}")
    spark = rows.sparkSession
    if schema is not None and key_cols is not None:
        since = [b for b in _batches(spark, f"{base}/keys") if b > _snapshot(spark, base)]
        if len(since) >= COMPACT_EVERY:
            current(spark, base, schema, key_cols).write.mode("overwrite").parquet(f"{base}/snapshot/batch={batch_id}")


def _snapshot(spark: SparkSession, base: str) -> int:
    """Batch id of the newest finished snapshot, -1 when there is none."""
    done = [b for b in _batches(spark, f"{base}/snapshot") if is_complete(spark, f"{base}/snapshot/batch={b}")]
    return max(done) if done else -1


def current(spark: SparkSession, base: str, schema: StructType, key_cols: list[str]) -> DataFrame:
    """The current rows: for every key, those of the latest batch that changed it."""
    snap = _snapshot(spark, base)
    batches = [b for b in _batches(spark, f"{base}/keys") if b > snap]
    base_rows = spark.read.schema(schema).parquet(f"{base}/snapshot/batch={snap}") if snap >= 0 else None
    if not batches:
        return base_rows if base_rows is not None else spark.createDataFrame([], schema)
    key_schema = StructType([*[schema[c] for c in key_cols], StructField("batch", LongType(), True)])
    row_schema = StructType([*schema.fields, StructField("batch", LongType(), True)])
    keys = spark.read.schema(key_schema).option("basePath", f"{base}/keys").parquet(
        *[f"{base}/keys/batch={b}" for b in batches]
    )
    latest = keys.groupBy(*key_cols).agg(F.max("batch").alias("_latest"))
    rows = spark.read.schema(row_schema).option("basePath", f"{base}/updates").parquet(
        *[f"{base}/updates/batch={b}" for b in batches]
    )
    cond = rows["batch"] == latest["_latest"]
    for c in key_cols:
        cond = cond & rows[c].eqNullSafe(latest[c])
    recent = rows.join(latest, cond, "left_semi").select(*schema.fieldNames())
    if base_rows is None:
        return recent
    kept = None
    for c in key_cols:
        e = base_rows[c].eqNullSafe(latest[c])
        kept = e if kept is None else kept & e
    return base_rows.join(latest, kept, "left_anti").select(*schema.fieldNames()).unionByName(recent)
