"""The records evidence table kept current while all four raw inputs stream in.

Every join of the evidence table is on the invoice key, so the rows of one
invoice depend only on that invoice's lines, runs, postings and files.  Raw rows
are typed as they stream in, and those that can't count for the profile and
period go no further.  Each micro-batch then:

1. stores its prepared rows by table and by a hash bucket of the invoice key
   (idempotent per batch id);
2. collects the buckets it touched (at most ``BUCKETS`` small integers) and
   finds the invoice keys it touched (a DataFrame, never collected);
3. recomputes the evidence of the touched keys from the stored rows, reading
   only the touched buckets, with the same plans as the batch job;
4. stores those rows as keyed updates.

The current table replaces an item's earlier rows as soon as its run,
posting or files arrive, and late rows are handled the same way as early ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botrecon.operators.artifacts import count_artifacts
from botrecon.plans.artifacts import counted_files
from botrecon.plans.items import distinct_requests, request_lines
from botrecon.plans.postings import prepare_postings
from botrecon.plans.profiles import Profile
from botrecon.plans.reconcile import reconcile
from botrecon.plans.runs import prepare_bot_runs
from botrecon.schemas import RECORDS_EVIDENCE
from botrecon.streaming import keyed

RAW_TABLES = ["work_lines", "bot_runs", "postings", "artifacts"]
BUCKETS = 64


def prepared_streams(
    streams: dict[str, DataFrame], lookups: dict[str, DataFrame], profile: Profile, allowed: list[str], period: str
) -> dict[str, DataFrame]:
    """The rows of each raw stream that count for the profile and period, typed and with their invoice key."""
    return {
        "work_lines": request_lines(streams["work_lines"], profile, period),
        "bot_runs": prepare_bot_runs(streams["bot_runs"], profile, period),
        "postings": prepare_postings(streams["postings"], lookups["codes"], allowed, period).select("invoice", "post_date", "code", "code_desc"),
        "artifacts": counted_files(streams["artifacts"], profile, period).select("invoice", "file_date", "process", "file_type"),
    }


def envelope(prepared: dict[str, DataFrame]) -> DataFrame:
    """One stream carrying the prepared rows of all four tables, with their table and bucket."""
    bucket = F.pmod(F.xxhash64("invoice"), F.lit(BUCKETS)).cast("int")
    parts = [prepared[t].select("*", F.lit(t).alias("table"), bucket.alias("bucket")) for t in RAW_TABLES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def evidence_for_keys(rows: DataFrame, keys: DataFrame, columns: dict[str, list[str]], profile: Profile) -> DataFrame:
    """Evidence of the invoices in ``keys``, recomputed from the stored rows of all tables."""

    def only_keys(t: str) -> DataFrame:
        own = rows.where(F.col("table") == t).select(*columns[t])
        return own.join(keys, own["invoice"].eqNullSafe(keys["_k"]), "left_semi")

    items = distinct_requests(only_keys("work_lines"), profile)
    return reconcile(items, only_keys("bot_runs"), only_keys("postings"), count_artifacts(only_keys("artifacts")), "window")


def start_evidence(
    streams: dict[str, DataFrame], lookups: dict[str, DataFrame], profile: Profile, allowed: list[str],
    period: str, base: str, checkpoint: str,
) -> StreamingQuery:
    """Start the evidence stream; the current table is read with :func:`current_evidence`."""
    prepared = prepared_streams(streams, lookups, profile, allowed, period)
    columns = {t: df.columns for t, df in prepared.items()}
    rows = envelope(prepared)
    # Stored rows are read in the caller's session: that of a running stream plans without adaptive execution.
    spark, folder = rows.sparkSession, f"{base}/prepared"
    schema = rows.schema.add("batch", "long")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.repartition("table", "bucket").write.mode("overwrite").partitionBy("table", "bucket").parquet(f"{folder}/batch={batch_id}")
        stored = spark.read.schema(schema).parquet(folder)
        new = stored.where(F.col("batch") == batch_id)
        buckets = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        keys = new.select(F.col("invoice").alias("_k")).distinct()
        found = evidence_for_keys(stored.where(F.col("bucket").isin(buckets)), keys, columns, profile)
        keyed.write_batch(found, keys.withColumnRenamed("_k", "invoice"), f"{base}/evidence", batch_id, RECORDS_EVIDENCE, ["invoice"])

    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).trigger(availableNow=True).start()


def current_evidence(spark: SparkSession, base: str) -> DataFrame:
    return keyed.current(spark, f"{base}/evidence", RECORDS_EVIDENCE, ["invoice"])
