"""Stage tables: one Parquet directory per table, profile and period.

Every stage of the audit (work items, artifact counts, runs, the joined
evidence and the labelled summary) is stored under
``<store>/<table>/profile=<profile>/period=<yyyy-MM>/``.  Every write goes to a
directory of its own there, and the newest one with a ``_SUCCESS`` marker is the
stage.  So results handed out earlier stay readable after a rerun, and a write
that was interrupted leaves the stage before it in place.  Replaced runs are
kept until the owner of the store deletes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SUCCESS = "_SUCCESS"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit store location")
    return value.rstrip("/")


def store_root(spark: SparkSession, data_root: str, store: str | None = None) -> str:
    """Where stage tables of a data root live: ``store`` if given, else under the shared folder."""
    if store:
        return store.rstrip("/")
    digest = hashlib.sha1(data_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/botrecon-store/{digest}"


def stage_path(root: str, table: str, profile: str, period: str) -> str:
    return f"{root}/{table}/profile={profile}/period={period}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the directory holds a finished write."""
    hpath, fs = _fs(spark, f"{path}/{SUCCESS}")
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate subdirectories; empty when the folder is missing."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def finished_run(spark: SparkSession, path: str) -> str | None:
    """The directory of a stage's newest finished write, None without one."""
    runs = [f"{path}/{n}" for n in list_subdirs(spark, path) if n.startswith("run=")]
    return next((r for r in reversed(runs) if is_complete(spark, r)), None)


def new_run() -> str:
    """A name for a write's directory; later ones sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Replace a stage by a new run and return the stored rows read back.

    Reading back cuts the lineage: later stages start from the stored files
    instead of recomputing the plan, and a lost executor costs one re-read.
    """
    run = f"{path}/run={new_run()}"
    df.write.parquet(run)
    return df.sparkSession.read.schema(df.schema).parquet(run)


def write_periods(df: DataFrame, table_dir: str, periods: list[str]) -> None:
    """Replace the stages of several periods of one profile's table by one write, each row written once.

    The rows' ``period`` column picks the stage.  Large periods are spread over many
    tasks and small ones are written by one.  A stage counts as finished only
    after the whole write; a listed period without rows becomes an empty stage.
    Only one such write to a table may run at a time.
    """
    run = new_run()
    dealt = df.withColumn("run", F.lit(run)).hint("rebalance", "period")
    dealt.write.mode("append").partitionBy("period", "run").parquet(table_dir)
    for period in periods:
        marker, fs = _fs(df.sparkSession, f"{table_dir}/period={period}/run={run}/{SUCCESS}")
        fs.create(marker).close()


def reuse_or_build(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    build: Callable[[], DataFrame],
    reuse: bool = False,
    refresh: bool = False,
) -> DataFrame:
    """Return a finished stored stage when reuse is allowed, else build and store it."""
    if reuse and not refresh and (run := finished_run(spark, path)):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(run)
    return write_stage(build(), path)


def read_periods(spark: SparkSession, table_dir: str, schema: StructType, periods: list[str] | None = None) -> DataFrame:
    """Read the newest finished run of each period of one profile's table, with a ``period`` column.

    Unfinished runs (no ``_SUCCESS``) are skipped, so rows of an interrupted
    write never show up.
    """
    names = [n for n in list_subdirs(spark, table_dir) if n.startswith("period=")]
    if periods is not None:
        names = [n for n in names if n.split("=", 1)[1] in periods]
    done = [run for n in names if (run := finished_run(spark, f"{table_dir}/{n}"))]
    full = StructType([*schema.fields, StructField("period", StringType(), True)])
    if not done:
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", table_dir).parquet(*done)
    return df.select("period", *[c for c in schema.fieldNames()])
