"""From raw files to a data root that every other job reads."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from botrecon.jobs.audit import audit_summary_records
from botrecon.jobs.common import DEFAULT_PERIOD, RECORDS_PROFILE
from botrecon.operators.artifacts import select_listed_files
from botrecon.plans.profiles import load_sources
from botrecon.schemas import ARTIFACTS, INPUTS
from botrecon.sources.folders import list_outputs
from botrecon.sources.raw_files import decode_files, input_tables, typed_rows
from botrecon.sources.store import store_root
from botrecon.sources.tables import read_table, table_path

# Tables that people keep by hand or by labelling; no raw file holds them.
KEPT_TABLES = ("sources", "profile_codes", "payer_tools", "training")


def write_input_tables(rows: DataFrame, target: str, kept_root: str, listing: DataFrame | None = None) -> str:
    """Write the input tables of decoded rows, with all others that an audit needs, as a data root at ``target``.

    ``listing`` holds the files that the bots left; without one the root has an
    empty listing.  The ``KEPT_TABLES`` are copied from ``kept_root``.  The
    tables are independent of each other and written as concurrent Spark jobs.
    """
    spark = rows.sparkSession
    tables = input_tables(rows) | {name: read_table(spark, kept_root, name) for name in KEPT_TABLES}
    tables["artifacts"] = spark.createDataFrame([], ARTIFACTS) if listing is None else listing

    def write(name: str) -> None:
        tables[name].select(*INPUTS[name].fieldNames()).write.parquet(table_path(target, name))

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, tables))
    return target


def ingest(spark: SparkSession, files: DataFrame, root: str, listing: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Decode raw files once, store their rows, and write the input tables from them.

    Returns the decoded rows and the new data root.  Every run writes to a
    folder of its own below the stage store of ``root``.
    """
    base = f"{store_root(spark, root)}/ingested/{uuid.uuid4().hex}"
    decode_files(files).write.partitionBy("kind").parquet(f"{base}/rows")
    rows = spark.read.schema(decode_files(files).schema).parquet(f"{base}/rows")
    return rows, write_input_tables(rows, f"{base}/tables", root, listing)


def ingest_exports(spark: SparkSession, root: str) -> DataFrame:
    """Decode the raw files of ``exports`` into input tables; returns every decoded row with its file and row number."""
    rows, _ = ingest(spark, spark.read.parquet(table_path(root, "exports")), root)
    return typed_rows(rows)


def list_output_files(spark: SparkSession, root: str, periods: list[str], mounts: dict[str, str] | None = None) -> DataFrame:
    """Walk every source's output folders and keep the files that count for a process and period."""
    sources = load_sources(read_table(spark, root, "sources"))
    found = select_listed_files(list_outputs(spark, sources, periods, mounts), sources, periods)
    return found.select("path", "process", "period", "size_bytes")


def audit_raw_files(
    spark: SparkSession, files: DataFrame, root: str, period: str = DEFAULT_PERIOD, mounts: dict[str, str] | None = None
) -> DataFrame:
    """A month's whole records audit from raw files and output folders to the labelled summary.

    Decodes ``files``, walks the records profile's output folders of the period,
    writes both as a new data root, and runs the audit on it.  ``root`` gives the
    configuration and the labelled rows only.
    """
    sources = [s for s in load_sources(read_table(spark, root, "sources")) if s.profile == RECORDS_PROFILE]
    _, target = ingest(spark, files, root, list_outputs(spark, sources, [period], mounts))
    return audit_summary_records(spark, target, period)
