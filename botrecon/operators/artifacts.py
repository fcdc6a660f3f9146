"""Artifact listing: which listed files count, their fields, and counts per group.

A listing is a DataFrame of ``path, size_bytes, modified_time`` rows, either a
stored inventory of the output folders or the result of :mod:`botrecon.sources.folders`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botrecon.functions.dates import folder_date_from_path
from botrecon.functions.paths import (
    ACK,
    FORM_LETTER,
    PROOF,
    artifact_type,
    file_name_of,
    invoice_from_path,
    month_prefix,
    slash_path,
)
from botrecon.plans.profiles import Source, literal_table


def month_folder(artifact_folder: str, period: str) -> str:
    """``<artifact_folder><yyyy>/<MM yyyy>/`` of a period ``yyyy-MM``."""
    year, month = period.split("-")
    return f"{artifact_folder}{year}/{month} {year}/"


def month_folders(spark: SparkSession, sources: list[Source], periods: list[str]) -> DataFrame:
    """``(_month_dir, process, period)`` for every process and period: a configuration-sized table."""
    rows = [(month_folder(s.artifact_folder, p), s.process, p) for s in sources for p in periods]
    return literal_table(spark, rows, ["_month_dir", "process", "period"])


def select_listed_files(listing: DataFrame, sources: list[Source], period: str | list[str]) -> DataFrame:
    """Listed files that count as a process's output for the period(s).

    A file counts when, with ``\\`` read as ``/``, it sits exactly three levels
    below a process's month folder and its name does not start with a dot.
    The month folder is cut from the path once and matched against the
    process month folders, a table as small as the configuration, by a
    broadcast hash join: no shuffle of the listing.  With several periods the
    result carries a ``period`` column.
    """
    periods = [period] if isinstance(period, str) else list(period)
    folders = F.broadcast(month_folders(listing.sparkSession, sources, periods))
    norm = slash_path("path")
    listed = listing.select(
        "path", "size_bytes", month_prefix(norm).alias("_month_dir"), F.substring_index(norm, "/", -1).alias("_name")
    )
    out = listed.join(folders, "_month_dir", "inner").where(~F.col("_name").startswith("."))
    cols = ["path", "size_bytes", "process"] + ([] if isinstance(period, str) else ["period"])
    return out.select(*cols)


def artifact_fields(files: DataFrame) -> DataFrame:
    """Add file name, invoice, folder date and document type derived from each path."""
    return files.withColumns(
        {
            "file_name": file_name_of("path"),
            "invoice": invoice_from_path("path"),
            "file_date": folder_date_from_path("path"),
            "file_type": artifact_type("path"),
        }
    )


def count_artifacts(files: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Files per (invoice, file_date, process), one count column per document type.

    The three counts are always present and zero when a type is absent, even
    if that type never occurs in the period.  Map-side partial aggregation
    keeps the shuffle at one row per group and task.
    """
    t = F.col("file_type")
    return files.groupBy(*(scope or []), "invoice", "file_date", "process").agg(
        F.count_if(t == ACK).cast("bigint").alias("ack"),
        F.count_if(t == FORM_LETTER).cast("bigint").alias("form_letter"),
        F.count_if(t == PROOF).cast("bigint").alias("records"),
    )
