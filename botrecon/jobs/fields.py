"""Field-level views of the raw inputs: keys, dates, path fields and scans.

These expose, one row per input row or per distinct value, exactly what the
audit derives from each raw column, so the derivations can be inspected and
checked on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botrecon.functions.dates import parse_post_date, period_of
from botrecon.functions.keys import invoice_key, strip_key
from botrecon.jobs.common import DEFAULT_PERIOD, RECORDS_PROFILE, Audit
from botrecon.operators.artifacts import artifact_fields, select_listed_files
from botrecon.operators.denied import attach_denied_list
from botrecon.operators.denied import denied_code_lists as build_denied_lists
from botrecon.operators.filters import UNBUNDLED, filter_denied
from botrecon.plans.items import WORK_FILE_COLUMNS, keyed_lines, scan_work_files, with_file_date
from botrecon.plans.profiles import load_sources
from botrecon.plans.runs import run_times
from botrecon.plans.training import training_rows

WORK_LINE_COLUMNS = ["work_folder", "source_file", "row_no", "invoice", "payer", "cpt", "cpt_list", "reject_list"]


def raw_invoices(a: Audit) -> DataFrame:
    """Every invoice text of work lines, runs and postings (one column ``raw``, repeats kept)."""
    return (
        a.table("work_lines").select(F.col("invoice").alias("raw"))
        .unionByName(a.table("bot_runs").select(F.col("invoice").alias("raw")))
        .unionByName(a.table("postings").select(F.col("invoice").alias("raw")))
    )


def normalized_invoice_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw invoice text with the key every join uses."""
    raw = raw_invoices(Audit(spark, root)).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", invoice_key("raw").alias("invoice"))


def work_file_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date and period of each work file, read from its name, with its row count."""
    files = Audit(spark, root).table("work_lines").groupBy("work_folder", "source_file").agg(
        F.count(F.lit(1)).alias("rows")
    )
    files = with_file_date(files)
    return files.select("work_folder", "source_file", "file_date", period_of("file_date").alias("period"), "rows")


def bot_run_times(spark: SparkSession, root: str) -> DataFrame:
    """Typed request and modified times of every run-report row."""
    return run_times(Audit(spark, root).table("bot_runs"))


def posting_dates(spark: SparkSession, root: str) -> DataFrame:
    """Typed posting date of every posting line."""
    p = Audit(spark, root).table("postings")
    return p.select("line_id", F.col("post_date").alias("post_text"), parse_post_date("post_date").alias("post_date"))


def artifact_path_fields(spark: SparkSession, root: str) -> DataFrame:
    """Invoice, folder date, file name and document type of every listed path."""
    return artifact_fields(Audit(spark, root).table("artifacts").select("path")).select(
        "path", "file_name", "invoice", "file_date", "file_type"
    )


def artifact_listing_scan(
    spark: SparkSession, root: str, profile: str = RECORDS_PROFILE, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Listed files that count as a profile process's output for the period."""
    a = Audit(spark, root)
    p = a.profile(profile)
    return select_listed_files(a.table("artifacts"), list(p.sources), period).select("path", "process", "size_bytes")


def work_file_scan(spark: SparkSession, root: str, profile: str = RECORDS_PROFILE, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The profile's ``*Inbound_*.xls`` work-file rows of the period, with file date and process."""
    a = Audit(spark, root)
    return scan_work_files(a.table("work_lines"), a.profile(profile), period).select(*WORK_FILE_COLUMNS)


def training_scan(spark: SparkSession, root: str) -> DataFrame:
    """Labelled audit rows with gaps filled the way the models expect."""
    return training_rows(Audit(spark, root).table("training"))


def denied_lines(spark: SparkSession, root: str, pattern: str = UNBUNDLED) -> DataFrame:
    """Work lines denied as unbundled (case-sensitive), all columns."""
    return filter_denied(Audit(spark, root).table("work_lines"), pattern).select(*WORK_LINE_COLUMNS)


def _keyed_denied(a: Audit) -> DataFrame:
    return keyed_lines(filter_denied(a.table("work_lines")))


def denied_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice key and work date, the denied CPTs in file order and the number of lines."""
    return _lists(_keyed_denied(Audit(spark, root)))


def _lists(lines: DataFrame) -> DataFrame:
    return build_denied_lists(lines).select("invoice", "file_date", "denied_list", "n_lines")


def denied_list_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every denied line with its whole group's denied list."""
    lines = _keyed_denied(Audit(spark, root))
    return attach_denied_list(lines, _lists(lines)).select(
        "work_folder", "source_file", "row_no", "invoice", "file_date", "payer", "cpt", "denied_list"
    )


def union_work_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Bundling-layout and records-layout work lines stacked by column name."""
    a = Audit(spark, root)
    srcs = load_sources(a.table("sources"))
    lines = a.table("work_lines")
    frames = []
    for variant, cols in (
        ("bundling", WORK_LINE_COLUMNS),
        ("records", ["work_folder", "source_file", "row_no", "invoice", "payer"]),
    ):
        folders = sorted({s.work_folder for s in srcs if s.variant == variant})
        frames.append(lines.where(F.col("work_folder").isin(folders)).select(F.lit(variant).alias("variant"), *cols))
    out = frames[0].unionByName(frames[1], allowMissingColumns=True)
    return out.select("variant", *WORK_LINE_COLUMNS)


def process_key_strip(spark: SparkSession, root: str) -> DataFrame:
    """Process labels with surrounding white space removed."""
    return Audit(spark, root).table("sources").select("process", strip_key("process").alias("process_key"))
