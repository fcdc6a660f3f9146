"""Raw export files to typed input tables.

The audit receives work lists, run reports and the code dictionary as
workbooks and the postings as tab-separated text.  ``decode_files`` reads each
file once, on an executor, into rows of one wide layout that keep their file
and their row number; every input table is then a selection from those rows.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from botrecon.functions.dates import parse_post_date, parse_run_time
from botrecon.sources.workbooks import record_batches, table_rows

WORK_LIST, RUN_REPORT, POSTINGS_TEXT, DICTIONARY = "work_list", "run_report", "postings", "dictionary"

# Workbook headers and the columns that they fill.
HEADERS = {
    "INVNUM": "invoice",
    "PAYER": "payer",
    "CPT": "cpt",
    "CPT List": "cpt_list",
    "Txn Rej R C List": "reject_list",
    "Reason": "reason",
    "BotName": "bot_name",
    "RetrievalStatus": "retrieval_status",
    "RetrievalDescription": "retrieval_description",
    "BOTRequestDate": "request_time",
    "LastModifiedDate": "modified_time",
    "Code": "code",
    "Name": "code_desc",
    "Bot Type": "code_bot_type",
    "Bot Name": "code_bot_name",
}
TIMES = ("request_time", "modified_time")
POSTING_FIELDS = ("invoice", "line_id", "posted_by", "txn_type", "amount", "post_date", "code")
WORK_SHEET = "Sheet1"
WORK_HEADERS = ("INVNUM", "PAYER")

TEXTS = [*HEADERS.values(), *[f for f in POSTING_FIELDS if f not in HEADERS.values()]]
DECODED = pa.schema([("path", pa.string()), ("kind", pa.string()), ("row_no", pa.int64()), *[(c, pa.string()) for c in TEXTS]])

# The columns in which decoded rows are shown, times and dates typed.
ROW_COLUMNS = [
    "path", "kind", "row_no", "invoice", "payer", "cpt", "cpt_list", "reject_list", "reason", "bot_name", "retrieval_status",
    "retrieval_description", "request_time", "modified_time", "post_date", "code", "code_desc", "code_bot_type", "code_bot_name",
]


def posting_rows(content: bytes) -> Iterator[dict[str, str | int | None]]:
    """The lines of a postings export by their numbers; empty fields give NULL and empty lines nothing."""
    for number, line in enumerate(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", errors="replace", newline="\n"), 1):
        if line := line.rstrip("\r\n"):
            yield {"row_no": number} | {name: field or None for name, field in zip(POSTING_FIELDS, line.split("\t"))}


def file_rows(kind: str, content: bytes) -> Iterator[dict[str, str | int | None]]:
    """The rows of one raw file of the given kind."""
    if kind == POSTINGS_TEXT:
        return posting_rows(content)
    if kind == WORK_LIST:
        return table_rows(content, HEADERS, WORK_SHEET, TIMES, WORK_HEADERS)
    if kind in (RUN_REPORT, DICTIONARY):
        return table_rows(content, HEADERS, None, TIMES)
    raise ValueError(f"unknown kind of file {kind!r}")


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, kind, content in zip(batch.column("path"), batch.column("kind"), batch.column("content")):
            whole = {"path": path.as_py(), "kind": kind.as_py()}
            try:
                yield from record_batches((whole | row for row in file_rows(whole["kind"], content.as_py())), DECODED)
            except Exception as cause:
                raise ValueError(f"{whole['path']}: {cause}") from cause


def decode_files(files: DataFrame) -> DataFrame:
    """All rows of raw files given as ``path``, ``kind`` and ``content``, every value as text.

    A file that can't be decoded, or a work list without an invoice or payer
    column, stops the run with an error that names it: an audit without one of
    its work lists would look complete.
    """
    return files.select("path", "kind", "content").hint("rebalance").mapInArrow(_decode, from_arrow_schema(DECODED))


def read_raw_folders(spark: SparkSession, folders: dict[str, list[str]]) -> DataFrame:
    """Raw files of each kind from their folders (no recursion), ready for ``decode_files``."""
    out = None
    for kind, places in folders.items():
        files = spark.read.format("binaryFile").load(places).select("path", F.lit(kind).alias("kind"), "content")
        out = files if out is None else out.unionByName(files)
    if out is None:
        raise ValueError("no folders to read")
    return out


def typed_rows(rows: DataFrame) -> DataFrame:
    """Decoded rows with typed times and posting dates."""
    typed = {c: parse_run_time(c) for c in TIMES} | {"post_date": parse_post_date("post_date")}
    return rows.withColumns(typed).select(*ROW_COLUMNS)


def input_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """The ``work_lines``, ``bot_runs``, ``postings`` and ``codes`` tables that decoded rows hold."""
    name = F.substring_index("path", "/", -1)

    def of(kind: str, *columns) -> DataFrame:
        return rows.where(F.col("kind") == kind).select(*columns)

    return {
        "work_lines": of(
            WORK_LIST, F.expr("left(path, char_length(path) - char_length(substring_index(path, '/', -1)))").alias("work_folder"),
            name.alias("source_file"), "row_no", "invoice", "payer", "cpt", "cpt_list", "reject_list",
        ),
        "bot_runs": of(RUN_REPORT, "invoice", "reason", "bot_name", "retrieval_status", "retrieval_description", *TIMES),
        "postings": of(
            POSTINGS_TEXT, "invoice", F.expr("try_cast(line_id AS bigint)").alias("line_id"), "posted_by", "txn_type",
            F.expr("try_cast(amount AS double)").alias("amount"), "post_date", "code",
        ),
        "codes": of(DICTIONARY, "code", "code_desc", "code_bot_type", "code_bot_name"),
    }
