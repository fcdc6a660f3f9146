"""Declared schemas of the audit's input tables.

Inputs are always read with these schemas, never inferred, so a missing or
renamed column fails fast and every column has the same type on every run.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, TS, NTZ, B, DB = StringType(), LongType(), DateType(), TimestampType(), TimestampNTZType(), BooleanType(), DoubleType()

WORK_LINES = _schema(
    ("work_folder", S), ("source_file", S), ("row_no", L), ("invoice", S), ("payer", S),
    ("cpt", S), ("cpt_list", S), ("reject_list", S),
)
BOT_RUNS = _schema(
    ("invoice", S), ("reason", S), ("bot_name", S), ("retrieval_status", S),
    ("retrieval_description", S), ("request_time", S), ("modified_time", S),
)
POSTINGS = _schema(
    ("invoice", S), ("line_id", L), ("posted_by", S), ("txn_type", S), ("amount", DB),
    ("post_date", S), ("code", S),
)
ARTIFACTS = _schema(("path", S), ("size_bytes", L), ("modified_time", NTZ))
TRAINING = _schema(
    ("payer", S), ("process", S), ("retrieval_status", S), ("code_desc", S),
    ("ack", L), ("form_letter", L), ("records", L), ("status", S), ("category", S), ("comment", S),
)
PAYER_TOOLS = _schema(("payer", S), ("coding_tool", S), ("bot_name", S))
CODES = _schema(("code", S), ("code_desc", S), ("code_bot_type", S), ("code_bot_name", S))
SOURCES = _schema(
    ("process", S), ("profile", S), ("variant", S), ("bot_name", S), ("work_folder", S),
    ("artifact_folder", S), ("match_mode", S),
)
PROFILE_CODES = _schema(("profile", S), ("code", S))

INPUTS: dict[str, StructType] = {
    "work_lines": WORK_LINES,
    "bot_runs": BOT_RUNS,
    "postings": POSTINGS,
    "artifacts": ARTIFACTS,
    "training": TRAINING,
    "payer_tools": PAYER_TOOLS,
    "codes": CODES,
    "sources": SOURCES,
    "profile_codes": PROFILE_CODES,
}

# Result tables.
RECORDS_ITEMS = _schema(("invoice", S), ("file_date", D), ("payer", S), ("process", S), ("bot_name", S))
BUNDLING_ITEMS = _schema(
    ("invoice", S), ("file_date", D), ("payer", S), ("cpt_list", S), ("denied_list", S),
    ("process", S), ("bot_name", S),
)
ARTIFACT_COUNTS = _schema(
    ("invoice", S), ("file_date", D), ("process", S), ("ack", L), ("form_letter", L), ("records", L),
)
PREPARED_RUNS = _schema(
    ("invoice", S), ("reason", S), ("bot_name", S), ("retrieval_status", S), ("retrieval_description", S),
    ("request_time", NTZ), ("modified_time", NTZ), ("request_date", D), ("modified_date", D),
)
PREPARED_POSTINGS = _schema(
    ("invoice", S), ("post_date", D), ("code", S), ("code_desc", S), ("code_bot_type", S), ("code_bot_name", S),
)

RUN_EVIDENCE_COLUMNS = [
    "reason", "retrieval_status", "retrieval_description", "request_time", "modified_time",
    "post_date", "code", "code_desc", "ack", "form_letter", "records",
]
RECORDS_EVIDENCE_COLUMNS = ["invoice", "file_date", "payer", "process", "bot_name", *RUN_EVIDENCE_COLUMNS]
BUNDLING_EVIDENCE_COLUMNS = [
    "invoice", "file_date", "payer", "cpt_list", "denied_list", "process", "bot_name", *RUN_EVIDENCE_COLUMNS,
]
LABEL_COLUMNS = ["status", "category", "comment"]

RECORDS_EVIDENCE = StructType(
    [StructField(c, {"file_date": D, "request_time": NTZ, "modified_time": NTZ, "post_date": D,
                     "ack": L, "form_letter": L, "records": L}.get(c, S), True) for c in RECORDS_EVIDENCE_COLUMNS]
)
