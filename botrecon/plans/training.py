"""Labelled audit rows for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_INPUTS = ["payer", "process", "retrieval_status", "code_desc"]
COUNT_INPUTS = ["ack", "form_letter", "records"]
LABELS = ["status", "category", "comment"]
MISSING_TEXT = "0"


def fill_model_gaps(df: DataFrame) -> DataFrame:
    """Missing text inputs become ``'0'`` and missing counts 0, the way the models read them."""
    fills = {c: F.coalesce(F.col(c), F.lit(MISSING_TEXT)) for c in TEXT_INPUTS if c in df.columns}
    fills.update({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in COUNT_INPUTS if c in df.columns})
    return df.withColumns(fills)


def training_rows(training: DataFrame) -> DataFrame:
    """Training rows with gaps filled; repeats kept."""
    return fill_model_gaps(training).select(*TEXT_INPUTS, *COUNT_INPUTS, *LABELS)
