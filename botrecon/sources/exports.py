"""Readers for the raw exports the audit starts from, each with a declared schema.

Work lists are read from their folders (no recursion into subfolders) with
the file name attached; the postings export is a headerless seven-field,
tab-separated text file; the payer lookup and labelled training rows are CSV
files with a header.  Workbooks and whole mixed folders are decoded by
:mod:`botrecon.sources.raw_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from botrecon.schemas import PAYER_TOOLS, POSTINGS, TRAINING

WORK_FILE_GLOB = "*Inbound_*"
WORK_COLUMNS = ["invoice", "payer", "cpt", "cpt_list", "reject_list"]


def read_work_folders(
    spark: SparkSession, folders: list[str], fmt: str = "csv", glob: str = WORK_FILE_GLOB, columns: list[str] | None = None
) -> DataFrame:
    """Rows of the work files directly inside the given folders, with folder and file name.

    One scan covers all folders; ``pathGlobFilter`` keeps only work files and
    subfolders are not searched.  CSV files need a header row; columns missing
    from a file are NULL.  A missing folder is an error; a folder without
    matching files gives an empty table with the full schema.
    """
    cols = columns or WORK_COLUMNS
    schema = StructType([StructField(c, StringType(), True) for c in cols])
    reader = spark.read.schema(schema).option("pathGlobFilter", glob).option("recursiveFileLookup", "false")
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.format(fmt).load(folders)
    path = F.col("_metadata.file_path")
    name = F.col("_metadata.file_name")
    folder = F.expr("left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name))")
    return df.select(F.url_decode(folder).alias("work_folder"), name.alias("source_file"), *cols, path.alias("_path"))


def read_postings_export(spark: SparkSession, path: str) -> DataFrame:
    """The postings export, its seven fields in the order of the ``postings`` table; dates stay text."""
    return spark.read.schema(POSTINGS).option("sep", "\t").option("header", False).option("quote", "").csv(path)


def read_payer_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The payer lookup CSV (payer, coding tool, bot name) with a header row."""
    return spark.read.schema(PAYER_TOOLS).option("header", True).csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled audit rows from CSV with a header row, typed by the declared schema."""
    return spark.read.schema(TRAINING).option("header", True).option("mode", "PERMISSIVE").csv(path)
