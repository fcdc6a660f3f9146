"""Reading the audit's input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botrecon.schemas import INPUTS


def table_path(root: str, name: str) -> str:
    """Location of an input table under a data root (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, dataset: str | None = None) -> DataFrame:
    """Read an input table by name with its declared schema, from another dataset of that schema if one is named.

    Column pruning and filters on these columns reach the Parquet scan, so a
    query touching two columns reads two columns.
    """
    return spark.read.schema(INPUTS[name]).parquet(table_path(root, dataset or name))


def read_table_with_row_key(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table adding ``_row_key``: file name and row index, stable on any cluster layout."""
    df = spark.read.schema(INPUTS[name]).parquet(table_path(root, name))
    key = F.concat_ws("#", F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string"))
    return df.select("*", key.alias("_row_key"))
