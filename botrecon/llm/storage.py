"""Intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from botrecon.sources.store import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder under ``spark.checkpoint.dir`` that no other run uses."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so a lost executor costs one re-read."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
