"""Listing the bots' output folders on shared storage.

The walk starts from the month folders that an audit needs and goes down level
by level.  Each level is a DataFrame of folders that is dealt out over the
cluster and listed by its tasks, so neither the driver nor one task ever holds
the tree, and no other month is touched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botrecon.operators.artifacts import month_folder
from botrecon.plans.profiles import Source
from botrecon.schemas import ARTIFACTS

# Files that count lie three levels below their month folder.
LEVELS = 3
ENTRIES = pa.schema([("path", pa.string()), ("is_folder", pa.bool_()), ("size_bytes", pa.int64()), ("modified_time", pa.timestamp("us"))])
ENTRY_TYPES = "path string, is_folder boolean, size_bytes bigint, modified_time timestamp_ntz"
ENTRIES_PER_BATCH = 10_000
URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(/.*|)", re.DOTALL)


def file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds a folder and the folder's path there.

    Plain paths and ``file:`` paths are local (or mounted on every machine);
    ``s3a``, ``hdfs``, ``viewfs``, ``gs``, ``abfss`` and others go to their stores.  Only
    the scheme and the store's name are read as a URI, so ``%20``, ``#`` or
    ``[1]`` in a folder's name stand for themselves.
    """
    found = URI.fullmatch(folder)
    if not found:
        return pafs.LocalFileSystem(), folder
    scheme, store, path = found.groups(default="")
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + path.lstrip("/")
    fs, base = pafs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{store}/")
    return fs, base.rstrip("/") + "/" + path.lstrip("/")


def _children(folder: str) -> list[dict]:
    fs, place = file_system(folder)
    return [
        {
            "path": f"{folder.rstrip('/')}/{info.base_name}",
            "is_folder": info.type == pafs.FileType.Directory,
            "size_bytes": int(info.size or 0),
            "modified_time": info.mtime and info.mtime.replace(tzinfo=None),
        }
        for info in fs.get_file_info(pafs.FileSelector(place))
    ]


def _is_folder(folder: str) -> bool:
    fs, place = file_system(folder)
    return fs.get_file_info(place.rstrip("/")).type == pafs.FileType.Directory


def _entry_batches(entries: list[dict]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(entries), ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(entries[at : at + ENTRIES_PER_BATCH], ENTRIES)


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.column("path"):
            yield from _entry_batches(_children(folder.as_py()))


def _list_months(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for root, folder in zip(batch.column("root"), batch.column("path")):
            if not _is_folder(root.as_py()):
                raise FileNotFoundError(f"missing output folder {root.as_py()}")
            if _is_folder(folder.as_py()):
                yield from _entry_batches(_children(folder.as_py()))


def walk_month_folders(spark: SparkSession, folders: list[tuple[str, str]], partitions: int | None = None) -> DataFrame:
    """Every file exactly three levels below the given month folders, as a listing.

    ``folders`` holds pairs of an output folder and one of its month folders.  A
    missing output folder stops the run, since its bot's work would silently
    count as not done; a missing month folder only means that the bot had
    nothing to do.  ``partitions`` tasks list each level.
    """
    tasks = partitions or 4 * spark.sparkContext.defaultParallelism
    level = spark.createDataFrame(sorted(set(folders)), "root string, path string")
    level = level.repartition(min(tasks, max(1, len(folders))), "path").mapInArrow(_list_months, ENTRY_TYPES)
    for _ in range(LEVELS - 1):
        level = level.where("is_folder").select("path").repartition(tasks, "path").mapInArrow(_list_folders, ENTRY_TYPES)
    return level.where("NOT is_folder").select(*ARTIFACTS.fieldNames())


def located(folder: str, mounts: dict[str, str]) -> str:
    """Where a configured folder lies for the cluster: its leading part replaced as ``mounts`` says."""
    for name, place in mounts.items():
        if folder.startswith(name):
            return place.rstrip("/") + "/" + folder[len(name) :]
    return folder


def list_outputs(spark: SparkSession, sources: list[Source], periods: list[str], mounts: dict[str, str] | None = None) -> DataFrame:
    """The listing of all sources' output folders for the periods, under the paths that the sources name.

    ``mounts`` maps the start of configured folders, such as ``W:/``, to the
    place where the cluster reaches them.
    """
    mounts = mounts or {}
    folders = [
        (located(s.artifact_folder, mounts), located(month_folder(s.artifact_folder, p), mounts)) for s in sources for p in periods
    ]
    listing = walk_month_folders(spark, folders)
    path = F.col("path")
    for name, place in mounts.items():
        prefix = place.rstrip("/") + "/"
        path = F.when(F.startswith(F.col("path"), F.lit(prefix)), F.concat(F.lit(name), F.substr(F.col("path"), F.lit(len(prefix) + 1)))).otherwise(path)
    return listing.withColumn("path", path)
