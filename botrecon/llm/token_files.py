"""Token ids in seekable binary files.

A file is a row of independent zstandard frames, one per document, so a reader
decompresses only the documents it wants.  Two skippable frames close it: the
document ids, and a seek table with each frame's sizes and checksum (the low 32
bits of XXH64).  Ordinary zstandard tools can read the files.
"""

from __future__ import annotations

import io
import struct
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from botrecon.llm.tokens import shared_encoder

SKIPPABLE, INDEX, SEEKABLE = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
MANIFEST = "file string, first_id long, n_docs long, n_tokens long"
BATCH_BYTES = 4_000_000


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


class TokenFileWriter:
    """Appends documents to an open binary file; ``width`` is the bytes of one id (2 or 4)."""

    def __init__(self, out, width: int):
        import zstandard

        self.out, self.width = out, width
        self.packer = zstandard.ZstdCompressor(level=3)
        self.doc_ids: list[int] = []
        self.table = bytearray()

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        import xxhash

        raw = ids.astype(f"<u{self.width}").tobytes()
        frame = self.packer.compress(raw)
        self.out.write(frame)
        self.doc_ids.append(-(2**63) if doc_id is None else doc_id)
        self.table += struct.pack("<III", len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF)

    def close(self) -> None:
        index = bytes([self.width]) + self.packer.compress(np.array(self.doc_ids, "<i8").tobytes())
        self.out.write(struct.pack("<II", INDEX, len(index)) + index)
        self.table += struct.pack("<III", len(index) + 8, 0, 0)
        self.table += struct.pack("<IBI", len(self.doc_ids) + 1, 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(self.table)) + self.table)


class TokenFile:
    """Reads the seek table of an open file, then single documents; a damaged frame raises ``ValueError``."""

    def __init__(self, source):
        import zstandard

        self.source, self.unpacker = source, zstandard.ZstdDecompressor()
        source.seek(0, io.SEEK_END)
        end = source.tell()
        frames, flags, magic = struct.unpack("<IBI", self._read(end - 9, 9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("not a token file")
        table = np.frombuffer(self._read(end - 9 - 12 * frames, 12 * frames), "<u4").reshape(-1, 3)
        self.at = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        index = self._read(int(self.at[-2]) + 8, int(table[-1, 0]) - 8)
        self.width, self.table = index[0], table[:-1]
        self.doc_ids = np.frombuffer(self.unpacker.decompress(index[1:]), "<i8") if frames > 1 else np.empty(0, "<i8")
        self.lengths = self.table[:, 1].astype(np.int64) // self.width

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def ids(self, k: int) -> np.ndarray:
        """Token ids of the file's document number ``k``."""
        import xxhash

        raw = self.unpacker.decompress(self._read(int(self.at[k]), int(self.table[k, 0])), max_output_size=int(self.table[k, 1]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.table[k, 2]:
            raise ValueError(f"checksum of document {self.doc_ids[k]} does not match")
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, keeps_space: bool = False) -> DataFrame:
    """Encode whole texts and write them in ascending ``doc_id`` order; returns the manifest of finished files.

    Each task writes a file under a name of its own, and only files of tasks that finished enter the manifest, so
    retried tasks leave no trace in what readers see.  Null and empty texts hold only the end id; repeated rows are
    each written; an empty table gives an empty manifest.
    """

    def write(batches):
        encoder = shared_encoder(tokenizer, keeps_space)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        out = writer = None
        total = 0
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(texts, end_id)):
                if writer is None:
                    store, base = _open(folder)
                    store.create_dir(base, recursive=True)
                    name, first = f"tokens-{uuid.uuid4().hex}.zst", doc_id
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                    writer = TokenFileWriter(out, width)
                writer.add(doc_id, np.frombuffer(ids, "<u4"))
                total += len(ids) // 4
        if writer:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "first_id": first, "n_docs": len(writer.doc_ids), "n_tokens": total}],
                pa.schema([("file", pa.string())] + [(n, pa.int64()) for n in ("first_id", "n_docs", "n_tokens")]),
            )

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (unsigned 32-bit, little-endian) of each document.

    With ``doc_ids``, only the frames of those documents are decompressed.
    """
    before = W.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(W.unboundedPreceding, -1)
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    files = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"), "n_docs")
    n_files = files.count()
    wanted = None if doc_ids is None else np.array(sorted(set(doc_ids)), dtype=np.int64)

    def batch_of(rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())], ["doc_id", "start", "ids"]
        )

    def read(batches):
        store, base = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/{row['file']}") as source:
                    held = TokenFile(source)
                    starts = row["before"] + np.cumsum(held.lengths) - held.lengths
                    chosen = range(len(held.doc_ids)) if wanted is None else np.flatnonzero(np.isin(held.doc_ids, wanted)).tolist()
                    rows, size = [], 0
                    for k in chosen:
                        doc_id, ids = int(held.doc_ids[k]), held.ids(k).tobytes()
                        rows.append((None if doc_id == -(2**63) else doc_id, int(starts[k]), ids))
                        size += len(ids)
                        if size > BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    return files.repartition(max(1, n_files)).mapInArrow(read, "doc_id long, start long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per stored document its place, number of ids and their checksum."""
    return tokens.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
