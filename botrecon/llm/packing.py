"""Best-two-fit packing of tokenised documents into sequences of a fixed size.

A sequence is filled greedily with the longest document that still fits.  When
nothing fits the rest, its smallest document gives way to two unpacked ones that
together fill the widened gap more tightly.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botrecon.llm.tokens import shared_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Documents that are packed together by one task: enough that a group's one unfilled sequence doesn't matter.
GROUP_DOCS = 50_000


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every item; lengths are from 1 to ``capacity``."""
    left = np.bincount(lengths, minlength=capacity + 1)
    order = np.argsort(lengths, kind="stable")
    top = np.cumsum(left)  # items of a length lie below top[length] in order
    sizes = np.arange(capacity + 1)
    fit = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # longest unpacked length up to a gap
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    packed = n = 0

    def take(size: int, by: int = 1) -> None:
        nonlocal fit
        left[size] -= by
        if left[size] <= 0 or by < 0:
            fit = np.maximum.accumulate(np.where(left > 0, sizes, 0))

    while packed < len(lengths):
        chosen, gap = [], capacity
        while gap and (size := int(fit[gap])):
            take(size)
            chosen.append(size)
            gap -= size
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            room = gap + smallest
            first = np.flatnonzero(left[:room])
            second = fit[room - first]
            pair = np.where((second > 0) & ((second != first) | (left[first] > 1)), first + second, 0)
            if len(pair) and pair.max() > smallest:
                best = int(pair.argmax())
                chosen[-1:] = [int(first[best]), int(second[best])]
                take(chosen[-2])
                take(chosen[-1])
                take(smallest, -1)
        at = 0
        for size in chosen:
            top[size] -= 1
            item = order[top[size]]
            sequence[item], offset[item] = n, at
            at += size
        packed += len(chosen)
        n += 1
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts and cut those over ``capacity``; a document's first piece takes the remainder."""

    def cut(batches):
        encoder = shared_encoder(tokenizer, keeps_space=True)
        for batch in batches:
            rows = []
            texts = (t.as_py() for t in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(texts, end_id)):
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                edges = [0, *range(first, n + 1, capacity)]
                rows += [
                    (doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))
                ]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset`` beside the columns of ``token_pieces``.

    Pieces are dealt by hash into groups of about ``group_docs`` documents, and each group fills its own sequences,
    so no task holds more than one group's lengths.  A null or empty text is one piece that holds only the end id.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    groups = docs.count() // group_docs + 1

    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = pack_lengths(pieces["length"].to_numpy(), capacity)
        return pieces.drop(columns="pack_group").assign(sequence_id=(int(key[0]) << 40) + sequence, offset=offset)

    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")
