"""Removal of long repeated byte strings with a sparse suffix array.

Every string of 200 bytes holds an anchor: of its 128-byte grams the one with
the smallest hash.  Equal strings have equal anchors at equal places, so only
suffixes that start at anchors are compared, about three in a hundred.  Anchors
whose gram occurs once are dropped, and those whose whole surroundings occur
again are settled.  The rest are range-partitioned by their leading bytes at
sampled splitters and sorted by multikey quicksort; shared prefixes of
neighbours and the bytes before the anchors tell which strings repeat.  Equal
leading bytes never straddle a splitter, so no match is lost at a boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from botrecon.llm.hashing import BASE, BYTE_VALUES, ByteRanges, mixed, text_groups
from botrecon.llm.storage import stored
from botrecon.operators.lookups import checked_broadcast

LENGTH = 200
GRAM = 128
REACH = LENGTH - GRAM  # how far before its anchor a string can start
WORDS = LENGTH // 8


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbours, from minima that run forwards and backwards within blocks."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[size - 1 : size - 1 + n])


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text, place, gram hash and surroundings hash of every anchor."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    ranges = ByteRanges(data)
    at = np.arange(len(data) - GRAM + 1)
    ranked = (ranges.hashes(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    place = (sliding_least(ranked, REACH + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.searchsorted(ends, np.arange(len(place)), side="right")
    place = np.unique(place[np.arange(len(place)) + LENGTH <= ends[doc]])
    doc = np.searchsorted(ends, place, side="right")
    begin = ends[doc] - np.array([len(t) for t in texts])[doc]
    low, high = np.maximum(begin, place - REACH), np.minimum(ends[doc], place + LENGTH)
    around = mixed(ranges.hashes(low, place) + mixed(ranges.hashes(place, high)))
    return doc, place - begin, ranges.hashes(place, place + GRAM), around


def multikey_order(words: np.ndarray) -> np.ndarray:
    """Order of rows of big-endian words: sort by one word, then each run of ties by the next."""
    order = np.argsort(words[:, 0], kind="stable")
    tied = np.zeros(len(order), np.int64)  # run of equal prefixes that a place belongs to
    for k in range(1, words.shape[1]):
        last = words[order, k - 1]
        tied = np.concatenate([[0], np.cumsum((last[1:] != last[:-1]) | (tied[1:] != tied[:-1]))])
        open_runs = np.bincount(tied)[tied] > 1
        if not open_runs.any():
            break
        some = np.flatnonzero(open_runs)
        order[some] = order[some][np.lexsort((words[order[some], k], tied[some]))]
    return order


def repeated_starts(before: np.ndarray, after: np.ndarray, left: np.ndarray, right: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest distance before each anchor at which a repeated string starts; the first is -1 if none does.

    ``before`` and ``after`` are the bytes around the anchors, of which ``left`` and ``right`` exist; ``many`` tells that
    the same surroundings occur again.
    """
    order = multikey_order(after.view(">u8"))
    sorted_after = after[order]
    differs = sorted_after[1:] != sorted_after[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)
    before, left, right, many = before[order], left[order], right[order], many[order]
    low, high = np.full(len(order), -1), np.full(len(order), -1)
    said = np.zeros(len(order), np.uint64)
    for distance in range(REACH + 1):
        if distance:
            said = mixed(said * np.uint64(BASE) + BYTE_VALUES[before[:, REACH - distance]])
        run = np.concatenate([[0], np.cumsum(shared < LENGTH - distance)]).astype(np.uint64)
        fits = np.flatnonzero((left >= distance) & (right >= LENGTH - distance))
        _, group, size = np.unique(mixed(said[fits] + mixed(run[fits])), return_inverse=True, return_counts=True)
        again = fits[(size[group] > 1) | many[fits]]
        low[again] = np.where(low[again] < 0, distance, low[again])
        high[again] = distance
    out = np.empty((2, len(order)), np.int64)
    out[:, order] = low, high
    return out[0], out[1]


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def find_anchors(docs: DataFrame) -> DataFrame:
    def find(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at, texts in text_groups(batch.column("text")):
                doc, place, gram, around = anchors([_utf8(t) for t in texts])
                columns = [ids[at + doc], place, gram.view(np.int64), around.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "place", "gram", "around"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, place long, gram long, around long")


def settle_open(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``around``, ``low`` and ``high`` of surroundings that share a gram with others; ``places`` has one place of each."""

    def cut(batches):
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                text = _utf8(text.as_py())
                for w in wanted:
                    at = w["place"]
                    before, after = text[max(0, at - REACH) : at], text[at : at + LENGTH]
                    rows.append((w["around"], w["many"], int.from_bytes(after[:8], "big") - 2**63, before, after))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["around", "many", "lead", "before", "after"])

    def compare(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        held = pa.Table.from_batches(batches)
        before, after = (held.column(c).to_pylist() for c in ("before", "after"))
        left, right = np.array([len(b) for b in before]), np.array([len(a) for a in after])
        wide = np.frombuffer(b"".join(b.rjust(REACH, b"\0") for b in before), np.uint8).reshape(-1, REACH)
        long = np.frombuffer(b"".join(a.ljust(LENGTH, b"\0") for a in after), np.uint8).reshape(-1, LENGTH)
        low, high = repeated_starts(wide, long, left, right, held.column("many").to_numpy())
        yield pa.RecordBatch.from_arrays([held.column("around").combine_chunks(), pa.array(low), pa.array(high)], ["around", "low", "high"])

    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("place", "around", "many")).alias("wanted"))
    texts = docs.join(checked_broadcast(wanted, rows_of=places), "doc_id").select("text", "wanted")
    suffixes = stored(texts.mapInArrow(cut, "around long, many boolean, lead long, before binary, after binary").dropDuplicates(["around"]), "suffixes")
    return suffixes.repartitionByRange("lead").mapInArrow(compare, "around long, low long, high long").where("low >= 0")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` (bytes) of strings that occur elsewhere too; spans of a document may overlap."""
    gram = W.partitionBy("gram")
    found = find_anchors(docs).select("*", F.min("around").over(gram).alias("least"), F.max("around").over(gram).alias("most"), F.count("*").over(gram).alias("n"))
    found = stored(found.where("n > 1").select("doc_id", "place", "around", (F.col("least") == F.col("most")).alias("settled")), "anchors")
    unsettled = found.where("NOT settled")
    places = unsettled.groupBy("around").agg(F.min(F.struct("doc_id", "place")).alias("first"), (F.count("*") > 1).alias("many"))
    places = stored(places.select("around", "first.*", "many"), "anchor-places")
    reach = stored(settle_open(docs, places), "reach")
    start, stop = F.greatest(F.lit(0), F.col("place") - F.col("high")), F.col("place") - F.col("low") + LENGTH
    whole = found.where("settled").select("doc_id", "place", F.lit(0).alias("low"), F.lit(REACH).alias("high"))
    part = unsettled.join(reach, "around").select("doc_id", "place", "low", "high")
    return whole.union(part).select("doc_id", start.alias("start"), stop.alias("stop"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (remaining bytes), ``n_bytes`` and the removed ``spans`` of every document.

    A byte goes if a string of 200 bytes that covers it also starts anywhere else, in the same document or another.  A null
    text is empty.  Rows that share a ``doc_id`` each count as a document; rows without one count as places elsewhere but
    stay whole.  An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spans = repeated_spans(docs.where("doc_id IS NOT NULL").union(docs.where("doc_id IS NULL").select(F.lit(-(2**63)).alias("doc_id"), "text")))
    spans = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("found"))

    def remove(batches):
        for batch in batches:
            kept, size, gone = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found").to_pylist()):
                text, merged = _utf8(text.as_py()), []
                for s in found or []:
                    stop = min(s["stop"], len(text))
                    if merged and s["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], stop)
                    else:
                        merged.append({"start": s["start"], "stop": stop})
                edges = [0, *(x for m in merged for x in (m["start"], m["stop"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                size.append(len(text))
                gone.append(merged)
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(size, pa.int64()), pa.array(gone, span)], ["doc_id", "kept", "n_bytes", "spans"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, spans array<struct<start:long,stop:long>>"
    )


def repeat_digests(cleaned: DataFrame) -> DataFrame:
    """Per document its size, what was removed and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
