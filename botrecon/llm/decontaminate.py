"""Find passages of test questions and answers in documents with one Aho-Corasick automaton.

Texts are compared as words: runs of ASCII letters and digits and of all
characters beyond ASCII, with A-Z in lower case.  Every run of ten words of an
item is a pattern (an item of fewer words is one pattern).  Each document is
scanned once, and hits are mapped back to character offsets of the original.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WINDOW = 10
# Characters of item texts in one automaton, which bounds its memory; larger sets take several scans.
AUTOMATON_CHARS = 4_000_000

WORD_BYTES = bytes(c if chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" or c >= 128 else 32 for c in range(256))
HITS = "array<struct<item_id:string,first_word:long,last_word:long,start_char:long,end_char:long>>"
_HIT = pa.struct(
    [("item_id", pa.string())] + [(n, pa.int64()) for n in ("first_word", "last_word", "start_char", "end_char")]
)


def normalised(text: str | None) -> bytes:
    """Text of the same byte length in which everything but words is a space."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(WORD_BYTES)


def build_automaton(items: list[tuple[str, str | None]], window: int = WINDOW):
    """Automaton over all windows; each pattern names the items that hold it and its number of words."""
    import ahocorasick

    patterns: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = normalised(text).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            key = f" {b' '.join(part).decode('latin-1')} "
            patterns.setdefault(key, (len(part), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for key, value in patterns.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def scan_text(automaton, text: str | None) -> tuple[int, list[dict]]:
    """Number of words, and each item's maximal runs of hit words with their place in the text."""
    flat = normalised(text)
    words = flat.split()
    if not words or not len(automaton):
        return len(words), []
    line = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(line))
    if not found:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    runs: dict[str, list[list[int]]] = {}
    for end, (length, item_ids) in found:
        last = int(np.searchsorted(spaces, end)) - 1
        for item_id in item_ids:
            own = runs.setdefault(item_id, [])
            if own and last - length <= own[-1][1]:
                own[-1] = [min(own[-1][0], last - length + 1), last]
            else:
                own.append([last - length + 1, last])
    inside = np.concatenate([[0], (np.frombuffer(flat, np.uint8) != 32).view(np.int8), [0]])
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # characters before a byte
    return len(words), [
        {"item_id": k, "first_word": a, "last_word": b, "start_char": int(chars[starts[a]]), "end_char": int(chars[ends[b]])}
        for k in sorted(runs)
        for a, b in runs[k]
    ]


def _item_blocks(items: DataFrame, limit: int) -> list[DataFrame]:
    """The items, split by hash so that each part's text stays near ``limit`` characters."""
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // limit + 1
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k) for k in range(parts)]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """``row`` (the document's columns), ``n_words`` and ``hits`` for every document.

    ``hits`` lists each item's runs of hit words with word numbers and character offsets.  Null and empty texts have no
    words; items without words or without an id match nothing.  Repeated documents are each reported, and repeated items
    count once by their id.
    """
    found = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"), F.expr(f"CAST(array() AS {HITS})").alias("hits"))
    schema = StructType([found.schema["row"], StructField("n_words", LongType()), found.schema["hits"]])
    spark = docs.sparkSession
    for block in _item_blocks(items, automaton_chars):
        shared = spark.sparkContext.broadcast([tuple(r) for r in block.collect()])

        def scan(batches, shared=shared):
            automaton = build_automaton(shared.value, window)
            for batch in batches:
                texts = batch.column("row").field("text")
                counts, hits = [], []
                for text, before in zip(texts, batch.column("hits")):
                    n, more = scan_text(automaton, text.as_py())
                    counts.append(n)
                    hits.append([*before.as_py(), *more] if len(before) else more)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(_HIT))], ["row", "n_words", "hits"]
                )

        found = found.mapInArrow(scan, schema)
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, hit words, items found, a digest of their ids, and whether it is contaminated."""
    runs = F.array_sort(F.transform("hits", lambda h: F.struct(h["first_word"].alias("a"), h["last_word"].alias("b"))))
    covered = F.aggregate(
        runs,
        F.struct(F.lit(-1).cast("long").alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda s, r: F.struct(
            F.greatest(s["upto"], r["b"]).alias("upto"),
            (s["n"] + F.greatest(F.lit(0), r["b"] - F.greatest(s["upto"], r["a"] - 1))).alias("n"),
        ),
        lambda s: s["n"],
    )
    ids = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    return find_passages(docs.select("doc_id", "text"), items, window).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        covered.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "hits",
    )


def clean_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no passage of any item, with all their columns."""
    return find_passages(docs, items, window).where(F.size("hits") == 0).select("row.*")
