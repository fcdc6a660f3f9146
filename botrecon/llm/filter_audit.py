"""How quality filters interact: what each one removes in every order they can run in.

Each filter's failing documents are kept as a sorted list of ids.  For a range of
ids, the lists of one part of the corpus are merged into the union of every
subset of filters; a merge searches the longer list for the ids of the shorter
one and skips the stretches between them.  Union sizes of separate ranges add
up, and they answer every question: what a filter removes after others is the
growth of their union.  So a part that holds most of the corpus costs its share of
ranges, never one large list.

Null texts count as empty and null parts as the empty name.  A null or missing
label counts as 0; repeated labels of a document count once.  Rows that repeat a
``doc_id`` count once in each list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botrecon.llm.storage import stored

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A: few words, B: repeated words, C: capitals, D: symbols, E: copies of earlier documents.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SUBSETS = 1 << len(FILTERS)

RANGE_IDS = 20_000
# A text counts as widely copied when more than one document in so many holds it, which bounds the number of such texts.
HOT_SHARE = 10_000


def text_failures(text: str | None) -> int:
    """A bit for each filter that the text itself fails."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()  # at spaces and the control characters from tab to carriage return
    fails = [
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITAL_PERCENT * len(text or ""),
        len(data.translate(None, SYMBOLS)) < len(data),
    ]
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def read_failures(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part``, a digest of the text, and a bit for each filter that the text fails."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, digests = [], []
            for value in batch.column("text"):
                text = value.as_py()
                fails.append(text_failures(text))
                digests.append(hashlib.blake2b((text or "").encode("utf-8", "surrogatepass"), digest_size=16).digest())
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()), pa.array(fails, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "digest", "fails"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    return texts.mapInArrow(read, "doc_id long, part string, digest binary, fails int")


def mark_copies(failures: DataFrame) -> DataFrame:
    """Add the copy filter's bit: the same text has a smaller id somewhere in the table.

    Texts that very many documents share are few, so their smallest ids are
    broadcast; the others meet theirs in a join without hot keys.
    """
    total = failures.count()
    firsts = failures.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = stored(firsts, "copied-texts")
    hot = firsts.where(F.col("n") * HOT_SHARE > total).select("digest", F.col("first").alias("hot_first"))
    rest = firsts.where(F.col("n") * HOT_SHARE <= total).select(F.col("digest").alias("other"), "first")
    met = failures.join(F.broadcast(hot), "digest", "left")
    # Copies of hot texts are done; a key of their own spreads them over the join.
    key = F.when(F.col("hot_first").isNull(), F.col("digest")).otherwise(F.col("doc_id").cast("string").cast("binary"))
    met = met.join(rest, key == F.col("other"), "left")
    copy = F.col("doc_id") > F.coalesce("hot_first", "first")
    return met.select("doc_id", "part", F.when(copy, F.col("fails").bitwiseOR(F.lit(COPY))).otherwise(F.col("fails")).alias("fails"))


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The union of two sorted id lists: the longer one is searched for each id of the shorter, onwards from the last."""
    short, long = sorted((a, b), key=len)
    if not len(short):
        return long
    at = np.searchsorted(long, short)
    new = long[np.minimum(at, len(long) - 1)] != short
    return np.insert(long, at[new], short[new])


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many ids two sorted lists share."""
    short, long = sorted((a, b), key=len)
    if not len(short):
        return 0
    return int(np.count_nonzero(long[np.minimum(np.searchsorted(long, short), len(long) - 1)] == short))


def union_sizes(lists: list[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """For every subset of the lists (by its bits): the union's size, and how many good and toxic ids it holds."""
    unions = [np.zeros(0, np.int64)]
    for subset in range(1, SUBSETS):
        top = subset.bit_length() - 1
        unions.append(merged(unions[subset ^ 1 << top], lists[top]))
    for union in unions:
        yield len(union), common(union, good), common(union, toxic)


def range_unions(rows: pd.DataFrame) -> pd.DataFrame:
    """Union sizes of each part for the documents of one range of ids; the empty subset counts all documents."""
    out = []
    for part, own in rows.sort_values("doc_id").groupby("part", sort=False):
        own = own.drop_duplicates("doc_id")
        ids, fails = own["doc_id"].to_numpy(), own["fails"].to_numpy()
        lists = [ids[fails >> i & 1 == 1] for i in range(len(FILTERS))]
        good, toxic = ids[own["good"].to_numpy()], ids[own["toxic"].to_numpy()]
        sizes = list(union_sizes(lists, good, toxic))
        sizes[0] = (len(ids), 0, 0)
        out += [(part, subset, *size) for subset, size in enumerate(sizes)]
    return pd.DataFrame(out, columns=["part", "subset", "n", "good", "toxic"])


def order_effects(unions: pd.DataFrame) -> pd.DataFrame:
    """One part's result rows, every order and step, from its union sizes."""
    unions = unions.sort_values("subset")
    n, good, toxic = (unions[c].tolist() for c in ("n", "good", "toxic"))
    docs, n[0], everything = n[0], 0, SUBSETS - 1
    steps, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            after = before | bit
            removed = n[after] - n[before]
            shapley[name] += removed
            steps.append((
                "".join(order), step, docs - n[after], removed, n[bit] - removed, n[everything] - n[everything ^ bit],
                good[after] - good[before], toxic[after] - toxic[before], name,
            ))
            before = after
    out = pd.DataFrame(steps, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "name"])
    out["shapley"] = out.pop("name").map(shapley)
    out.insert(0, "part", unions["part"].iloc[0])
    return out


RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Per part of the documents, filter order and step: what is kept, removed and lost.

    ``redundant`` counts documents that fail the step's filter but were removed
    earlier, ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the labelled ones removed here.  ``shapley`` is what the filter
    removes, summed over all orders.  An empty table gives no rows.
    """
    failures = mark_copies(stored(read_failures(docs, part), "filter-failures"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    rows = failures.join(known, F.col("doc_id") == F.col("labelled"), "left").select(
        "doc_id", "part", "fails", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")
    )
    ranges = rows.groupBy(F.floor(F.col("doc_id") / RANGE_IDS).alias("range"))
    unions = ranges.applyInPandas(range_unions, "part string, subset int, n long, good long, toxic long")
    totals = unions.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    return totals.groupBy("part").applyInPandas(order_effects, RESULT)
