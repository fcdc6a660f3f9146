"""Near-duplicate documents: an exact Jaccard join on sets of five-word shingles.

Documents of equal sets are one class.  Two classes can only be similar if the
first quarter of their shingles, in any fixed order of all shingles, share one.
The join applies this under several orders: the first order's leading shingles
find candidates through an index.  Bitmaps of the sets rule out most chance
meetings, and what is left must also share leading shingles under every other
order before its sets are compared in full.  All
orders put shingles that occur often in the corpus last, so passages that many
documents share create no candidates.

Components need no pair whose members are connected already.  So each index
entry first compares its classes with one central class; only what is still
apart is compared pair by pair.  An entry pairs two classes only if its shingle
can be the first that they share: its places in both sets must leave enough
shingles for the similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from botrecon.llm.components import connected
from botrecon.llm.hashing import mixed, shingle_sets, text_groups
from botrecon.llm.storage import stored
from botrecon.operators.lookups import checked_broadcast

PERCENT = 75
# Counters of shingle frequency; shingles that share a counter share its rank.
COUNTERS = 1 << 21
BLOCK = 1 << 15
ORDERS = (0x51ED270B, 0x2545F491, 0x9E6C63D1)


def set_id(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """An id of each text's whole shingle set, 0 for an empty one."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mixed(values ^ np.uint64(0xA5A5A5A5)), out=sums[1:])
    ends = np.cumsum(counts)
    return np.where(counts > 0, mixed(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)), np.uint64(0)).view(np.int64)


def leading(values: np.ndarray, counts: np.ndarray, rank: np.ndarray, order: int, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's shingles that a similar text must share one of under an order, the text of each and its place there."""
    doc = np.repeat(np.arange(len(counts)), counts)
    key = (rank[values % np.uint64(COUNTERS)].astype(np.uint64) << np.uint64(56)) | (mixed(values ^ np.uint64(order)) >> np.uint64(8))
    place = np.lexsort((key, doc))
    within = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    prefix = counts - -(-percent * counts // 100) + 1
    early = within < prefix[doc]
    keep = place[early]
    return values[keep], doc[keep], within[early]


def bitmaps(values: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A bit for every shingle of a text, in a map of at least twice as many bits (a power of two)."""
    out = []
    for own in np.split(values, np.cumsum(counts)[:-1]):
        bits = np.zeros(max(64, 1 << (2 * len(own) - 1).bit_length() if len(own) else 0), bool)
        bits[(own % np.uint64(len(bits))).astype(np.int64)] = True
        out.append(np.packbits(bits).tobytes())
    return out


def may_be_similar(a: bytes, b: bytes, n_a: int, n_b: int) -> bool:
    """Whether two sets can reach the similarity: every bit that only one map has is a shingle that the other set lacks."""
    x, y = np.unpackbits(np.frombuffer(a, np.uint8)), np.unpackbits(np.frombuffer(b, np.uint8))
    size = min(len(x), len(y))
    x, y = x.reshape(-1, size).any(axis=0), y.reshape(-1, size).any(axis=0)
    both = min(n_a - np.count_nonzero(x & ~y), n_b - np.count_nonzero(y & ~x))
    return bool(100 * both >= PERCENT * (n_a + n_b - both))


def read_sets(docs: DataFrame) -> DataFrame:
    """Per document its set's size, id and bitmap; and, without a bitmap's id, blocks of the corpus's shingle counters."""

    def read(batches):
        counters = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            ids = batch.column("doc_id")
            for at, texts in text_groups(batch.column("text")):
                values, counts = shingle_sets(texts)
                np.add.at(counters, (values % np.uint64(COUNTERS)).astype(np.int64), 1)
                columns = [ids.slice(at, len(texts)), pa.array(counts.astype(np.int64)), pa.array(set_id(values, counts)), pa.array(bitmaps(values, counts))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "node", "bits"])
        if counters.any():
            blocks = [b.tobytes() for b in counters.astype("<u4").reshape(-1, BLOCK)]
            none = pa.nulls(len(blocks), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(range(len(blocks)), pa.int64()), none, pa.array(blocks)], ["doc_id", "n", "node", "bits"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n long, node long, bits binary")


def frequency_ranks(blocks: DataFrame) -> np.ndarray:
    """Rank of every counter from its total over the corpus: equal ranks for counts within a quarter of a doubling."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(b.as_py(), "<u4").astype(np.int64) for b in table.column("bits"))
        return pa.table({"n": table.column("n")[:1], "bits": [total.astype("<i8").tobytes()]})

    totals = np.zeros(COUNTERS, np.int64)
    for row in blocks.select("n", "bits").groupBy("n").applyInArrow(add, "n long, bits binary").collect():
        totals[row["n"] * BLOCK : (row["n"] + 1) * BLOCK] = np.frombuffer(row["bits"], "<i8")
    return np.minimum(255, 4 * np.log2(1 + totals)).astype(np.uint8)


def index_entries(docs: DataFrame, rank) -> DataFrame:
    """``token``, ``node``, set size ``n`` and the token's ``place`` in the order for the leading shingles of every set under the first order."""

    def index(batches):
        seen: set[int] = set()  # copies within a task are indexed once
        for batch in batches:
            for _, texts in text_groups(batch.column("text")):
                values, counts = shingle_sets(texts)
                nodes = set_id(values, counts)
                tokens, doc, place = leading(values, counts, rank.value, ORDERS[0])
                new = np.zeros(len(texts), bool)
                for k, node in enumerate(nodes.tolist()):
                    new[k] = node not in seen
                    seen.add(node)
                tokens, doc, place = tokens[new[doc]], doc[new[doc]], place[new[doc]]
                token = (tokens >> np.uint64(20)).view(np.int64)
                sizes = [pa.array(x.astype(np.int32)) for x in (counts[doc], place)]
                yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(nodes[doc]), *sizes], ["token", "node", "n", "place"])

    return docs.select("text").mapInArrow(index, "token long, node long, n int, place int")


def possible_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``a``-``b`` of classes whose bitmaps allow the similarity."""

    def bound(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("bits_a", "bits_b", "n_a", "n_b")))
            kept = [may_be_similar(*row) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    return stored(pairs.mapInArrow(bound, "a long, b long"), "possible-pairs")


def similar_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame, rank) -> DataFrame:
    """The pairs ``a``-``b`` of classes whose sets are similar."""
    pairs = possible_pairs(pairs, classes)
    met = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = stored(classes.select("node", "doc_id").join(met, "node"), "wanted")
    texts = stored(docs.join(checked_broadcast(wanted), "doc_id").select("node", "text").dropDuplicates(["node"]), "texts")

    def compare(batches):
        for batch in batches:
            kept = []
            for k in range(0, batch.num_rows, 64):
                part = batch.slice(k, 64)
                values, counts = shingle_sets(part.column("text_a").to_pylist() + part.column("text_b").to_pylist())
                heads = [[set() for _ in counts] for _ in ORDERS[1:]]
                for sets, order in zip(heads, ORDERS[1:]):
                    head, doc, _ = leading(values, counts, rank.value, order)
                    for one, own in zip(sets, np.split(head, np.cumsum(np.bincount(doc, minlength=len(counts)))[:-1])):
                        one.update(own.tolist())
                own = np.split(values, np.cumsum(counts)[:-1])
                m = part.num_rows
                for i in range(m):
                    if any(sets[i].isdisjoint(sets[m + i]) for sets in heads):
                        kept.append(False)
                        continue
                    both = len(np.intersect1d(own[i], own[m + i], assume_unique=True))
                    kept.append(bool(100 * both >= PERCENT * (counts[i] + counts[m + i] - both)))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    one = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    two = one.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    return stored(two.mapInArrow(compare, "a long, b long"), "links")


def _may_link(n: str, place: str, m: str, other_place: str) -> F.Column:
    """Whether two sets can be similar if the token at these places is the first that they share: all before it is lost.

    Every similar pair meets this at its first common token, so none is missed.
    """
    both = F.least(F.col(n) - F.col(place), F.col(m) - F.col(other_place)).cast("long")
    return both * (100 + PERCENT) >= (F.col(n).cast("long") + F.col(m)) * PERCENT


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable over similar documents) of every document.

    Documents without words link with nothing.  Repeated rows are each returned; documents without an id
    link only with those of equal sets.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    read = stored(read_sets(docs), "sets")
    sets = read.where("node IS NOT NULL").select("doc_id", "n", "node")
    rank = spark.sparkContext.broadcast(frequency_ranks(read.where("node IS NULL")))
    entries = index_entries(docs, rank).withColumn("many", F.count("*").over(W.partitionBy("token"))).where("many > 1")
    entries = stored(entries, "index")

    classes = read.where("n > 0 AND node IS NOT NULL").groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "n", "bits")).alias("c"))
    classes = stored(classes.select("node", "c.doc_id", "c.n", "c.bits"), "classes")

    weight = entries.groupBy("node").agg(F.sum("many").alias("weight"))
    central = W.partitionBy("token")
    starred = entries.join(weight, "node").withColumn("pivot", F.max(F.struct("weight", "node", "n", "place")).over(central))
    pairs = starred.where(_may_link("n", "place", "pivot.n", "pivot.place")).select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).where("a != b").distinct()
    links = similar_pairs(pairs, classes, docs, rank)
    groups = connected(links)

    placed = entries.join(groups, "node", "left").select("token", "node", "n", "place", F.coalesce("component", "node").alias("component"))
    several = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("token")
    apart = stored(placed.join(several, "token"), "apart")
    other = apart.select("token", *[F.col(c).alias(f"{c}_b") for c in ("node", "n", "place", "component")])
    rest = apart.join(other, "token").where((F.col("node") < F.col("node_b")) & (F.col("component") != F.col("component_b")) & _may_link("n", "place", "n_b", "place_b"))
    rest = rest.select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct()
    links = links.union(similar_pairs(rest, classes, docs, rank))

    groups = connected(links)
    named = classes.join(groups, "node").groupBy("component").agg(F.min("doc_id").alias("component_id")).join(groups, "component")
    named = classes.join(named, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return sets.join(named, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates: of each component the one with the smallest id stays, once."""
    keep = similar_documents(docs).where("doc_id IS NULL OR doc_id = component_id").select("doc_id").distinct()
    return docs.join(keep, docs["doc_id"].eqNullSafe(keep["doc_id"]), "left_semi")
