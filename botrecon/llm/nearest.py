"""Approximate nearest neighbours by cosine with an inverted multi-index.

Both halves of every unit vector are quantised separately, so two small
codebooks make a fine grid of cells.  A query visits cells in order of the
summed distance of their two centroids until they hold enough vectors; these
are ranked by their exact cosine.  The grid and the blocks of vectors that are
compared at once have a largest size, so no task needs more memory for a larger
table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from botrecon.llm.storage import stored

# Vectors that the codebooks are fitted on (expected number; drawn by a hash of the vector).
SAMPLE_ROWS = 20_000
VECTORS_PER_CELL = 3
# Most centroids of a codebook: a query sorts all cells, the square of this.
MAX_CENTROIDS = 256
# A query looks at cells until they hold this share of all vectors.  Vectors without clusters need a share as large as
# this for nine tenths of the true neighbours; clustered ones are served by far less.
SHARE = 0.35
# Vectors that are compared together (about), and queries that are.
BLOCK_ROWS, BLOCK_QUERIES = 8_192, 256
# Queries whose cells one task looks up.
TASK_QUERIES = 500
# Scores that agree to this many digits are ties.
TIE_DIGITS = 12
TIE = 10.0**-TIE_DIGITS


def k_means(points: np.ndarray, k: int, steps: int = 12, seed: int = 7) -> np.ndarray:
    """Centroids of points; a centroid that loses all its points restarts at a random one."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), k, replace=len(points) < k)].copy()
    for _ in range(steps):
        own = _distances(points, centroids).argmin(axis=1)
        size = np.bincount(own, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], points[rng.integers(len(points), size=k)])
    return centroids


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def nearest_cells(left: np.ndarray, right: np.ndarray, held: np.ndarray, enough: int) -> tuple[list[int], float]:
    """Cells that hold vectors, by summed centroid distance, until they hold ``enough`` of them; and the last distance."""
    sums = (left[:, None] + right).ravel()
    cells = np.flatnonzero(held)
    cells = cells[np.argsort(sums[cells], kind="stable")]
    found = np.cumsum(held[cells])
    if not len(cells) or found[-1] < enough:
        return cells.tolist(), sums.max()
    cells = cells[: np.searchsorted(found, enough) + 1]
    return cells.tolist(), sums[cells[-1]]


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _units(batch: pa.RecordBatch) -> np.ndarray:
    vectors = _vectors(batch)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class MultiIndex:
    """Codebooks of both halves, and the number of vectors in every cell once the index is filled."""

    def __init__(self, sample: np.ndarray, rows: int):
        k = min(MAX_CENTROIDS, max(1, math.ceil(math.sqrt(rows / VECTORS_PER_CELL))))
        self.half = sample.shape[1] // 2
        self.left, self.right = k_means(sample[:, : self.half], k), k_means(sample[:, self.half :], k, seed=8)
        self.held = np.zeros(k * k, np.int64)

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """For each left centroid, the first block that holds vectors of it and the number of these blocks.

        Small centroids share a block and large ones are spread over several.
        """
        size = self.held.reshape(len(self.left), -1).sum(axis=1)
        return (np.cumsum(size) - size) // BLOCK_ROWS, np.maximum(1, -(-size // BLOCK_ROWS))

    def distances(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _distances(units[:, : self.half], self.left), _distances(units[:, self.half :], self.right)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that have a direction and the table's usual dimension."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
        " AND exists(embedding, x -> x != 0)"
    )
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (size["size"] if size else 0))


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = SHARE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of the ``k`` nearest found for every query but itself.

    Both tables hold ``vec_id`` and ``embedding``; ties go to the smaller ``vec_id``.  Vectors that are null, zero, of
    another dimension or hold null or non-finite numbers take no part.  Of equal vectors only the ``k + 1`` smallest ids
    can be among the nearest, so only they are indexed, and equal queries are searched once.  Repeated rows count once;
    tables without usable rows give no rows.
    """
    spark = vectors.sparkSession
    same = W.partitionBy("embedding").orderBy("vec_id")
    entries = usable(vectors).groupBy("embedding", "vec_id").agg(F.lit(1)).select("embedding", "vec_id")
    entries = stored(entries.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = stored(usable(queries).groupBy("embedding", "vec_id").agg(F.lit(1)).select("embedding", F.col("vec_id").alias("query_id")), "queries")
    found = "query_id long, rank int, vec_id long, score double"
    rows, n_asked = entries.count(), asked.count()
    if not rows or not n_asked:
        return spark.createDataFrame([], found)

    part = min(1.0, SAMPLE_ROWS / rows)
    sample = entries.where(F.pmod(F.xxhash64("embedding", "vec_id"), F.lit(1_000_000)) < math.ceil(part * 1_000_000)).select("embedding").toArrow()
    index = MultiIndex(_units(sample.combine_chunks().to_batches()[0]), rows)
    books = spark.sparkContext.broadcast(index)

    def assign(batches):
        for batch in batches:
            left, right = (d.argmin(axis=1) for d in books.value.distances(_units(batch)))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), pa.array(left), pa.array(right)], ["vec_id", "embedding", "l", "r"])

    placed = stored(entries.select("vec_id", "embedding").mapInArrow(assign, "vec_id long, embedding array<double>, l long, r long"), "cells")
    k_right = len(index.right)
    for row in placed.groupBy("l", "r").count().toLocalIterator():
        index.held[row["l"] * k_right + row["r"]] = row["count"]
    filled = spark.sparkContext.broadcast(index)
    first, several = index.blocks()

    def probe(batches):
        for batch in batches:
            reach, blocks = [], []
            for left, right in zip(*filled.value.distances(_units(batch))):
                cells, limit = nearest_cells(left, right, filled.value.held, max(k + 1, math.ceil(share * rows)))
                own = np.unique(np.array(cells, np.int64) // k_right)
                reach.append(limit)
                blocks.append(np.unique(np.repeat(first[own] - np.cumsum(several[own]) + several[own], several[own]) + np.arange(several[own].sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("query"), batch.column("embedding"), pa.array(reach, pa.float64()), pa.array(blocks, pa.list_(pa.int64()))],
                ["query", "embedding", "reach", "blocks"],
            )

    distinct = asked.groupBy("embedding").agg(F.min("query_id").alias("query"))
    probes = distinct.select("query", "embedding").repartition(-(-n_asked // TASK_QUERIES), "query")
    probes = probes.mapInArrow(probe, "query long, embedding array<double>, reach double, blocks array<long>")
    probes = probes.select("query", "embedding", "reach", F.explode("blocks").alias("block"))
    groups = probes.groupBy("block", F.pmod(F.xxhash64("query"), F.lit(n_asked // BLOCK_QUERIES + 1)).alias("part"))
    groups = groups.agg(F.collect_list(F.struct("query", "reach", "embedding")).alias("asked")).select("block", "asked")
    of_left = [F.element_at(F.lit(x.tolist()), (F.col("l") + 1).cast("int")) for x in (first, several)]
    blocks = placed.groupBy((of_left[0] + F.pmod(F.xxhash64("vec_id"), of_left[1])).alias("block"))
    blocks = blocks.agg(F.collect_list(F.struct("vec_id", "l", "r", "embedding")).alias("held"))

    def rank(batches):
        books = filled.value
        for batch in batches:
            for asked, held in zip(batch.column("asked"), batch.column("held")):
                asked, held = (pa.RecordBatch.from_struct_array(x.values) for x in (asked, held))
                wanted, units = _units(asked), _units(held)
                left, right = books.distances(wanted)
                cell = left[:, held.column("l").to_numpy()] + right[:, held.column("r").to_numpy()]
                score = np.where(cell <= asked.column("reach").to_numpy()[:, None] + 1e-9, wanted @ units.T, -np.inf)
                # The k + 1 best of each query and all that may tie with the last of them.
                last = max(0, held.num_rows - k - 1)
                query, row = np.nonzero((score >= np.partition(score, last, axis=1)[:, last, None] - TIE) & np.isfinite(score))
                ids, score = held.column("vec_id").to_numpy()[row], score[query, row]
                order = np.lexsort((ids, -score.round(TIE_DIGITS), query))
                query, row, ids = query[order], row[order], ids[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) <= k
                query, row, ids = query[best], row[best], ids[best]
                a, b = _vectors(asked)[query], _vectors(held)[row]
                near = np.einsum("nd,nd->n", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (asked.column("query").to_numpy()[query], ids, near)], ["query", "vec_id", "score"])

    scored = groups.join(blocks, "block").select("asked", "held").mapInArrow(rank, "query long, vec_id long, score double")
    nearest = W.partitionBy("query").orderBy(F.round("score", TIE_DIGITS).desc(), "vec_id")
    top = scored.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    lists = top.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    each = asked.join(distinct, "embedding").select("query_id", "query").join(lists, "query")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    out = each.select("query_id", F.posexplode(others).alias("rank", "near"))
    return out.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "near.vec_id", "near.score")
