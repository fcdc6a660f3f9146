import math

import numpy as np

from botrecon.llm.nearest import BLOCK_ROWS, MAX_CENTROIDS, MultiIndex, nearest_cells, search

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(rows, queries, k):
    good = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in queries:
        if q in good:
            near = [(-(good[q] @ v) / np.linalg.norm(good[q]) / np.linalg.norm(v), i) for i, v in good.items() if i != q]
            out[q] = [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in near)[:k]]
    return out


def test_a_search_of_all_cells_is_exact(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).round(2).tolist(), 0) for i in range(300)]
    rows += [(300 + i, rows[10][1], 0) for i in range(40)]
    rows += [(400, None, 0), (401, [0.0] * 8, 0), (402, [math.nan] * 8, 0), (403, [None] * 8, 0), (404, [1.0], 0), (405, [math.inf] * 8, 0)]
    vectors = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    asked = vectors.where("vec_id % 10 = 0")
    got = {}
    for r in search(vectors, asked, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force(rows, range(0, 410, 10), 5)
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]] and np.allclose([s for _, s in got[q]], [s for _, s in want[q]])
    assert search(vectors.limit(0), asked).count() == 0
    assert search(vectors.where("vec_id = 7"), vectors.where("vec_id = 7")).count() == 0


def test_recall_when_few_cells_are_visited(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 8))
    rows = [(i, (centres[i % 40] + rng.normal(size=8) * 0.4).tolist(), 0) for i in range(4000)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {(r.query_id, r.vec_id) for r in search(vectors, vectors.where("vec_id % 50 = 0"), share=0.3).collect()}
    want = {(q, i) for q, near in brute_force(rows, range(0, 4000, 50), 5).items() for i, _ in near}
    assert len(got & want) / len(want) >= 0.9


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    left, right, held = rng.random(9), rng.random(7), rng.integers(0, 3, 63)
    order = [c for c in np.argsort((left[:, None] + right).ravel()) if held[c]]
    assert nearest_cells(left, right, held, 10**9) == (order, max(left) + max(right))
    enough, limit = nearest_cells(left, right, held, 12)
    assert limit == (left[:, None] + right).ravel()[enough[-1]]
    assert enough == order[: len(enough)] and held[enough].sum() >= 12 > held[enough[:-1]].sum()


def test_small_tables_give_every_neighbour(spark):
    rng = np.random.default_rng(6)
    for n in (3, 6, 8):
        vectors = spark.createDataFrame([(i, rng.normal(size=8).tolist(), 0) for i in range(n)], SCHEMA)
        counts = search(vectors, vectors).groupBy("query_id").count().collect()
        assert {r["count"] for r in counts} == {min(5, n - 1)} and len(counts) == n


def test_blocks_and_codebooks_stay_bounded_for_large_tables():
    rng = np.random.default_rng(3)
    index = MultiIndex(rng.normal(size=(400, 8)), 30_000_000)
    assert len(index.left) == len(index.right) == MAX_CENTROIDS
    index.held = rng.integers(0, 900, len(index.held))
    index.held[:MAX_CENTROIDS] *= 100  # one centroid holds far more vectors than others
    first, several = index.blocks()
    rows = np.zeros(int((first + several).max()))
    for size, start, n in zip(index.held.reshape(MAX_CENTROIDS, -1).sum(axis=1), first, several):
        rows[start : start + n] += size / n
    assert rows.sum() == index.held.sum() and rows.max() <= 3 * BLOCK_ROWS
