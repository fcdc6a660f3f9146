import random
import re

from botrecon.llm.components import connected
from botrecon.llm.near_duplicates import one_of_each, similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), low[group[i]]) for i in range(len(rows)))


def make_rows():
    """Made-up texts: chains of edited copies, a passage that many share, copies, and odd ones."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    passage = rng.choices(words, k=60)
    texts = []
    for _ in range(12):
        own = rng.choices(words, k=rng.choice([4, 7, 30, 120, 400]))
        for _ in range(rng.choice([1, 3, 12])):
            texts.append(" ".join(own))
            own = list(own)
            for _ in range(rng.choice([0, 1, len(own) // 50 + 1])):
                own[rng.randrange(len(own))] = rng.choice(words)
    texts += [" ".join(rng.choices(words, k=80) + passage) for _ in range(40)]
    texts += [None, "", " \t\n", "One", "one ", "É a b c d e", "é a b c d e", texts[0].upper(), "a\x1cb c"]
    rng.shuffle(texts)
    return [(i * 3 + 5, t) for i, t in enumerate(texts)]


def test_components_match_all_pairs(spark):
    rows = make_rows()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    assert sorted(map(tuple, similar_documents(docs.repartition(5)).collect())) == expected(rows)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in expected(rows)})


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in similar_documents(docs).collect())))
    assert got == sorted(map(str, [(1, 1, 1), (1, 1, 1), (None, 1, 1), (None, 0, None)]))
    assert similar_documents(docs.limit(0)).count() == 0


def test_connected_follows_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    got = {r.node: r.component for r in connected(chain).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 90, 90: 90, 95: 90}


def test_large_group_of_loosely_similar_copies(spark):
    """Made-up texts: edited copies of one text, many of them too far from each other to link directly."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(150):
        own = list(base)
        for at in rng.sample(range(200), 5):
            own[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(docs).collect())) == expected(rows)
