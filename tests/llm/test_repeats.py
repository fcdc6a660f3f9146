import random
from collections import Counter

import numpy as np

from botrecon.llm.repeats import multikey_order, without_repeats


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        out.append((bytes(b for b, g in zip(d, gone) if not g), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())))
    return out


def test_against_all_strings(spark):
    """Made-up texts that share passages of lengths around the limit, with differing surroundings."""
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefghij é\n", k=n))
    shared = [text(n) for n in (150, 185, 190, 195, 260, 420, 900)]
    texts = []
    for _ in range(70):
        parts = []
        for _ in range(rng.randint(1, 4)):
            s = rng.choice(shared)
            a = rng.choice([0, 0, rng.randrange(60)])
            parts += [text(rng.choice([0, 3, 90, 400])), s[a : len(s) - rng.choice([0, 0, rng.randrange(60)])]]
        texts.append("".join(parts))
    texts += [texts[0], texts[0], None, "", "a" * 200, "ab" * 150, "x" + "q" * 201, shared[4][:200], text(5000)]
    docs = spark.createDataFrame([(i * 7, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, place int").repartition(5)
    got = {r.doc_id // 7: (bytes(r.kept), len(r.spans)) for r in without_repeats(docs).collect()}
    want = expected(texts)
    assert [k for k in range(len(texts)) if got[k] != want[k]] == []


def test_repeated_rows_missing_ids_and_empty_table(spark):
    long = "".join(random.Random(1).choices("abcdef", k=300))
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (2, "x" + long)], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.kept)) for r in without_repeats(docs).collect()) == [("1", 0), ("1", 0), ("2", 1), ("None", 300)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_multikey_order_sorts_rows():
    words = np.random.default_rng(0).integers(0, 3, (500, 6)).astype(">u8")
    assert words[multikey_order(words)].tolist() == sorted(words.tolist())
