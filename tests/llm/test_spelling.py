"""Spelling groups against comparing every pair of words, on words invented for these tests."""

import random
import re
from collections import Counter

import pytest

from botrecon.llm import spelling
from botrecon.llm.spelling import spelling_groups


def apart(a, b):
    """Whether exactly one letter is inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zA-ZÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if apart(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x), default=None) for w, v in near.items()}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return rows


def words(seed):
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abcé×") for _ in range(rng.randrange(5, 9))) for _ in range(120)] + ["aaaaa", "aaaaaa", "aaaaaaa", "b" * 300, "b" * 299]
    out = []
    for stem in stems:
        for _ in range(rng.choice([0, 1, 3, 8])):
            at = rng.randrange(len(stem))
            out.append(rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + "b" + stem[at:], stem[:at] + "c" + stem[at + 1 :]]))
    return [w.title() if rng.random() < 0.1 else w for w in stems + out for _ in range(rng.choice([1, 2, 3, 3, 4, 7, 15, 40]))]


@pytest.mark.parametrize("block, group", [(2_048, 8_192), (8, 5)])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, block, group):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    held = words(block)
    texts = [" ".join(held[i::7]) for i in range(7)] + [None, "", "12 _ -", "Straße-straße ЖЖЖЖЖ straße"]
    got = spelling_groups(spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()
    assert {tuple(r) for r in got} == expected(texts) and len(got) == len(expected(texts)) > 100
    assert any(r["form"] and r["root"] != r["form"] for r in got)


def test_an_empty_table_has_no_words(spark):
    assert spelling_groups(spark.createDataFrame([], "text string")).count() == 0
