"""Fingerprints against whole shingle sets."""

import random

import pytest

from botrecon.llm.fingerprints import PIECE_CHARS, containment, fingerprints_of, likeness, merged, overlapping_pieces, packed, unpacked, with_fingerprint
from botrecon.llm.hashing import shingle_sets


def text(rng, words):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def shingles(value):
    return set(shingle_sets([value])[0].tolist())


def test_likeness_and_containment_follow_the_whole_sets(spark):
    rng = random.Random(5)
    rows, true = [], []
    for words in [3, 5, 9, 30, 60, 200, 1000, 5000] * 6:
        a = text(rng, words)
        b = a[: int(len(a) * rng.choice([0.1, 0.5, 0.9]))] + " " + text(rng, rng.choice([0, words, 20 * words]))
        rows.append((len(rows), a, b))
        x, y = shingles(a), shingles(b)
        true.append((len(x & y) / len(x | y), len(x & y) / len(x)))
    frame = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "id long, a string, b string"), "a", "fa"), "b", "fb")
    got = frame.select("id", likeness("fa", "fb").alias("like"), containment("fa", "fb").alias("held")).orderBy("id").collect()
    off = [(abs(r["like"] - t[0]), abs(r["held"] - t[1])) for r, t in zip(got, true)]
    assert max(o[0] for o in off) < 0.25 and sum(o[0] for o in off) / len(off) < 0.05
    assert sum(o[1] for o in off) / len(off) < 0.08


def test_odd_texts_have_defined_fingerprints(spark):
    rows = [(None,), ("",), (" \n",), ("One two",), ("one  TWO",), ("one two three four five six",)]
    frame = with_fingerprint(spark.createDataFrame([(*r, "old") for r in rows], "text string, fingerprint string"))
    found = [r["fingerprint"] for r in frame.collect()]
    assert found[0] == found[1] == found[2] and found[3] == found[4] and len(set(found)) == 3
    pairs = spark.createDataFrame([(found[0], found[1]), (found[0], found[3]), (found[3], found[5])], "a string, b string")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [1.0, 0.0, 0.0]
    assert with_fingerprint(frame.limit(0)).count() == 0


@pytest.mark.parametrize("end", ["", "  \n"])
def test_long_texts_keep_exactly_their_shingles(end):
    rng = random.Random(8)
    value = text(rng, 3000) + " " + "y" * 2500 + "\t \n" + text(rng, 300) + end
    pieces = overlapping_pieces(value, 1000)
    assert len(pieces) > 10 and set().union(*map(shingles, pieces)) == shingles(value)
    long = text(rng, PIECE_CHARS // 5)
    assert fingerprints_of([long, "a"]) == [fingerprints_of([long])[0], fingerprints_of(["a"])[0]]


def test_merged_fingerprints_equal_that_of_the_union():
    rng = random.Random(9)
    a, b = text(rng, 2000), text(rng, 3000)
    both = fingerprints_of([a, b, a + " . . . . " + b])
    joined = set(merged(both[0], both[1]).split())
    assert joined <= set(both[2].split()) and len(joined) > 400


def test_packed_fingerprints_take_half_the_room(spark):
    rng = random.Random(8)
    rows = [(n, text(rng, n)) for n in (0, 1, 6, 300, 3000)]
    frame = with_fingerprint(spark.createDataFrame(rows, "id long, text string")).withColumn("small", packed("fingerprint"))
    for r in frame.withColumn("again", unpacked("small")).collect():
        assert r["again"] == r["fingerprint"]
        assert 2 * len(r["small"]) <= len(r["fingerprint"])
