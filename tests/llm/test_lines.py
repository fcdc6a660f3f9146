import random
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from botrecon.llm.hashing import text_groups
from botrecon.llm.lines import Lines, allowed_words, crowded_meetings, keys_by_length, met_first, within_edits, without_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(st.binary(max_size=9).map(lambda x: bytes(c % 3 for c in x)), st.binary(max_size=9).map(lambda x: bytes(c % 3 for c in x)), st.integers(0, 4))
def test_band_agrees_with_the_full_table(a, b, edits):
    assert within_edits(a, b, edits) == (distance(a, b) <= edits)


def expected(rows, edits):
    lines = [(d, n, x.strip(" \t\r")) for d, t in sorted(rows, key=lambda r: r[0]) for n, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if len(x[2]) >= 20]
    gone = {(d, n) for k, (d, n, x) in enumerate(lines) if any(abs(len(x) - len(y)) <= edits and distance(x, y) <= edits for _, _, y in lines[:k])}
    return {d: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in gone) for d, t in rows}


def test_against_all_pairs(spark):
    """Made-up lines, some of them with typing errors."""
    rng = random.Random(3)
    base = ["".join(rng.choices("abé ", k=rng.choice([12, 18, 22, 30, 60]))).strip() for _ in range(25)]

    def typed(line):
        line = list(line)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            k = rng.randrange(len(line))
            line[k : k + rng.randint(0, 1)] = rng.choice(["", "x", "a"])
        return "".join(line)

    rows = [(i, "\n".join(rng.choice(["", "  ", "\t"]) + typed(rng.choice(base)) + rng.choice(["", " \r"]) for _ in range(rng.randint(1, 6)))) for i in range(50)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, "é" * 4000 + "\n" + "é" * 4000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, line int")
    for edits in (1, 2):
        got = without_repeated_lines(docs.repartition(3), edits)
        assert got.columns == ["doc_id", "text", "line", "removed_lines"]
        assert {r.doc_id: r.text for r in got.collect()} == expected(rows, edits)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    line = "the same line in all of them"
    docs = spark.createDataFrame([(1, line), (1, line), (None, line), (2, line)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.text) for r in without_repeated_lines(docs).collect()), key=str)
    assert got == [(1, line), (1, line), (2, ""), (None, line)]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_copies_with_several_changed_words(spark):
    """Made-up lines in several alphabets; changed words are spread out.  What goes has an earlier copy, and no two that stay are copies."""
    rng = random.Random(5)
    letters = ["abcdefgh", "жшщюяé", "漢字仮名交"]
    lines = []
    for k, size in enumerate([10, 11, 14, 19, 20, 29, 47, 75, 110, 130, 250] * 4):
        vocabulary = ["".join(rng.choices(letters[k % 3], k=1 if k % 3 == 2 else rng.randint(1, 9))) for _ in range(300)]
        base = rng.choices(vocabulary, k=size)
        lines.append(base)
        for changes in (1, allowed_words(size), allowed_words(size), allowed_words(size) + 1, 2 * allowed_words(size)):
            copy = list(base)
            for at in sorted(rng.sample(range(size), changes), reverse=True):
                copy[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], ["new"]])
            lines.append(copy)
    rng.shuffle(lines)
    joined = [" ".join(x) for x in lines]
    docs = spark.createDataFrame(list(enumerate(joined)), "doc_id long, text string").repartition(3)
    gone = {r.doc_id for r in without_repeated_lines(docs).where("removed_lines = 1").collect()}

    def copies(a, b):
        if min(len(joined[a]), len(joined[b])) < 20:
            return False
        few = min(len(lines[a]), len(lines[b]))
        if few < 10:
            return distance(joined[a], joined[b]) <= 1
        return abs(len(lines[a]) - len(lines[b])) <= allowed_words(few) and distance(lines[a], lines[b]) <= allowed_words(few)

    earlier = {b: [a for a in range(b) if copies(a, b)] for b in range(len(lines))}
    assert len(gone) > 100
    assert all(earlier[b] for b in gone)
    assert not [(a, b) for b in earlier if b not in gone for a in earlier[b] if a not in gone]


def test_lines_of_few_words_and_odd_lines(spark):
    """Made-up lines: one character may differ; white space of any length at the ends is no difference."""
    rows = [
        (1, "чужая строка из слов"), (2, "чужая строка ия слов"), (3, "чужая строка ияяслов"),
        (4, "https://example.org/a/long/path/without/any/space"), (5, "https://example.org/a/long/path/without/any/spice"),
        (6, " " * 50_000 + "a line between many spaces" + "\t" * 50_000), (7, "a line between many spaces"), (8, " " * 1000),
        (9, "word " * 100_000), (10, "word " * 100_000 + "end"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id for r in without_repeated_lines(docs).where("removed_lines = 1").collect()} == {2, 3, 5, 7, 10}


def test_lines_around_a_common_passage(spark):
    """Made-up lines that share most of their words in one place: only copies of each other are compared."""
    rng = random.Random(9)
    passage = [f"common{k}" for k in range(60)]
    lines = [[f"own{n}x{k}" for k in range(15)] + passage for n in range(200)]
    lines += [["changed", *lines[n][1:]] for n in (3, 70, 150)]
    rows = [(n, " ".join(x)) for n, x in enumerate(lines)]
    met = spark.createDataFrame([(1, ((n, 0), n)) for n, _ in rows], "key long, at struct<first: struct<doc_id: long, line: long>, id: long>")
    pairs = crowded_meetings(met, spark.createDataFrame(rows, "id long, text string")).selectExpr("at.id AS a", "other.id AS b").distinct()
    assert {(r.a, r.b) for r in pairs.collect()} == {(200, 3), (201, 70), (202, 150)}
    rng.shuffle(rows)
    gone = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("removed_lines = 1")
    assert {r.doc_id for r in gone.collect()} == {200, 201, 202}


def test_each_line_meets_one_earlier_line_without_a_join(spark):
    """However many lines share a segment, each is compared with the first indexed one only."""
    rows = [(key, shift, ((n, 0), n)) for key in (1, 2) for n, shift in [(5, 0), *[(k, k % 3) for k in range(6, 206)], (2, 1)]] + [(3, 1, ((7, 0), 7))]
    entries = spark.createDataFrame(rows, "key long, shift int, at struct<first: struct<doc_id: long, line: long>, id: long>")
    met = met_first(entries)
    assert sorted((r.key, r.at.id, r.other.id) for r in met.collect()) == [(key, n, 5) for key in (1, 2) for n in range(6, 206)]
    assert "Join" not in met._jdf.queryExecution().optimizedPlan().toString()


def test_memory_for_keys_does_not_follow_the_size_of_a_batch():
    words = np.random.default_rng(5).integers(0, 5000, (2000, 200))
    texts = pa.array([" ".join(map(str, row)) for row in words])
    tracemalloc.start()
    for _, group in text_groups(texts):
        keys_by_length(Lines(group))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 30_000_000
