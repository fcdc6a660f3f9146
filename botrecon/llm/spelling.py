"""Spelling variants: words one edit apart, each led to its most frequent form.

Words that differ by one inserted, deleted or replaced letter agree in their
first half or in the rest, so they meet in groups of equal halves.  Groups are
packed into blocks of a few thousand words.  A block holds a bitset over its
words for every position and letter.  All words of a block are read against it at
once, letter by letter: one set of bits follows the words that agree so far,
another those with one replaced letter, and a third, read one position further
on, those with one inserted letter.  A block adds up each word's variants and keeps
only its best one, so no list of pairs is ever made.

Null texts have no words.  Repeated documents count as often as they occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botrecon.llm.storage import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
# A form must be so many times as frequent as the word that it corrects.
FORM_RATIO = 2

# Different words that a task counts before it passes the counts on.
HELD_WORDS = 500_000
BLOCK_WORDS = 2_048
# Groups of more words are cut: each word is filed in one cut, and looked up in all of them.
GROUP_WORDS = 8_192


def lowered(text: str | None) -> str:
    """The text with A-Z in lower case and all else as it is."""
    return (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for the words long and frequent enough to compare."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                held.update(WORD.findall(lowered(text.as_py())))
                if len(held) > HELD_WORDS:
                    yield counted(held)
                    held.clear()
        yield counted(held)

    def counted(held: Counter[str]) -> pa.RecordBatch:
        words = [w for w in held if len(w) >= MIN_LETTERS]
        return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([held[w] for w in words], pa.int64())})

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def grouped_halves(words: DataFrame) -> DataFrame:
    """Every word under its halves.

    Two words one edit apart have a common ``size``, the length of the shorter one.
    Either their first ``size // 2`` letters are equal (``side`` 0), or the edit lies
    there and the last ``size - size // 2`` letters are (``side`` 1).
    """
    length = F.char_length("word")
    places = F.array(*[F.struct((length - less).alias("size"), F.lit(side).alias("side")) for less in (0, 1) for side in (0, 1)])
    rows = words.select("word", "n", F.inline(places)).where(F.col("size") >= MIN_LETTERS)
    half = F.floor(F.col("size") / 2).cast("int")
    key = F.when(F.col("side") == 0, F.left("word", half)).otherwise(F.right("word", F.col("size") - half))
    return rows.withColumn("half", key)


def cut_large_groups(rows: DataFrame) -> DataFrame:
    """Add ``cut``, and whether the word is ``filed`` in it; words of the smaller length are looked up in every cut of their group."""
    group = ["size", "side", "half"]
    counts = stored(rows.groupBy(*group).agg(F.count("*").alias("words")).where("words > 1"), "spelling-groups")
    cuts = F.ceil(F.col("words") / GROUP_WORDS).cast("int")
    home = F.pmod(F.xxhash64("word"), F.col("cuts")).cast("int")
    looked_up = F.char_length("word") == F.col("size")
    places = F.when(looked_up, F.sequence(F.lit(0), F.col("cuts") - 1)).otherwise(F.array(home))
    met = rows.join(counts.select(*group, cuts.alias("cuts")), group)
    return met.select("*", F.explode(places).alias("cut")).withColumn("filed", F.col("cut") == home).drop("cuts")


def one_edit_apart(looked_up: list[str], filed: list[str], size: int, side: int) -> np.ndarray:
    """Which filed words are one edit from which looked-up words of ``size`` letters, as a matrix of truth values.

    Side 0 counts those that agree in the first half of the letters, side 1 the others.
    """
    width = -(-len(filed) // 64)
    letters = np.array([list(w.ljust(size + 1, "\0")) for w in filed]).reshape(len(filed), size + 1)

    def packed(truth: np.ndarray) -> np.ndarray:
        out = np.zeros((*truth.shape[:-1], width * 8), np.uint8)
        bits = np.packbits(truth, axis=-1, bitorder="little")
        out[..., : bits.shape[-1]] = bits
        return out.view(np.uint64)

    own = np.array([list(w) for w in looked_up]).reshape(len(looked_up), size)
    alphabet = np.unique(own)
    index = [packed(alphabet[:, None] == letters[:, at][None, :]) for at in range(size + 1)]
    own = np.searchsorted(alphabet, own)
    longer = packed(np.array([len(w) > size for w in filed]))

    equal = np.full((len(looked_up), width), ~np.uint64(0))
    replaced, inserted = np.zeros_like(equal), np.zeros_like(equal)
    half = equal
    for at in range(size):
        if at == size // 2:
            half = equal
        here = index[at][own[:, at]]
        inserted = (inserted | equal) & index[at + 1][own[:, at]]
        replaced = (replaced & here) | (equal & ~here)
        equal = equal & here
    near = (replaced & ~longer) | ((inserted | equal) & longer)
    near &= half if side == 0 else ~half
    return np.unpackbits(near.view(np.uint8), axis=1, count=len(filed), bitorder="little").astype(bool)


def block_variants(words: list[str], counts: list[int], filed: list[bool], size: int, side: int) -> Iterator[tuple[str, int, str, int]]:
    """Each word of a block that has variants there: how many, and the most frequent one with its count."""
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    rows = [i for i in order if len(words[i]) == size]
    columns = [i for i in order if filed[i]]
    if not rows or not columns:
        return
    near = one_edit_apart([words[i] for i in rows], [words[i] for i in columns], size, side)
    longer = np.array([len(words[i]) > size for i in columns])
    # Words of equal length find each other from both sides; longer ones are only found.
    for ours, theirs, found in ((rows, columns, near), ([c for c, is_longer in zip(columns, longer) if is_longer], rows, near[:, longer].T)):
        if not len(ours):
            continue
        numbers, best = found.sum(axis=1), found.argmax(axis=1)
        for at in np.flatnonzero(numbers):
            form = theirs[best[at]]
            yield words[ours[at]], int(numbers[at]), words[form], counts[form]


def variants(rows: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word ``best`` with ``best_n``, for words that have near words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[dict] = []
        for group in whole_groups(batches):
            if block and (len(block) + len(group) > BLOCK_WORDS or (block[0]["size"], block[0]["side"]) != (group[0]["size"], group[0]["side"])):
                yield solved(block)
                block = []
            block += group
        if block:
            yield solved(block)

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        held: list[dict] = []
        place = None
        for batch in batches:
            for row in batch.to_pylist():
                here = (row["size"], row["side"], row["half"], row["cut"])
                if here != place and held:
                    yield held
                    held = []
                place = here
                held.append(row)
        if held:
            yield held

    def solved(block: list[dict]) -> pa.RecordBatch:
        found = block_variants([r["word"] for r in block], [r["n"] for r in block], [r["filed"] for r in block], block[0]["size"], block[0]["side"])
        word, n_near, best, best_n = zip(*found, strict=True) if (found := list(found)) else ([], [], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(word, pa.string()), pa.array(n_near, pa.int64()), pa.array(best, pa.string()), pa.array(best_n, pa.int64())],
            ["word", "n_near", "best", "best_n"],
        )

    group = ["size", "side", "half", "cut"]
    dealt = rows.repartition(*group).sortWithinPartitions(*group)
    found = dealt.mapInArrow(read, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("order"), F.col("best"))).alias("b")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "b.best", (-F.col("b.order")).alias("best_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """The end of every chain of ``word`` to ``form``, as ``root``; each pass doubles the steps that are covered."""
    known = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = known.select(F.col("word").alias("at"), F.col("root").alias("further"))
        moved = stored(known.join(ahead, F.col("root") == F.col("at"), "left").select("word", F.coalesce("further", "root").alias("root"), F.col("at").isNotNull().alias("moved")), "spelling-roots")
        known = moved.select("word", "root")
        if moved.where("moved").limit(1).count() == 0:
            return known


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Every compared word with its count ``n``, its near words, its ``form`` and the ``root`` of its group.

    A word's form is its most frequent near word (ties: the first in code-point
    order) if that is at least twice as frequent, else null.  Following forms
    from word to word ends at the root; counts grow on the way, so it does end.
    """
    words = stored(count_words(docs), "word-counts")
    near = variants(cut_large_groups(grouped_halves(words)))
    is_form = F.col("best_n") >= FORM_RATIO * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"),
    )
    rows = stored(rows, "spelling-forms")
    roots = last_forms(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
