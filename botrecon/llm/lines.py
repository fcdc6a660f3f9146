"""Removal of repeated lines, also when copies differ in some words or by typing errors.

Equal lines are found by hash.  Lines of ten words or more are copies if they differ in a
few words only (``allowed_words``), shorter ones if they are one character apart.

Of ``edits + 1`` segments of a line, at least one is untouched in a copy within ``edits``
edits, and for one of these the edits before it are as many as the segments before it.  So
every line is indexed by its segments, by classes of length, and probed with its own
substrings at the few places to which so many edits can move a segment.  Lines that meet
are checked with a banded, bit-parallel edit distance.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from botrecon.llm.hashing import ByteRanges, mixed, text_groups
from botrecon.llm.storage import stored
from botrecon.operators.lookups import checked_broadcast

# Shorter lines say too little to be copies of each other.
MIN_CHARS = 20
# From this number of words on, copies may differ in words; below, by one character.
MANY_WORDS = 10
# Times that lines are compared with the first of those they meet, before all pairs of the rest are.
FIRST_ROUNDS = 3
# More lines than this that meet in one segment are compared only if they also share a word that is rare among them.
CROWD = 20
# Times that what two lines don't share yet is split again; each halves it or better.
ROUNDS = 6
# Keys of segments are hashes of 48 bits, which take less room on disk; what meets by chance is compared like the rest.
KEY_BITS = -1 << 16
# Marks keys of lines of few words among those of words; no segment moves so far.
TYPED = 1 << 30
# Characters of scripts without spaces; each counts as a word.
UNSPACED = ((0x2E80, 0xA4CF), (0xF900, 0xFAFF), (0x20000, 0x2FFFF))
_UNSPACED = "".join(f"{chr(low)}-{chr(high)}" for low, high in UNSPACED)
WORD = re.compile(rf"[{_UNSPACED}]|[^ \t\n\v\f\r{_UNSPACED}]+")


def allowed_words(count: int) -> int:
    """Words that may be inserted, deleted or replaced between copies of which the shorter has ``count``."""
    return min(count // MANY_WORDS, isqrt(count))


def within_edits(a: str | bytes | list[str], b: str | bytes | list[str], edits: int) -> bool:
    """Whether two sequences are at most ``edits`` insertions, deletions or substitutions apart.

    Only the band of cells up to ``edits`` off the diagonal is computed.  Its bits say where the distance grows (``up``) or
    falls (``down``) from one item of ``a`` to the next; the top bit is the item ``edits`` ahead of that of ``b``.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > edits:
        return False
    if len(a) <= edits:
        return True
    places: dict = {}  # bits of an item's places in the band, and the step that they belong to
    top = 2 * edits + 1
    band = (1 << top + 1) - 1
    up, down, apart = band & ~((1 << edits + 1) - 1), 0, edits
    diagonal = len(a) - edits  # items of b after which the band's top has reached the end of a
    most = edits + len(b) - diagonal
    for k in range(-edits, len(b)):
        if k < diagonal:
            bits, step = places.get(a[k + edits], (0, k))
            places[a[k + edits]] = bits >> k - step | 1 << top, k
        if k < 0:
            continue
        bits, step = places.get(b[k], (0, k))
        same = bits >> k - step
        level = ((((same & up) + up) ^ up) | same | down) & band
        more, less = down | band & ~(level | up), level & up
        if k < diagonal:
            apart += not level >> top
        else:
            last = top - 1 - (k - diagonal)
            apart += (more >> last & 1) - (less >> last & 1)
        if apart > most:
            return False
        level >>= 1
        up, down = less | band & ~(level | more), level & more
    return apart <= edits


class Lines:
    """Bounds and hashes of the lines of several texts that are long enough, without white space at their ends."""

    def __init__(self, texts: list[str | None]):
        rows = [t or "" for t in texts]
        self.data = np.frombuffer("\n".join([*rows, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        end = np.flatnonzero(self.data == 10)
        start = np.concatenate([[0], end[:-1] + 1])
        doc = np.searchsorted(np.cumsum([len(r) + 1 for r in rows]), start, side="right")
        line = np.arange(len(start)) - np.searchsorted(doc, doc)
        solid = np.flatnonzero((self.data != 32) & (self.data != 9) & (self.data != 13))
        start, end = solid[np.searchsorted(solid, start)], solid[np.searchsorted(solid, end) - 1] + 1
        keep = end - start >= MIN_CHARS
        self.start, self.end, self.doc, self.line = (x[keep] for x in (start, end, doc, line))
        self.ranges = ByteRanges(self.data)
        self.id = self.ranges.hashes(self.start, self.end)

    def keep(self, chosen: np.ndarray) -> None:
        self.start, self.end, self.doc, self.line, self.id = (x[chosen] for x in (self.start, self.end, self.doc, self.line, self.id))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of all words of all texts."""
        inside = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        alone = reduce(np.logical_or, [(self.data >= low) & (self.data <= high) for low, high in UNSPACED])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | alone[1:] | alone[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    def word_counts(self) -> np.ndarray:
        start, _ = self.words()
        return np.searchsorted(start, self.end) - np.searchsorted(start, self.start)


def segment_keys(lines: Lines, edits: int, few_words: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index and probe keys of lines, on demand only those of few words, the line of each, and how far its segment lies from the indexed place."""
    keys, owner, shifts = [], [], []
    every, length = np.arange(len(lines.start)), lines.end - lines.start
    wanted = lines.word_counts() <= MANY_WORDS if few_words else length > 0  # one word more than a copy of them can have

    def add(size, segment, start, chosen):
        first, last = segment * size // (edits + 1), (segment + 1) * size // (edits + 1)
        at = lines.start + start + first
        ok = chosen & (start + first >= 0) & (at + last - first <= lines.end)
        value = lines.ranges.hashes(at[ok], (at + last - first)[ok])
        keys.append(mixed(value + mixed((size[ok] * (edits + 1) + segment).astype(np.uint64))))
        owner.append(every[ok])
        shifts.append(np.full(int(ok.sum()), start))

    for segment in range(edits + 1):
        add(length, segment, 0, wanted)
        for less in range(edits + 1):
            left, right = segment, edits - segment  # edits that can lie before and after the segment
            for shift in range(max(-left, less - right), min(left, less + right) + 1):
                add(length - less, segment, shift, wanted & (length - less >= MIN_CHARS))
    return np.concatenate(keys), np.concatenate(owner), np.concatenate(shifts)


@lru_cache(maxsize=None)
def segment_places(shortest: int, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number, place, whether that counts from the line's end, and shift of all segments to index (shift 0) or probe.

    Segments of the first half can be moved by the edits before them, those of the second half by the edits after them.
    """
    size, rows = shortest // (edits + 1), []
    for segment in range(edits + 1):
        behind = edits - segment
        reach, place = (segment, segment * size) if segment <= behind else (behind, -(behind + 1) * size)
        rows += [(segment, place + shift, segment > behind, shift) for shift in range(-reach, reach + 1)]
    segment, place, from_end, shift = zip(*rows)
    return np.array(segment, np.uint64), np.array(place), np.array(from_end), np.array(shift)


def word_keys(lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index and probe keys of segments of whole words, the line of each, and how far it lies from the indexed place.

    A class holds the lines from ``shortest`` to under ``longest`` words, and the longer ones that can be copies of these.
    """
    keys, owner, shifts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    start, end = lines.words()
    words = ByteRanges(lines.ranges.hashes(start, end))
    first = np.searchsorted(start, lines.start)
    count = np.searchsorted(start, lines.end) - first
    shortest, most = MANY_WORDS, int(count.max(initial=0))
    while shortest <= most:
        edits, longest = allowed_words(shortest), shortest + 1
        while longest < shortest * 5 // 4 and allowed_words(longest) == edits:
            longest += 1
        chosen = np.flatnonzero((count >= shortest) & (count < longest + edits))
        if len(chosen):
            segment, place, from_end, shift = segment_places(shortest, edits)
            size = shortest // (edits + 1)
            at = place + np.where(from_end, count[chosen, None], 0)
            line, probe = np.nonzero((at >= 0) & (at + size <= count[chosen, None]))
            begin = first[chosen[line]] + at[line, probe]
            keys.append(mixed(words.hashes(begin, begin + size) + mixed(segment[probe] + np.uint64(shortest << 20))))
            owner.append(chosen[line])
            shifts.append(shift[probe])
        shortest = longest
    return np.concatenate(keys), np.concatenate(owner), np.concatenate(shifts)


def read_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and ``id`` (hash) of every line that is long enough."""

    def read(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at, texts in text_groups(batch.column("text")):
                own = Lines(texts)
                yield pa.RecordBatch.from_arrays([pa.array(ids[at + own.doc]), pa.array(own.line), pa.array(own.id.view(np.int64))], ["doc_id", "line", "id"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, line long, id long")


def _shared(entries: DataFrame, name: str) -> DataFrame:
    """Entries whose key belongs to more than one line."""
    key = W.partitionBy("key")
    several = entries.select("*", F.min("id").over(key).alias("low"), F.max("id").over(key).alias("high")).where("low != high")
    return stored(several.drop("low", "high"), name)


def keys_by_length(lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of lines of many words, and with the shift ``TYPED`` those of lines of few words."""
    keys, owner, shift = word_keys(lines)
    typed, typed_owner, _ = segment_keys(lines, 1, True)
    return np.concatenate([keys, typed]), np.concatenate([owner, typed_owner]), np.concatenate([shift, np.full(len(typed), TYPED)])


def line_keys(docs: DataFrame, keys_of: Callable[[Lines], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """``key``, ``id`` and ``shift`` of the lines' segments that share a key with another line."""

    def index(batches):
        seen: set[int] = set()  # copies within a task are indexed once
        for batch in batches:
            for _, texts in text_groups(batch.column("text")):
                own = Lines(texts)
                new = np.zeros(len(own.id), bool)
                for k, line in enumerate(own.id.tolist()):
                    new[k] = line not in seen
                    seen.add(line)
                own.keep(new)
                keys, owner, shift = keys_of(own)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64) & KEY_BITS), pa.array(own.id[owner].view(np.int64)), pa.array(shift.astype(np.int32))], ["key", "id", "shift"])

    return _shared(docs.select("text").mapInArrow(index, "key long, id long, shift int"), "line-keys")


def split_rest(key: int, rest: str, less: int | None, edits: int) -> list[tuple[int, str]]:
    """Keys and rests after one more segment is matched; ``less`` is what the other line is shorter by, None for an indexed line."""
    size, out = len(rest) - (less or 0), []
    for segment in range(edits + 1):
        first, last = segment * size // (edits + 1), (segment + 1) * size // (edits + 1)
        left, right = segment, edits - segment
        for shift in [0] if less is None else range(max(-left, less - right), min(left, less + right) + 1):
            if first + shift >= 0 and last + shift <= len(rest):
                said = hashlib.blake2b(rest[first + shift : last + shift].encode(), digest_size=8, key=b"%d %d" % (key, segment)).digest()
                out.append((int.from_bytes(said, "little", signed=True), rest[: first + shift] + rest[last + shift :]))
    return out


def candidate_pairs(texts: DataFrame, edits: int) -> DataFrame:
    """Pairs ``a``-``b`` of lines that agree segment by segment until next to nothing is left.

    Lines that share one segment can be many, such as copies of a passage with different words in it.  What lies outside
    the shared segment is still within ``edits`` edits, so it is split and matched again, ``ROUNDS`` times.
    """
    schema = "key long, rest string, id long, less int"

    def narrow(batches):
        for batch in batches:
            rows = [(key, rest, r["id"], r["less"]) for r in batch.to_pylist() for key, rest in split_rest(r["key"], r["rest"], r["less"], edits)]
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.string(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "rest", "id", "less"])

    less = F.explode(F.array(F.lit(None).cast("int"), *[F.lit(n) for n in range(edits + 1)]))
    entries = texts.select(F.col("text").alias("rest"), "id", less.alias("less"))
    entries = entries.select((F.char_length("rest") - F.coalesce("less", F.lit(0))).cast("long").alias("key"), "rest", "id", "less")
    for _ in range(ROUNDS):
        entries = _shared(entries.mapInArrow(narrow, schema), "line-rests")
    held = entries.where("less IS NULL").select("key", F.col("id").alias("b")).distinct()
    pairs = entries.where("less IS NOT NULL").select("key", F.col("id").alias("a")).distinct().join(held, "key").where("a != b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``id`` and ``text`` of the lines at ``places``."""
    wanted = places.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line", "id")).alias("wanted"))
    texts = docs.join(checked_broadcast(wanted, rows_of=places), "doc_id").select(F.split("text", "\n").alias("all"), F.explode("wanted").alias("w"))
    texts = texts.select("w.id", F.btrim(F.element_at("all", (F.col("w.line") + 1).cast("int")), F.lit(" \t\r")).alias("text"))
    return stored(texts.dropDuplicates(["id"]), "line-texts")


def near_pairs(pairs: DataFrame, texts: DataFrame, edits: int | None) -> DataFrame:
    """The pairs ``a``-``b`` that are within ``edits`` edits of characters, or else of as many words as their length allows."""

    def near(a: str, b: str) -> bool:
        if edits is not None:
            return within_edits(a, b, edits)
        a, b = WORD.findall(a), WORD.findall(b)
        return within_edits(a, b, allowed_words(min(len(a), len(b))))

    def verify(batches):
        for batch in batches:
            both = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist())
            kept = [near(a, b) for a, b in both]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    one = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    two = one.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(two.mapInArrow(verify, "a long, b long"), "near-lines")


def word_sets(texts: DataFrame) -> DataFrame:
    """``id``, ``words`` (hashes of a line's distinct words) and ``most``.

    A copy lacks at most as many of the words as may differ.  So whatever order words are put in, the first one that both
    have is among the first ``most`` of either.
    """

    def read(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for at, group in text_groups(batch.column("text")):
                own = Lines(group)
                start, end = own.words()
                words = own.ranges.hashes(start, end).view(np.int64)
                sets = [np.unique(words[a:b]) for a, b in zip(np.searchsorted(start, own.start), np.searchsorted(start, own.end))]
                most = [allowed_words(int(n)) + 1 for n in own.word_counts()]
                yield pa.RecordBatch.from_arrays([pa.array(ids[at + own.doc]), pa.array(sets, pa.list_(pa.int64())), pa.array(most, pa.int32())], ["id", "words", "most"])

    return texts.select("id", "text").mapInArrow(read, "id long, words array<long>, most int")


def crowded_meetings(met: DataFrame, texts: DataFrame) -> DataFrame:
    """``at`` and an earlier ``other`` that share a ``key`` and also a word that is among the rarest of both in the lines of that key."""
    words = stored(word_sets(texts.join(met.select("at.id").distinct(), "id", "left_semi")), "line-words")
    said = met.join(words, F.col("at.id") == F.col("id")).select("key", "at", "most", F.explode("words").alias("word"))
    counts = said.groupBy("key", "word").agg(F.count(F.lit(1)).alias("lines"))
    rank = F.row_number().over(W.partitionBy("key", "at").orderBy("lines", "word"))
    rare = said.join(counts, ["key", "word"]).withColumn("rank", rank).where("rank <= most AND lines > 1")
    rare = stored(rare.select("key", "word", "at"), "line-rare-words")
    return rare.join(rare.withColumnRenamed("at", "other"), ["key", "word"]).where("other.first < at.first").select("at", "other")


def mistyped_lines(docs: DataFrame, first: DataFrame, keys: DataFrame, edits: int) -> DataFrame:
    """``id`` of the lines with an earlier one within ``edits`` edits; ``keys`` are those of their segments."""
    places = stored(first.join(keys.select("id").distinct(), "id"), "line-places")
    texts = line_texts(docs, places)
    near = near_pairs(candidate_pairs(texts, edits), texts, edits)
    both = near.join(places.toDF("a", "first_a"), "a").join(places.toDF("b", "first_b"), "b")
    return both.select(F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("id"))


def met_first(entries: DataFrame) -> DataFrame:
    """Each entry with the first indexed line of its key as ``other``, if that is an earlier one; never more rows than entries."""
    indexed = F.when(F.col("shift") == 0, F.col("at"))
    return entries.select("*", F.min(indexed).over(W.partitionBy("key")).alias("other")).where("other.first < at.first")


def reworded_lines(docs: DataFrame, first: DataFrame, keys: DataFrame) -> DataFrame:
    """``id`` of lines of ``MANY_WORDS`` or more that differ from an earlier one in a few words.

    Among the lines that are left no two are such copies.  Many lines can meet in one segment, and most are copies of the
    first there.  So each is compared with that one, then those left over with the first of them, and in the end what is
    still left with each other.  Where many are left, such as lines around one common passage, those without a rare word
    in common can't be copies.
    """
    places = stored(first.join(keys.select("id").distinct(), "id"), "line-places")
    texts = line_texts(docs, places)
    entries = stored(keys.join(places, "id").select("key", "shift", F.struct("first", "id").alias("at")), "line-meetings")

    def copies(met: DataFrame) -> DataFrame:
        return near_pairs(met.select(F.col("at.id").alias("a"), F.col("other.id").alias("b")).distinct(), texts, None).select(F.col("a").alias("id")).distinct()

    left, found = entries, []
    for _ in range(FIRST_ROUNDS):
        # Lines before the first indexed one have nothing to be compared with, and that one is done.
        met = met_first(left)
        found.append(copies(met))
        left = stored(met.select("key", "shift", "at").join(found[-1], F.col("at.id") == F.col("id"), "left_anti"), "line-meetings")
    gone = reduce(DataFrame.union, found).distinct()
    left = stored(left.join(gone, F.col("at.id") == F.col("id"), "left_anti"), "line-meetings")
    groups = left.select("key", "at.id").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.bit_xor("id").alias("lines"))
    few = left.join(groups.where(F.col("size") <= CROWD).select("key"), "key", "left_semi")
    indexed = few.where("shift = 0").select("key", F.col("at").alias("other"))
    met = few.join(indexed, "key").where("other.first < at.first").select("at", "other")
    # Neighbouring segments of a passage are shared by the same lines, and one of them is enough.
    crowds = groups.where(F.col("size") > CROWD).groupBy("size", "lines").agg(F.min("key").alias("key")).select("key")
    crowded = stored(left.join(crowds, "key", "left_semi").select("key", "at").distinct(), "line-crowds")
    found.append(copies(met.union(crowded_meetings(crowded, texts))))
    return reduce(DataFrame.union, found)


def repeated_lines(docs: DataFrame, edits: int | None = None) -> DataFrame:
    """``doc_id`` and ``lines``: the numbers of its lines that repeat an earlier line, by ``doc_id`` and then line number."""
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    lines = stored(read_lines(docs), "lines")
    first = lines.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    if edits is None:
        keys = line_keys(docs, keys_by_length)
        typed = F.col("shift") == TYPED
        copies = mistyped_lines(docs, first, keys.where(typed), 1).union(reworded_lines(docs, first, keys.where(~typed).repartition("id").distinct()))
    else:
        copies = mistyped_lines(docs, first, line_keys(docs, lambda own: segment_keys(own, edits)), edits)
    keep = first.join(copies.distinct().withColumn("copy", F.lit(True)), "id", "left").select("id", F.when(F.col("copy").isNull(), F.col("first")).alias("keep"))
    again = lines.join(keep, "id").where(~F.struct("doc_id", "line").eqNullSafe(F.col("keep")))
    return again.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame, edits: int | None = None) -> DataFrame:
    """All documents with ``text`` freed of repeated lines, and ``removed_lines``, their number.

    The first of a group of equal lines stays.  A line goes if an earlier one is within ``edits`` edits, counted in
    characters.  Without ``edits``, lines under ten words may differ by one character, and others by as many words as
    ``allowed_words`` says, at most a tenth, wherever these lie; of the latter lines, some stay whose only earlier copies
    go, but no two that stay are copies of each other.  White space
    at a line's ends does not count, and lines under 20 characters always stay.  Null texts and rows without
    a ``doc_id`` stay as they are; rows that share a ``doc_id`` count as one document.  An empty table gives no rows.
    """
    gone = repeated_lines(docs, edits).toDF("gone_id", "gone_lines")
    rows = docs.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("gone_id"), "left")
    left = F.filter(F.split("row.text", "\n"), lambda x, i: ~F.array_contains("gone_lines", i.cast("long")))
    text = F.when(F.col("gone_lines").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_lines"]
    return rows.select(*columns, F.when(F.col("gone_lines").isNull(), 0).otherwise(F.size("gone_lines")).cast("long").alias("removed_lines"))
