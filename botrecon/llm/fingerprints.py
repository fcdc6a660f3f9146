"""Document fingerprints: every shingle hash below a fixed share of the hash range.

A fingerprint is a bound and the sorted hashes of the text's five-word shingles
below it, as hexadecimal numbers of equal width.  The bound is the same for all
longer texts, so the fingerprint grows with the text: a short document can be
found inside a much longer one, and fingerprints of several texts merge into
that of their union.  Texts too short for that bound keep their smallest hashes
up to a minimum number, under a higher bound of their own; two fingerprints are
compared below the lower of their bounds, where both are complete.

Null texts count as empty.  A text without words has no hashes; it is like
others without words and unlike all else.  Texts of fewer than five words are one
shingle.  Texts with equal shingles have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from botrecon.llm.hashing import SHINGLE_WORDS, shingle_sets, text_groups

# The share of all shingles that longer texts keep, and what every text keeps at least (or all it has).
SHARE = 1 / 8
LEAST = 32
HASH_BYTES = 6
RANGE = 1 << 8 * HASH_BYTES
PIECE_CHARS = 1_000_000
WHITE_SPACE = " \t\n\v\f\r"


def overlapping_pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Parts of a long text that together have exactly its shingles: each repeats the last words of the one before."""
    text = text.rstrip(WHITE_SPACE)
    pieces, start, length = [], 0, size
    while start + length < len(text):
        ends = [at for c in WHITE_SPACE if (at := text.find(c, start + length)) >= 0]
        if not ends:
            break
        piece = text[start : min(ends)]
        head = piece
        for _ in range(SHINGLE_WORDS - 1):
            head = head.rstrip(WHITE_SPACE)
            head = head[: max(head.rfind(c) for c in WHITE_SPACE) + 1]
        if head.strip(WHITE_SPACE):
            pieces.append(piece)
            start, length = start + len(head), size
        else:
            length *= 2  # a few enormous words
    return [*pieces, text[start:]]


def sketch(hashes: np.ndarray, share: float = SHARE, least: int = LEAST) -> str:
    """The fingerprint of one text from the sorted hashes of its shingles."""
    kept = np.minimum(hashes >> np.uint64(64 - 8 * HASH_BYTES), np.uint64(RANGE - 2))
    kept = kept[np.concatenate([kept[:1] == kept[:1], kept[1:] != kept[:-1]])]
    bound = int(share * RANGE)
    below = int(np.searchsorted(kept, np.uint64(bound)))
    if below < least:
        below = min(least, len(kept))
        bound = int(kept[below]) if below < len(kept) else RANGE - 1
    held = np.concatenate([np.array([bound], np.uint64), kept[:below]])
    return held.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES :].tobytes().hex(" ", HASH_BYTES)


def fingerprints_of(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text."""
    out = []
    long = [len(t or "") > PIECE_CHARS for t in texts]
    values, counts = shingle_sets(["" if cut else t for t, cut in zip(texts, long)])
    for text, cut, own in zip(texts, long, np.split(values, np.cumsum(counts)[:-1])):
        if cut:
            own = np.unique(np.concatenate([shingle_sets([piece])[0] for piece in overlapping_pieces(text)]))
        out.append(sketch(own))
    return out


def with_fingerprint(rows: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column; a column that already has the name is replaced."""
    kept = [c for c in rows.columns if c != name]
    at = kept.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch.column(at)):
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(fingerprints_of(texts), pa.string())], names)

    rows = rows.select(*[F.col(f"`{c}`") for c in kept])
    names = [*kept, name]
    return rows.mapInArrow(add, StructType([*rows.schema.fields, StructField(name, StringType())]))


def packed(fingerprint: Column | str) -> Column:
    """A fingerprint as bytes, less than half as long, to store or send many of them."""
    return F.unhex(F.replace(F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint, F.lit(" "), F.lit("")))


def unpacked(fingerprint: Column | str) -> Column:
    """The fingerprint that ``packed`` made bytes of."""
    return F.rtrim(F.regexp_replace(F.lower(F.hex(fingerprint)), f"(.{{{2 * HASH_BYTES}}})", "$1 "))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once and use it several times."""
    return F.get(F.transform(F.array(value), use), 0)


def _shared(a: Column | str, b: Column | str, share: Callable[[Column, Column, Column], Column]) -> Column:
    """A share made of the numbers of hashes below the lower bound: the first's, the second's and those of both."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))

    def below(held: Column, other: Column) -> Column:
        return F.filter(F.slice(held, 2, F.size(held)), lambda h: (h < F.get(held, 0)) & (h < F.get(other, 0)))

    def counted(kept: Column) -> Column:
        numbers = F.struct(F.size(kept["a"]).alias("a"), F.size(kept["b"]).alias("b"), F.size(F.array_intersect(kept["a"], kept["b"])).alias("both"))
        return _once(numbers, lambda n: share(n["a"], n["b"], n["both"]))

    split = F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b"))
    found = _once(split, lambda s: _once(F.struct(below(s["a"], s["b"]).alias("a"), below(s["b"], s["a"]).alias("b")), counted))
    return F.when(a == b, 1.0).otherwise(F.coalesce(found, F.lit(0.0)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of all shingles of two texts that both have, from 0 to 1; equal fingerprints give 1."""
    return _shared(a, b, lambda ours, theirs, both: F.try_divide(both, ours + theirs - both))


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the first text's shingles that the second has too; 0 where the first has none to compare."""
    return _shared(a, b, lambda ours, theirs, both: F.try_divide(both, ours))


def merged(a: str, b: str) -> str:
    """The fingerprint of two texts taken together, below the lower of their bounds."""
    (bound_a, *ours), (bound_b, *theirs) = a.split(" "), b.split(" ")
    bound = min(bound_a, bound_b)
    return " ".join([bound, *sorted(h for h in {*ours, *theirs} if h < bound)])
