"""Language identification of texts that may mix languages.

Each language is a table of byte four-gram probabilities.  A text is a row of
short segments, each drawn from one language; expectation-maximisation
estimates the languages' shares from the segments' likelihoods, and a penalised
likelihood decides how many languages the text really has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that each language's table is learned from (expected number; drawn by a hash of doc_id).
DOCS_PER_LANGUAGE = 3_000
TABLE_BITS = 18
SEGMENT = 64
EM_STEPS = 12
# A further language must raise the log likelihood by this much for every doubling of the number of segments.
PENALTY = 6.0
# Overlapping four-grams repeat each byte's evidence four times.
TEMPER = 0.25
CHUNK_BYTES = 1_000_000
# Four-grams of a text that are looked up at a time; a multiple of SEGMENT.
BLOCK_GRAMS = 4096 * SEGMENT
UNDETERMINED = "und"

# ASCII letters in lower case and all bytes beyond ASCII stay; everything else is a space.
LETTER_BYTES = bytes(c if chr(c).islower() and c < 128 or c >= 128 else 32 for c in range(256))


def letters(text: str | None) -> np.ndarray:
    """The text's letters as bytes, words parted by one space, with a margin of spaces."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(LETTER_BYTES).split()
    return np.frombuffer(b" " + b" ".join(words) + b"   ", np.uint8)


def four_grams(data: np.ndarray) -> np.ndarray:
    """Table slots of all byte four-grams."""
    x = data.astype(np.uint32)
    gram = x[:-3] | x[1:-2] << np.uint32(8) | x[2:-1] << np.uint32(16) | x[3:] << np.uint32(24)
    return (gram * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


def gram_blocks(data: np.ndarray) -> Iterator[np.ndarray]:
    """The four-grams of a text of any length in blocks of bounded size."""
    for at in range(0, len(data) - 3, BLOCK_GRAMS):
        yield four_grams(data[at : at + BLOCK_GRAMS + 3])


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by slot and language."""

    languages: list[str]
    table: np.ndarray


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit the tables on a bounded sample of rows with ``doc_id``, ``text`` and a non-null ``lang``."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    share = {r["lang"]: min(1.0, docs_per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 0), np.float32))
    keep = F.element_at(F.create_map(*[F.lit(x) for kv in share.items() for x in kv]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < keep * 1_000_000)

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                own = counts.setdefault(lang, np.zeros(1 << TABLE_BITS, np.int64))
                for grams in gram_blocks(letters(text.as_py())):
                    own += np.bincount(grams, minlength=1 << TABLE_BITS)
        for lang, own in counts.items():
            slots = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots, pa.int32()), pa.array(own[slots])], ["lang", "slot", "n"])

    totals = sample.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(share)
    counts = np.zeros((1 << TABLE_BITS, len(languages)))
    counts[totals["slot"], pd.Categorical(totals["lang"], languages).codes] = totals["n"]
    smoothed = counts + 0.1
    return LanguageModel(languages, (np.log(smoothed / smoothed.sum(axis=0)) * TEMPER).astype(np.float32))


def _mix(fit: np.ndarray, doc: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and the log likelihood they reach."""
    size = np.diff(np.append(first, len(doc)))[:, None]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        part = fit * shares[doc]
        part /= part.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(part, first) / size
        shares /= shares.sum(axis=1, keepdims=True) + 1e-300
    return shares, np.add.reduceat(np.log((fit * shares[doc]).sum(axis=1) + 1e-300), first)


def infer_shares(model: LanguageModel, texts: list[np.ndarray]) -> np.ndarray:
    """Each text's language shares; languages outside the selected set have none."""
    segments = np.array([-(-(len(t) - 3) // SEGMENT) for t in texts])
    doc = np.repeat(np.arange(len(texts)), segments)
    first = np.cumsum(segments) - segments
    sums = [np.add.reduceat(model.table[grams], np.arange(0, len(grams), SEGMENT)) for t in texts for grams in gram_blocks(t)]
    score = np.concatenate(sums).astype(np.float64)
    fit = np.exp(score - score.max(axis=1, keepdims=True))
    full, _ = _mix(fit, doc, first, np.ones((len(texts), len(model.languages))))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, best_value = None, None
    growing = np.ones(len(texts), bool)  # texts that every language added so far has improved
    for n in range(1, len(model.languages) + 1):
        shares, value = _mix(fit, doc, first, (rank < n).astype(float))
        value -= PENALTY * n * np.log2(segments + 1)
        if best is None:
            best, best_value = shares, value
            continue
        better = growing = growing & (value > best_value)
        if not better.any():
            break
        best, best_value = np.where(better[:, None], shares, best), np.where(better, value, best_value)
    return best


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``row`` (the document's columns), ``lang_pred`` and ``score`` (that language's share of the text).

    Only the text is looked at.  A text that is null or has no letter is ``und`` with score 0, as is every text when the
    model knows no language.  Ties go to the first language by name; repeated rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for column in columns:
            pred, score = [UNDETERMINED] * len(column), [0.0] * len(column)
            held, places, size = [], [], 0

            def settle():
                for k, shares in zip(places, infer_shares(known, held)):
                    top = int(shares.argmax())
                    pred[k], score[k] = known.languages[top], float(min(1.0, shares[top]))

            for k, text in enumerate(column):
                text = text.as_py()
                if not text or not known.languages or not any(map(str.isalpha, text)):
                    continue
                held.append(letters(text))
                places.append(k)
                size += len(held[-1])
                if size > CHUNK_BYTES:
                    settle()
                    held, places, size = [], [], 0
            if held:
                settle()
            yield pa.StructArray.from_arrays([pa.array(pred, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    # Only texts go through Python.  As nondeterministic, the function isn't run again for a filter on its result.
    found = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
    return docs.select(F.struct("*").alias("row"), found("text").alias("found")).select("row", "found.*")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents outside the held-out quarter and predict the language of all."""
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), model).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_with_language(docs: DataFrame) -> DataFrame:
    """The documents in which a language can be told, with all their columns; a missing ``lang`` is filled in.

    If no document has a ``lang`` to learn from, all texts with letters stay, as ``und``.
    """
    model = learn_languages(docs)
    told = F.col("lang_pred") != UNDETERMINED if model.languages else F.col("row.text").rlike(r"\p{L}")
    found = identify(docs, model).where(told)
    columns = [F.coalesce("row.lang", "lang_pred").alias("lang") if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns]
    return found.select(*columns)
