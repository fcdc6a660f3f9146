"""Fast encoding of whole texts with a ``tokenizers`` file.

Byte-pair encoders never merge across the pieces their pre-tokeniser makes, so
a text's ids are the ids of its chunks in a row.  Natural text repeats its
words; each distinct chunk is encoded once per process and then looked up.
"""

from __future__ import annotations

import os
import re
import threading
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Chunks that one Python process remembers (about 200 MB).
MAX_CHUNKS = 1_000_000
GROUP_CHARS = 1_000_000
# A process that has encoded nothing for so long drops its encoders; Spark may use it for other work.
IDLE_SECONDS = 3.0
# New chunks that are encoded as one text.
ROW_CHUNKS = 50

# A chunk starts at a space that a visible character follows; white space before it stays with the chunk on its left.
SPACE_JOINS_WORD = re.compile(r"(?= \S)")
# str.split also parts texts at these four control characters, which encoders treat as visible.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Texts without these hold only spaces and line breaks that stand alone; there chunks also end at both sides of a line break.
UNEVEN_SPACE = ["  ", " \n", "\n ", "\n\n", *SEPARATORS, *"\t\v\f\r\x85\xa0\u1680", *map(chr, range(0x2000, 0x200B)), *"\u2028\u2029\u202f\u205f\u3000"]
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

# Latin and Cyrillic letters, which don't combine with their neighbours.
LETTERS = "".join(c for c in map(chr, [*range(0x41, 0x250), *range(0x400, 0x530)]) if c.isalpha())
PUNCTUATION = r"[!-/:-@\[-`{-~]{0,3}"


class ChunkEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``keeps_space``: the vocabulary marks a word's leading space (byte-level
    encoders); otherwise white space is dropped and only separates words.
    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str, keeps_space: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_space = keeps_space
        self.mark = "\t" if keeps_space else " \0 "
        (self.mark_id,) = self.tokenizer.encode(self.mark, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {"": b""}
        self.model, self.ends = self.tokenizer.model, {"": b""}
        self.letters = "".join(c for c in LETTERS if len(self.pieces(c)) == 1)
        self.spelling = self.letters_spelling()
        space = " ?" if self.keeps_space else ""
        self.word = re.compile(f"({space}[{self.letters}]+)({PUNCTUATION})" if self.spelling else "(?!)")

    def pieces(self, text: str) -> list[str]:
        """What the vocabulary is applied to."""
        normalizer, parter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in parter.pre_tokenize_str(text)] if parter else [text]

    def letters_spelling(self) -> dict[int, str]:
        """How pieces spell each letter and a leading space; empty if the encoder doesn't spell words letter by letter, apart from punctuation."""
        spelling = {ord(c): self.pieces(c)[0] for c in self.letters}
        if self.keeps_space and spelling:
            spelling[32] = "".join(self.pieces(" a")).removesuffix(spelling[ord("a")])
        words = [(" " if self.keeps_space else "") + self.letters, self.letters[::-1]]
        return spelling if spelling and all(self.pieces(w + ".") == [w.translate(spelling), *self.pieces(".")] for w in words) else {}

    def chunks(self, text: str) -> list[str]:
        if self.keeps_space:
            if text[-1:].isspace() or any(s in text for s in UNEVEN_SPACE):
                return SPACE_JOINS_WORD.split(text)
            return text.replace(" ", "\x1f ").replace("\n", "\x1f\n\x1f").split("\x1f")
        return WHITE_SPACE.split(text) if any(s in text for s in SEPARATORS) else text.split()

    def learn(self, chunks: list[str]) -> None:
        """Encode new chunks: plain words by the vocabulary alone, which saves most of an encoder's time.

        The others go many to a call, parted by a character whose id stands alone, and the few that hold it one by one.
        """
        others = []
        for chunk in chunks:
            if word := self.word.fullmatch(chunk):
                letters, end = word.groups()
                if end not in self.ends:
                    self.ends[end] = array("I", self.tokenizer.encode(end, add_special_tokens=False).ids).tobytes()
                self.known[chunk] = array("I", [t.id for t in self.model.tokenize(letters.translate(self.spelling))]).tobytes() + self.ends[end]
            else:
                others.append(chunk)
        if not others:
            return
        chunks, mark = others, self.mark.strip(" ")
        alone = [c for c in chunks if mark in c or c[-1].isspace()]
        rest = [c for c in chunks if not (mark in c or c[-1].isspace())] if alone else chunks
        rows = [rest[i : i + ROW_CHUNKS] for i in range(0, len(rest), ROW_CHUNKS)]
        for row, coded in zip(rows, self.tokenizer.encode_batch_fast([self.mark.join(row) for row in rows], add_special_tokens=False)):
            ids = np.array(coded.ids, dtype="<u4")
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids)).tolist()
            raw, start = ids.tobytes(), 0
            for chunk, end in zip(row, ends, strict=True):
                self.known[chunk] = raw[4 * start : 4 * end]
                start = end + 1
        for chunk, coded in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[chunk] = array("I", coded.ids).tobytes()

    def encode_group(self, texts: list[str]) -> Iterator[bytes]:
        parts = [self.chunks(t) for t in texts]
        if len(self.known) > MAX_CHUNKS:  # the chunks at hand hold the frequent ones
            self.known = {"": b""} | {c: self.known[c] for part in parts for c in part if c in self.known}
        known = self.known
        found = [list(map(known.get, part)) for part in parts]
        new = {c for part, held in zip(parts, found) if None in held for c, ids in zip(part, held) if ids is None}
        if new:
            self.learn(list(new))
        for part, held in zip(parts, found):
            yield b"".join([known[c] if ids is None else ids for c, ids in zip(part, held)] if new else held)
        drop_when_idle()

    def encode_all(self, texts: Iterable[str | None], end_id: int) -> Iterator[bytes]:
        """Ids of every text (null: empty), each closed by ``end_id``."""
        end = array("I", [end_id]).tobytes()
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > GROUP_CHARS:
                yield from (ids + end for ids in self.encode_group(group))
                group, size = [], 0
        yield from (ids + end for ids in self.encode_group(group))


@lru_cache(maxsize=2)
def shared_encoder(path: str, keeps_space: bool) -> ChunkEncoder:
    """The process's encoder of a file; tasks that reuse the process find the chunks of earlier ones."""
    return ChunkEncoder(path, keeps_space)


_idle = threading.Timer(0, shared_encoder.cache_clear)


def drop_when_idle() -> None:
    """Start the wait for idleness anew; tasks that still hold an encoder keep it."""
    global _idle
    _idle.cancel()
    _idle = threading.Timer(IDLE_SECONDS, shared_encoder.cache_clear)
    _idle.daemon = True
    _idle.start()
