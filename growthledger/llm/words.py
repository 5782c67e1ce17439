"""Vectorized word tokenization and hashing, in batches with a bounded number of characters.

A word is a lowercased sequence of letters, marks and digits. In scripts that are written without
spaces, every character is a word.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from growthledger.llm.rows import chunk_by_size

PASSAGE_CHARS = 1 << 17

# Unicode has no letters beyond its first four planes.
CODE_POINTS = 0x40000

# Unicode blocks: Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, CODE_POINTS),
)

# The odd integer nearest to 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


class Passage(NamedTuple):
    """A chunk of the text at index `row`, starting at code point `offset`."""

    row: int
    offset: int
    text: str


def iter_strings(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Lazily decode an Arrow column into Python strings."""
    return (text.as_py() for text in texts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def casefold_code_points(text: str) -> np.ndarray:
    """Return each character's lowercase code point, negated for unspaced scripts and 0 for non-word characters."""
    return _casefold_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip"
    )


@cache
def _casefold_table() -> np.ndarray:
    characters = map(chr, range(CODE_POINTS))
    table = np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ],
        np.int32,
    )
    for start, end in _UNSPACED_SCRIPTS:
        table[start:end] *= -1
    return table


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(PASSAGE_CHARS, base, np.uint64))


def split_passages(texts: Iterable[str]) -> Iterator[Passage]:
    """Split texts into passages of at most PASSAGE_CHARS, at word boundaries where possible. Skip empty texts."""
    for row, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = start + PASSAGE_CHARS
            if end < len(text) and len(
                boundaries := np.flatnonzero(casefold_code_points(text[start:end]) <= 0)
            ):
                end = start + int(boundaries[-1]) + 1
            yield Passage(row, start, text[start:end])
            start = end


class WordBatch:
    """The words of a batch of passages, stored in order as parallel arrays.

    For each word, `row` is the index of its source text, `start` and `end` are its code point offsets
    in that text, `hashes` holds its hash, and `first` is true if it is the first word of a passage.
    """

    def __init__(self, passages: list[Passage]):
        self._text = " ".join(passage.text for passage in passages)
        codes = casefold_code_points(self._text)
        joinable = np.concatenate([[False], codes > 0, [False]])
        is_boundary = ~(joinable[:-1] & joinable[1:])
        in_word = codes != 0
        self._from = np.flatnonzero(in_word & is_boundary[:-1])
        self._to = np.flatnonzero(in_word & is_boundary[1:]) + 1
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            codes.view(np.uint32) * _powers(HASH_BASE)[: len(codes)], out=self._sums[1:]
        )

        passage_starts = np.cumsum(
            [0] + [len(passage.text) + 1 for passage in passages]
        )
        passage_indices = np.repeat(
            np.arange(len(passages)),
            np.diff(np.searchsorted(self._from, passage_starts)),
        )
        shift = (
            np.array([passage.offset for passage in passages]) - passage_starts[:-1]
        )[passage_indices]
        self.row = np.array([passage.row for passage in passages])[passage_indices]
        self.start, self.end = self._from + shift, self._to + shift
        self.first = np.diff(passage_indices, prepend=-1) != 0
        self.hashes = splitmix64(self._hash(self._from, self._to))

    def __len__(self) -> int:
        return len(self.row)

    def prefixes(self, length: int) -> np.ndarray:
        """Hash the first `length` characters of each word."""
        return self._hash(self._from, np.minimum(self._from + length, self._to))

    def suffixes(self, length: int) -> np.ndarray:
        """Hash the last `length` characters of each word."""
        return self._hash(np.maximum(self._to - length, self._from), self._to)

    def spellings(self, indices: np.ndarray) -> list[str]:
        """Return the words at `indices` as lowercase strings."""
        bounds = zip(
            self._from[indices].tolist(), self._to[indices].tolist(), strict=True
        )
        return [self._text[start:end].lower() for start, end in bounds]

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute polynomial hashes from prefix sums, using inverse powers to make them position-independent."""
        return (self._sums[ends] - self._sums[starts]) * _powers(
            pow(HASH_BASE, -1, 1 << 64)
        )[starts]


def tokenize(texts: Iterable[str]) -> Iterator[WordBatch]:
    """Tokenize the texts, in order, into non-empty batches that each cover at most PASSAGE_CHARS characters."""
    batches = chunk_by_size(
        split_passages(texts), lambda passage: len(passage.text) + 1, PASSAGE_CHARS
    )
    return filter(len, map(WordBatch, batches))
