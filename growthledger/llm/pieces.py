"""Approximate matching of benchmark items within an edit budget, using a pigeonhole filter.

If an item is split into k + 1 pieces, at least one is unchanged after k edits. Exact hits on the
pieces therefore locate every match, and only the text around a hit is verified, using Myers'
bit-parallel edit distance (1999). Edits are counted in words, ignoring case, spacing and punctuation.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from growthledger.llm.words import HASH_BASE, tokenize

_FILTER_BITS = 23
_PAIR_BITS = 20


class Leak(NamedTuple):
    """An item's closest match in a text, with its word-level edit distance and code point offsets."""

    item_id: int | None
    distance: int
    start: int
    end: int


def closest_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance between `pattern` and any span of `text`, and the end of the first such span.

    Each column of the edit matrix is encoded as two bit vectors marking its positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero
        if distance < best[0]:
            best = (distance, end)
    return best


def ngram_hashes(words: np.ndarray, lengths: Iterable[int]) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams for each n in `lengths`, which must be in ascending order."""
    hashes, current_length = words, 1
    for length in lengths:
        while current_length < length:
            hashes = hashes[:-1] * HASH_BASE + words[current_length:]
            current_length = current_length + 1
        yield hashes


def _bigram_slots(words: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each word bigram."""
    return (next(ngram_hashes(words, [2])) >> (64 - _PAIR_BITS)).astype(np.int32)


class Item(NamedTuple):
    """A benchmark item with its hashed `words` and its `budget`, the maximum edit distance for a match."""

    item_id: int | None
    words: np.ndarray
    budget: int

    def pieces(self) -> set[tuple[int, int]]:
        """Split the item into `budget` + 1 pieces and return the hash and length of each."""
        boundaries = [
            len(self.words) * piece // (self.budget + 1)
            for piece in range(self.budget + 2)
        ]
        lengths = sorted({end - start for start, end in pairwise(boundaries)})
        hashes_by_length = dict(
            zip(lengths, ngram_hashes(self.words, lengths), strict=True)
        )
        return {
            (int(hashes_by_length[end - start][start]), end - start)
            for start, end in pairwise(boundaries)
        }


def iter_searchable_items(
    items: Iterable[tuple[int | None, str]], error_rate: float, min_item_words: int
) -> Iterator[Item]:
    """Yield an `Item` for each (id, text) pair, skipping texts with no words or fewer than `min_item_words`."""
    for item_id, text in items:
        words = np.concatenate(
            [np.empty(0, np.uint64), *(chunk.hashes for chunk in tokenize([text]))]
        )
        if len(words) >= max(min_item_words, 1):
            yield Item(item_id, words, math.floor(error_rate * len(words) + 1e-9))


def iter_overlapping_word_chunks(
    texts: Iterable[str], overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of word hashes, each with a three-row array of the words' text indices, starts and ends.

    When a text continues in the next chunk, its last `overlap` words are repeated in case a match spans the boundary.
    """
    hashes = np.empty(0, np.uint64)
    positions = np.empty((3, 0), np.int64)
    for words in tokenize(texts):
        tail = np.flatnonzero(positions[0] == words.row[0])[-overlap:]
        hashes = np.concatenate([hashes[tail], words.hashes])
        positions = np.hstack([positions[:, tail], [words.row, words.start, words.end]])
        yield hashes, positions


class PieceIndex:
    """An index of benchmark items and their edit budgets, keyed by piece hash."""

    def __init__(
        self,
        items: Iterable[tuple[int | None, str]],
        error_rate: float,
        min_item_words: int,
    ):
        self._items = list(iter_searchable_items(items, error_rate, min_item_words))
        pieces = [
            (piece, index, length)
            for index, item in enumerate(self._items)
            for piece, length in item.pieces()
        ]
        self._pieces, self._owners, lengths = (
            np.array(sorted(pieces), np.uint64).reshape(-1, 3).T.copy()
        )
        self._lengths = np.unique(lengths).tolist()
        self._longest_match = max(
            (len(words) + budget for _, words, budget in self._items), default=1
        )
        # Almost no n-grams match a piece, so prefilter them with a single table lookup.
        self._maybe_piece = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe_piece[self._pieces >> (64 - _FILTER_BITS)] = True
        bigrams = [_bigram_slots(item.words) for item in self._items]
        self._pairs = np.concatenate([np.empty(0, np.int32), *bigrams])
        self._pair_starts = np.cumsum([0, *map(len, bigrams)])
        self._budgets = np.array([item.budget for item in self._items])

    def search(self, texts: Iterable[str]) -> dict[int, dict[int, Leak]]:
        """Return the leaks found in `texts`, keyed by text index and then by item index."""
        leaks = defaultdict(dict)
        for hashes, (rows, starts, ends) in iter_overlapping_word_chunks(
            texts, self._longest_match
        ):
            for item_index, first, last in self._neighbourhoods(hashes, rows):
                item_id, pattern, budget = self._items[item_index]
                distance, end = closest_match(
                    pattern.tolist(), hashes[first:last].tolist()
                )
                if distance <= budget:
                    _, length = closest_match(
                        pattern[::-1].tolist(),
                        hashes[first : first + end][::-1].tolist(),
                    )
                    leak = Leak(
                        item_id,
                        distance,
                        int(starts[first + end - length]),
                        int(ends[first + end - 1]),
                    )
                    text_leaks = leaks[int(rows[first])]
                    text_leaks[item_index] = min(leak, text_leaks.get(item_index, leak))
        return leaks

    def _neighbourhoods(
        self, hashes: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, start, end) for the windows that must contain any match around a piece hit.

        An item's windows are disjoint, and each lies within a single text.
        """
        for item_index, hits in self._hits(hashes).items():
            _, pattern, budget = self._items[item_index]
            hits = np.sort(np.concatenate(hits))
            radius = len(pattern) + budget
            starts = np.maximum(
                hits - radius, np.searchsorted(rows, rows[hits], "left")
            )
            ends = np.minimum(hits + radius, np.searchsorted(rows, rows[hits], "right"))
            is_disjoint = starts[1:] >= ends[:-1]
            for start, end in zip(
                starts[np.append(True, is_disjoint)],
                ends[np.append(is_disjoint, True)],
                strict=True,
            ):
                yield item_index, start, end

    def _hits(self, hashes: np.ndarray) -> dict[int, list[list[int]]]:
        """Map each candidate item's index to the positions of each of its pieces found in `hashes`."""
        positions = defaultdict(list)
        for ngrams in ngram_hashes(hashes, self._lengths):
            candidates = np.flatnonzero(
                self._maybe_piece.take((ngrams >> (64 - _FILTER_BITS)).view(np.int64))
            )
            first, last = (
                np.searchsorted(self._pieces, ngrams[candidates], side)
                for side in ("left", "right")
            )
            for position, *piece_range in np.column_stack([candidates, first, last])[
                first < last
            ].tolist():
                positions[tuple(piece_range)].append(position)
        if not positions:
            return {}
        items_per_piece = [
            self._owners[first:last].view(np.int64) for first, last in positions
        ]
        is_plausible = self._plausible(
            np.unique(np.concatenate(items_per_piece)), hashes
        )
        hits = defaultdict(list)
        for item_indices, piece_positions in zip(
            items_per_piece, positions.values(), strict=True
        ):
            for item_index in item_indices[is_plausible[item_indices]].tolist():
                hits[item_index].append(piece_positions)
        return hits

    def _plausible(self, indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return a mask over all items, set for those in `indices` with at most two missing bigrams per allowed edit.

        An edit changes at most two bigrams, so this filter has no false negatives. It avoids verifying
        thousands of questions whenever a text contains their common prefix.
        """
        is_present = np.zeros(1 << _PAIR_BITS, bool)
        is_present[_bigram_slots(hashes)] = True
        ends = self._pair_starts[indices + 1]
        counts = ends - self._pair_starts[indices]
        offsets = np.arange(counts.sum()) + np.repeat(ends - counts.cumsum(), counts)
        num_missing = np.bincount(
            np.repeat(np.arange(len(indices)), counts),
            ~is_present[self._pairs[offsets]],
            len(indices),
        )
        mask = np.zeros(len(self._items), bool)
        mask[indices] = num_missing <= 2 * self._budgets[indices]
        return mask
