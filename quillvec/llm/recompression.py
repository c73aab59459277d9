"""Task-local recompression of word sequences (Jeż, 2015).

Each round first replaces every run of identical symbols with a new symbol (block compression). It then partitions the
alphabet into left and right halves and replaces every left-right pair with a new symbol (pair compression). A symbol's
``name`` is a hash of what it replaces and also determines its half, so all tasks agree without a shared dictionary.

Each merge depends only on adjacent symbols. Every symbol therefore has a *context*: a surrounding span of words that
produces the same symbol wherever it occurs. Identical passages differ only in the symbols near their boundaries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quillvec.llm.arrays import mix64

# Sentinel symbol placed between texts and at both ends of the sequence. It never merges with other symbols.
EDGE = 0


class Symbols(NamedTuple):
    """Symbol hashes (``name``) with their word spans ``[start, end)`` and context spans ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _Level:
    """The current symbol sequence. The context bounds ``low`` and ``high`` are both non-decreasing."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.names = words
        self.bounds = np.arange(len(words) + 1, dtype=np.int32)
        self.low, self.high = self.bounds[:-1].copy(), self.bounds[1:].copy()

    def merge_runs(self) -> Symbols:
        # One word is usually enough to tell that a neighbor is a different symbol, which keeps contexts short.
        first_words = self.words.take(self.bounds[:-1])
        last_words = self.words.take(self.bounds[1:] - 1)
        self._consult(
            before=last_words[1:] == last_words[:-1],
            after=first_words[1:] == first_words[:-1],
        )
        np.minimum(self.low, self.bounds[:-1] - 1, out=self.low)
        np.maximum(self.high, self.bounds[1:] + 1, out=self.high)
        return self._merge(self.names[1:] == self.names[:-1])

    def merge_pairs(self, bit: int) -> Symbols:
        is_left = self.names & (1 << bit) != 0
        is_right = ~is_left & (self.names != EDGE)
        self._consult(before=is_right[1:], after=is_left[:-1])
        return self._merge(is_left[:-1] & is_right[1:])

    def _consult(self, before: np.ndarray, after: np.ndarray) -> None:
        """Extend the contexts of symbols whose merge decision depends on the previous or next symbol."""
        self.low[1:] -= before * np.diff(self.low)
        self.high[:-1] += after * np.diff(self.high)

    def _merge(self, merge_mask: np.ndarray) -> Symbols:
        """Merge adjacent symbols where ``merge_mask`` is true, and return the new symbols."""
        group_offsets = np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]]))
        merged_idx = np.flatnonzero(np.diff(group_offsets) > 1)
        starts = group_offsets[merged_idx]
        ends = group_offsets[merged_idx + 1]
        hashes = mix64(
            mix64(self.names[starts] + (ends - starts).astype(np.uint64))
            + self.names[ends - 1]
        )
        self.names, self.bounds = self.names.take(group_offsets[:-1]), self.bounds.take(
            group_offsets
        )
        self.low, self.high = self.low.take(group_offsets[:-1]), self.high.take(
            group_offsets[1:] - 1
        )
        self.names[merged_idx] = hashes
        return Symbols(
            hashes,
            self.bounds[merged_idx],
            self.bounds[merged_idx + 1],
            self.low[merged_idx],
            self.high[merged_idx],
        )


def recompress(words: np.ndarray, n_rounds: int) -> Symbols:
    """Return all symbols created from the word hashes in ``n_rounds``. Each round shrinks the sequence by about 25%."""
    level, new_symbols = _Level(words), []
    for round_idx in range(n_rounds):
        new_symbols += [level.merge_runs(), level.merge_pairs(round_idx % 64)]
    return Symbols(*map(np.concatenate, zip(*new_symbols)))


def compute_window_anchors(
    words: np.ndarray, symbols: Symbols, window_size: int
) -> np.ndarray:
    """Return each sliding window's anchor: a fingerprint of the top-ranked symbol whose context fits in the window.

    Longer symbols rank higher, up to a third of the window, because texts are less likely to share them by chance.
    Ties favor shorter contexts, which fit more consecutive windows. Identical windows get identical anchors, and an
    anchor is never 0.
    """
    eligible_idx = np.flatnonzero(
        (symbols.high - symbols.low <= window_size)
        & (symbols.low >= 0)
        & (symbols.high <= len(words))
    )
    hashes, start, end, low, high = (column.take(eligible_idx) for column in symbols)
    context_widths = high - low
    score_bits = (window_size * window_size).bit_length()
    scores = (
        np.minimum(end - start, window_size // 3) * np.int64(window_size)
        + window_size
        - context_widths
    )
    anchors = words >> score_bits | 1
    candidates = scores.astype(np.uint64) << (64 - score_bits) | hashes >> score_bits
    for width in range(2, window_size + 1):
        anchors = np.maximum(anchors[:-1], anchors[1:])
        matching_idx = np.flatnonzero(context_widths == width)
        np.maximum.at(anchors, low[matching_idx], candidates[matching_idx])
    return anchors
