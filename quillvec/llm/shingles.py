"""Executor-side helpers for word shingle sets and their min-max hash signatures (Ji et al., 2013)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from quillvec.functions.batches import lengths_to_offsets
from quillvec.llm.arrays import (
    GOLDEN_RATIO_32,
    hash_slices,
    concat_ranges,
    mix64,
    to_flat,
)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes and each text's word count."""
    data, offsets = to_flat(texts)
    data = np.frombuffer(np.insert(data, offsets, ord(" ")).tobytes().lower(), np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    return hash_slices(data, starts, ends - starts), np.diff(
        starts.searchsorted(offsets + np.arange(len(offsets)))
    )


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets.

    A text with fewer than ``n_words`` words has a single shingle of all its words; a text without words has none.
    """
    word_hashes, word_counts = _word_hashes(texts)
    padded_offsets = lengths_to_offsets(word_counts + n_words - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + n_words, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    hashes = padded_hashes[: padded_offsets[-1]]
    for shift in range(1, n_words):
        hashes = mix64(hashes) + padded_hashes[shift : shift + padded_offsets[-1]]

    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    hashes = hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][n_shingles > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit fingerprint of each set as two uint64 columns."""
    prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    for column in range(2):
        shingles = mix64(shingles)
        np.cumsum(shingles, out=prefix_sums[1:, column])
    return np.diff(prefix_sums[offsets], axis=0)


def min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int, seed: int
) -> np.ndarray:
    """Return each set's signature: a one-byte hash of each permutation's minimum, followed by one of each maximum.

    For both the minimum and the maximum, two sets match with probability equal to their Jaccard similarity, so
    every hash evaluation yields two values. Different extrema collide on the same byte with probability 1/256.
    """
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    values = (shingles >> 32).astype(np.uint32)
    multipliers = mix64(
        mix64(np.array([seed])) + np.arange(1, n_permutations + 1, dtype=np.uint64)
    )
    extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, minima, maxima in zip(multipliers.astype(np.uint32) | 1, *extrema):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=minima)
        np.maximum.reduceat(permuted, starts, out=maxima)
    signatures = np.zeros((len(non_empty), 2 * n_permutations), np.uint8)
    signatures[non_empty] = (np.concatenate(extrema).T * GOLDEN_RATIO_32) >> 24
    return signatures


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two sorted, non-empty sets."""
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return intersection_size / (len(left) + len(right) - intersection_size)
