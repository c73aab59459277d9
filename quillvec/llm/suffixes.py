"""Executor-side helpers that group suffixes so long matches share a key, and compute longest previous factors."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quillvec.llm.arrays import GOLDEN_RATIO_64, uint64_windows, hash_slices

_WINDOWS_PER_STEP = 2**15
_POSITION_MASK = 2**16 - 1


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor: anchor hash, row index, start byte and window count."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray

    def take(self, indices: np.ndarray) -> AnchorRuns:
        return AnchorRuns(*(column[indices] for column in self))


@dataclass(frozen=True)
class AnchorSelector:
    """Selects an anchor for every window of ``min_bytes`` bytes: a long substring determined only by its content.

    Suffixes with a common prefix of ``min_bytes`` bytes therefore have the same anchor, and adjacent windows
    usually share one. Uses the mod-minimizer scheme of Groot Koerkamp and Pibiri (2024).
    """

    min_bytes: int

    @property
    def max_windows(self) -> int:
        """Number of possible anchor offsets in a window, which is also the maximum number of windows in a run."""
        return min((self.min_bytes - 6) // 2, 32)

    @property
    def max_bytes(self) -> int:
        return self.min_bytes + self.max_windows - 1

    def _anchor_places(self, data: np.ndarray) -> np.ndarray:
        """For the window at each byte, return the offset of its smallest 7-byte hash, modulo ``max_windows``."""
        span = 2 * self.max_windows
        words = uint64_windows(np.append(data, np.zeros(span, np.uint8)))
        anchor_offsets = np.empty(len(data), np.uint8)
        positions = np.arange(_WINDOWS_PER_STEP + span, dtype=np.uint64)
        for start in range(0, len(data), _WINDOWS_PER_STEP):
            count = min(_WINDOWS_PER_STEP, len(data) - start)
            keys = words[start : start + count + span - 1] * np.uint64(
                (GOLDEN_RATIO_64 << 8) % 2**64
            )
            keys &= ~np.uint64(_POSITION_MASK)
            keys |= positions[: len(keys)]
            covered = 1
            while step := min(covered, span - covered):
                keys = np.minimum(keys[:-step], keys[step:])
                covered = covered + step
            minimizer_offsets = (keys - positions[:count]).astype(np.uint8)
            anchor_offsets[start : start + count] = np.minimum(
                minimizer_offsets, minimizer_offsets - np.uint8(self.max_windows)
            )
        return anchor_offsets

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Group all windows of the concatenated texts in ``data`` into anchor runs. No window spans two texts."""
        anchor_offsets = self._anchor_places(data)
        window_ends = np.maximum(offsets[1:] - self.min_bytes + 1, offsets[:-1])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
        is_boundary[offsets] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.repeat(
            np.arange(len(window_ends)), np.diff(boundaries.searchsorted(offsets))
        )
        valid_runs = np.flatnonzero(boundaries[:-1] < window_ends[rows])
        starts = boundaries[valid_runs]
        anchors = hash_slices(
            data, starts + anchor_offsets[starts], self.min_bytes - self.max_windows + 1
        )
        return AnchorRuns(
            anchors, rows[valid_runs], starts, boundaries[valid_runs + 1] - starts
        )


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix array entry that has a smaller position.

    Uses vectorized pointer jumping. The LCP (longest common prefix) can only shrink with each jump, so a suffix
    stops early, with a result of 0, once its LCP falls below ``min_length``.
    """
    links = np.arange(len(positions)) - 1
    lcp = np.append(0, adjacent_lcp)
    active = np.flatnonzero((lcp >= min_length) & (positions[links] >= positions))
    while len(active):
        targets = links[active]
        lcp[active], links[active] = (
            np.minimum(lcp[active], lcp[targets]),
            links[targets],
        )
        active = active[
            (lcp[active] >= min_length)
            & (positions[links[active]] >= positions[active])
        ]
    return np.where(lcp >= min_length, lcp, 0)


def longest_previous_factors(
    suffixes: np.ndarray, positions: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each byte row's longest common prefix length with any row at a smaller position, or 0 if below ``min_length``.

    In suffix array order, the best match is the nearest preceding or following row with a smaller position
    (Crochemore and Ilie, 2008).
    """
    count, width = suffixes.shape
    suffix_array = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    sorted_suffixes = suffixes.take(suffix_array, axis=0)
    positions = positions[suffix_array]
    mismatches = np.ones((count - 1, width + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[:, :-1])
    adjacent_lcp = mismatches.argmax(axis=1)
    previous_lcp = _lcp_with_previous_smaller(positions, adjacent_lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], adjacent_lcp[::-1], min_length
    )[::-1]
    factors = np.empty(count, np.int64)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors
