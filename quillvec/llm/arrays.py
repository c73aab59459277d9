"""Executor-side array helpers for runs, ranges, hashing and byte buffers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from quillvec.functions.batches import ArrowColumn, lengths_to_offsets

# 2^64 and 2^32 divided by the golden ratio, the standard odd multipliers for hashing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
GOLDEN_RATIO_32 = 0x9E3779B1
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Slices up to this length are hashed in a vectorised loop, eight bytes per iteration. Longer slices are hashed
# individually, since a single one would keep the loop running after the others have finished.
_MAX_STEPWISE_LENGTH = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fixed, bijective bit mixer to unsigned 64-bit integers, so each input bit affects all output bits."""
    values = values.astype(np.uint64)
    for shift in (32, 29):
        values ^= values >> shift
        values *= GOLDEN_RATIO_64
    return values ^ (values >> 32)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_by_key(
    keys: np.ndarray, weights: np.ndarray, kind: str | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of weights for each. ``kind`` is passed to ``np.argsort``."""
    order = np.argsort(keys, kind=kind)
    keys = keys.take(order)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(
        np.cumulative_sum(weights.take(order), include_initial=True)[offsets]
    )


def merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial ``(keys, counts)`` aggregates by key, consuming them one at a time to limit memory use."""
    return reduce(
        lambda acc, x: sum_by_key(*map(np.append, acc, x), kind="stable"),
        partial_counts,
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_flat(
    column: ArrowColumn, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into a read-only array and value offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def from_flat(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from flat values and offsets. Inverse of :func:`to_flat`."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values).view(np.uint8),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset from 0 through ``len(data)`` as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of the byte array ``data``."""
    words, lengths = uint64_windows(data), np.broadcast_to(lengths, len(starts))
    long_indices = np.flatnonzero(lengths > _MAX_STEPWISE_LENGTH)
    hashes = np.empty(len(starts), np.uint64)
    stepwise_lengths = lengths.astype(np.int64)
    chunk_size = 2**14
    stepwise_lengths[long_indices] = 0
    for chunk_start in range(0, len(starts), chunk_size):
        positions = starts[chunk_start : chunk_start + chunk_size]
        remaining = stepwise_lengths[chunk_start : chunk_start + chunk_size]
        active = np.arange(chunk_start, chunk_start + len(positions))
        state = mix64(remaining)
        while len(active):
            min_remaining = remaining.min()
            state = mix64(
                state
                ^ (
                    words[positions]
                    if min_remaining >= 8
                    else words[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            if min_remaining <= 8:
                hashes[active] = state
                pending = np.flatnonzero(remaining > 8)
                active = active[pending]
                state = state[pending]
                positions = positions[pending]
                remaining = remaining[pending]
            positions = positions + 8
            remaining = remaining - 8
    digests = (
        blake2b(data[start : start + size], digest_size=8).digest()
        for start, size in zip(starts[long_indices], lengths[long_indices])
    )
    hashes[long_indices] = np.frombuffer(b"".join(digests), "<u8")
    return hashes
