"""Executor-side helpers that tokenise and hash the words of texts stored in a contiguous byte buffer."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quillvec.llm.arrays import hash_slices, to_flat
from quillvec.llm.texts import read_in_windows

WHITE_SPACE = b" \t\n\v\f\r"


def byte_isin(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``characters``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in characters for byte in range(256))), bool
    )


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word delimited by ``separators``. Words never cross text boundaries."""
    is_separator = byte_isin(data, separators)
    can_start = np.append(True, is_separator)
    can_end = np.append(is_separator, True)
    can_start[offsets] = can_end[offsets] = True
    return (
        np.flatnonzero(can_start[:-1] > is_separator),
        np.flatnonzero(can_end[1:] > is_separator) + 1,
    )


class Words(NamedTuple):
    """Whitespace-delimited words: 64-bit hashes (``names``), byte positions (``starts``) and per-text ``offsets``."""

    names: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        def hash_window(
            window: pa.Array, is_last: bool
        ) -> tuple[tuple[np.ndarray, np.ndarray], int]:
            data, offsets = to_flat(window)
            starts, ends = find_word_spans(data, offsets, WHITE_SPACE)
            n_complete = len(starts) if is_last else ends.searchsorted(len(data))
            hashes = hash_slices(
                data, starts[:n_complete], (ends - starts)[:n_complete]
            )
            return (hashes, starts[:n_complete].astype(np.uint32)), np.append(
                starts, len(data)
            )[n_complete]

        parts = (
            (hashes, window_start + starts)
            for window_start, (hashes, starts) in read_in_windows(texts, hash_window)
        )
        hashes, starts = map(np.concatenate, zip(*parts))
        return cls(
            hashes, starts, starts.searchsorted(to_flat(texts)[1].astype(np.uint32))
        )
