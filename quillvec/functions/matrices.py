"""Executor-side NumPy matrix operations, computed in chunks that fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_VALUES_PER_RANGE = 2**16
_MIN_ROWS_PER_RANGE = 32
_TILE_SIDE = 2**8
# Safe upper bound for exp() without overflowing a double.
_MAX_EXPONENT = 700
_ROWS_PER_LOG = 16


def row_ranges(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield cache-sized row slices for a matrix of the given shape, or nothing if it has no columns."""
    if n_columns:
        step = max(_MIN_ROWS_PER_RANGE, _VALUES_PER_RANGE // n_columns)
        for start in range(0, n_rows, step):
            yield slice(start, min(start + step, n_rows))


def paired_dots(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the double-precision dot product of ``left[left_rows[i]]`` and ``right[right_rows[i]]`` for each i."""
    dots = np.zeros(len(left_rows))
    for chunk in row_ranges(len(dots), left.shape[1]):
        dots[chunk] = np.vecdot(
            left[left_rows[chunk]], right[right_rows[chunk]], dtype=np.float64
        )
    return dots


def grouped_sums(
    groups: np.ndarray,
    n_groups: int,
    matrix: np.ndarray,
    rows: np.ndarray | None = None,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Sum ``weights[i] * matrix[rows[i]]`` grouped by ``groups[i]``, in double precision."""
    sums = np.zeros((n_groups, matrix.shape[1]))
    columns = np.arange(matrix.shape[1])
    for chunk in row_ranges(len(groups), len(columns)):
        terms = matrix[chunk if rows is None else rows[chunk]]
        terms = (
            terms.astype(np.float64, copy=False)
            if weights is None
            else terms * weights[chunk, None]
        )
        np.add.at(
            sums.ravel(),
            (groups[chunk, None] * len(columns) + columns).ravel(),
            terms.ravel(),
        )
    return sums


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-values))``, returning 0 where the exponential overflows."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def log1p_exp(values: np.ndarray) -> np.ndarray:
    """Compute the softplus ``ln(1 + exp(values))`` without overflow."""
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def summed_log1p_exp(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute ``log1p_exp(left @ right.T) @ weights`` for double-precision matrices, tiling over both inputs."""
    sums = np.zeros(len(left))
    tile_buffer = np.empty(_VALUES_PER_RANGE)
    for left_rows in row_ranges(len(left), _TILE_SIDE):
        block = left[left_rows].T.copy()
        for right_rows in row_ranges(len(right), _TILE_SIDE):
            tile_weights = weights[right_rows]
            tile = np.matmul(
                right[right_rows],
                block,
                tile_buffer[: len(tile_weights) * block.shape[1]].reshape(
                    len(tile_weights), -1
                ),
            )
            sums[left_rows] += _weighted_log1p_exp(tile, tile_weights)
    return sums


def _weighted_log1p_exp(tile: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``weights @ log1p_exp(tile)``, using ``tile`` as scratch space.

    When all weights are equal, groups of rows are multiplied first so that fewer logarithms are needed.
    """
    if not (max_value := tile.max()) < _MAX_EXPONENT:
        return weights @ log1p_exp(tile)
    np.exp(tile, tile)
    if (
        len(tile) % _ROWS_PER_LOG
        or (max_value + 1) * _ROWS_PER_LOG > _MAX_EXPONENT
        or np.ptp(weights)
    ):
        return weights @ np.log1p(tile, tile)
    products = (
        np.add(tile, 1, tile).reshape(_ROWS_PER_LOG, -1, tile.shape[1]).prod(axis=0)
    )
    return weights[0] * np.log(products).sum(axis=0)
