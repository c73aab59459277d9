"""Executor-side conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a flat column with no nulls to a NumPy array. The result may be read-only."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn, dtype: type | None = None) -> np.ndarray:
    """Convert a column of equal-length lists or packed vectors to a matrix. The result may be read-only."""
    if pa.types.is_binary(column.type):
        _, offsets, data = column.buffers()
        start, end = np.frombuffer(offsets, np.int32)[
            [column.offset, column.offset + len(column)]
        ]
        values = np.frombuffer(data[start:end], np.float32)
    else:
        values = to_numpy(pc.list_flatten(column))
    return np.asarray(values, dtype=dtype).reshape(
        len(column), len(values) // max(len(column), 1)
    )


def from_matrix(matrix: np.ndarray, packed: bool = False) -> pa.Array:
    """Convert a matrix to a list column with one list per row.

    :param packed: encode each row as float32 bytes instead, which avoids per-element processing in Spark.
    """
    if not packed:
        return from_ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    values = pa.py_buffer(np.ascontiguousarray(matrix, np.float32))
    return pa.Array.from_buffers(
        pa.binary(4 * matrix.shape[1]), len(matrix), [None, values]
    ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_ragged(column: ArrowColumn) -> tuple[ArrowColumn, np.ndarray]:
    """Flatten a list column into its values and offsets. Null lists are treated as empty."""
    return pc.list_flatten(column), lengths_to_offsets(
        to_numpy(pc.list_value_length(column).fill_null(0))
    )


def from_ragged(values: np.ndarray | ArrowColumn, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and offsets. Inverse of :func:`to_ragged`."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def element_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element of a ragged array within its parent list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Split a ragged array at list boundaries into chunks of about ``chunk_size`` elements.

    Yields each chunk's list slice, element slice and chunk-relative offsets.
    """
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    for start, end in pairwise([*starts, len(offsets) - 1]):
        yield slice(start, end), slice(offsets[start], offsets[end]), offsets[
            start : end + 1
        ] - offsets[start]


def split_batch(
    batch: pa.RecordBatch, list_col: str, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices that each contain about ``chunk_size`` elements in ``list_col``."""
    for rows, _, _ in chunk_ranges(to_ragged(batch[list_col])[1], chunk_size):
        yield batch[rows]


def with_columns(
    batch: pa.RecordBatch, keep: list[str], **new_columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Select the ``keep`` columns of a batch and append ``new_columns``."""
    return pa.record_batch({**{name: batch[name] for name in keep}, **new_columns})


def null_padded_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array | list
) -> pa.RecordBatch:
    """Build a batch matching ``schema``, filling missing columns with nulls, for output with mixed record types."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one iterator of batches per key value. The input must be sorted by the integer column ``key``."""

    def split_at_key_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = to_numpy(batch[key])
            for start, end in pairwise(
                [0, *np.flatnonzero(values[1:] != values[:-1]) + 1, len(batch)]
            ):
                yield batch[start:end]

    return (
        group
        for _, group in groupby(
            split_at_key_boundaries(), lambda chunk: chunk[key][0].as_py()
        )
    )


class BatchAppender:
    """Appends varying rows to a large base batch, reusing buffers to avoid copying its vectors on every call."""

    def __init__(self, base_batch: pa.RecordBatch) -> None:
        self._first = base_batch
        self._matrices = {
            name: to_matrix(base_batch[name])
            for name in base_batch.column_names
            if base_batch[name].type.num_fields
        }

    def followed_by(self, new_rows: pa.RecordBatch) -> pa.RecordBatch:
        """Concatenate the base batch and ``new_rows``. The next call overwrites the appended vectors in the result."""
        if not len(new_rows):
            return self._first
        start = len(self._first)
        end = len(self._first) + len(new_rows)
        vectors = {}
        for name, matrix in self._matrices.items():
            if len(matrix) < end:
                self._matrices[name] = np.empty(
                    (end + len(new_rows), matrix.shape[1]), matrix.dtype
                )
                self._matrices[name][:start] = matrix[:start]
            self._matrices[name][start:end] = to_matrix(new_rows[name])
            vectors[name] = from_matrix(self._matrices[name][:end])
        scalar_batch = pa.concat_batches(
            [batch.drop_columns(list(vectors)) for batch in (self._first, new_rows)]
        )
        return with_columns(scalar_batch, scalar_batch.column_names, **vectors).select(
            new_rows.column_names
        )


def table_to_batch(table: pa.Table) -> pa.RecordBatch:
    """Convert a table to a single record batch, even if it is empty."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def index_of(values: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the first index of each value in ``value_set``, or -1 if it is not found."""
    return to_numpy(
        pc.index_in(values, value_set=value_set, skip_nulls=True).fill_null(-1)
    )


def unit_rows(column: ArrowColumn) -> np.ndarray:
    """Convert a column of non-zero vectors to a double-precision matrix with L2-normalised rows."""
    matrix = to_matrix(column, np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
