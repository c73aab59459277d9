"""Element-wise vector sums per key, for which Spark has no built-in aggregate."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quillvec.functions.batches import from_matrix, to_matrix, to_numpy
from quillvec.functions.matrices import grouped_sums

# A task flushes its partial sums once it has buffered more than this many keys.
_MAX_BUFFERED_KEYS = 20_000
# Sorted input can be flushed sooner, since every key except the last is already complete.
_MAX_BUFFERED_SORTED_KEYS = 1000


def _factorize_keys(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a group ID for each row, numbering distinct keys in order of first appearance."""
    group_ids = np.zeros(len(batch), np.int64)
    for key in keys:
        codes = to_numpy(
            pc.dictionary_encode(batch[key], null_encoding="encode").indices
        )
        group_ids = to_numpy(
            pc.dictionary_encode(group_ids * len(batch) + codes).indices
        ).astype(np.int64)
    return group_ids


def _sum_batch_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    group_ids = _factorize_keys(batch, keys)
    _, first_indices = np.unique(group_ids, return_index=True)
    if len(first_indices) == len(batch):
        return batch

    def aggregate_column(name: str) -> pa.Array | np.ndarray:
        column = batch[name]
        if name in keys:
            return column.take(first_indices)
        if pa.types.is_list(column.type) or pa.types.is_binary(column.type):
            vectors = to_matrix(column)
            sums = grouped_sums(group_ids, len(first_indices), vectors).astype(
                vectors.dtype, copy=False
            )
            return from_matrix(sums, packed=pa.types.is_binary(column.type))
        sums = np.zeros(len(first_indices), to_numpy(column).dtype)
        np.add.at(sums, group_ids, to_numpy(column))
        return sums

    return pa.record_batch(
        [aggregate_column(name) for name in batch.schema.names], schema=batch.schema
    )


def compute_partial_sums(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    max_buffered_keys: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Sum all non-key columns per key within a task, using bounded memory.

    A key may be emitted more than once unless the batches are sorted by key.
    """
    max_buffered_keys = max_buffered_keys or _MAX_BUFFERED_KEYS
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(_sum_batch_by_key(batch, keys))
        if sum(map(len, buffer)) > 2 * max_buffered_keys:
            sums = _sum_batch_by_key(pa.concat_batches(buffer), keys)
            if len(sums) > max_buffered_keys:
                yield sums[:-1]
                sums = sums[-1:]
            buffer = [sums]
    if buffer:
        yield _sum_batch_by_key(pa.concat_batches(buffer), keys)


def merge_partial_sums(partial_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the output of :func:`compute_partial_sums` into one row per key."""
    sorted_df = partial_sums.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(
        lambda batches: compute_partial_sums(batches, keys, _MAX_BUFFERED_SORTED_KEYS),
        partial_sums.schema,
    )


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key. They must contain numbers or equal-length vectors, with no nulls.

    Rows are pre-aggregated map-side, so a hot key adds only a few rows per task to the shuffle.
    """
    return merge_partial_sums(
        df.mapInArrow(lambda batches: compute_partial_sums(batches, keys), df.schema),
        keys,
    )


def sum_matrices(
    df: DataFrame, matrix_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Sum the small, fixed-shape matrices that ``matrix_fn`` computes per batch. Return None if ``df`` is empty."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = sum(map(matrix_fn, filter(len, batches)))
        if np.ndim(matrix):
            yield pa.record_batch(
                {"row": np.arange(len(matrix)), "values": from_matrix(matrix)}
            )

    sums = merge_partial_sums(
        df.mapInArrow(sum_partition, "row bigint, values array<double>"), ["row"]
    ).toArrow()
    return to_matrix(sums.sort_by("row")["values"]) if len(sums) else None
