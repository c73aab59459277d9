"""Hash-based pruning of infrequent items before an exact count (Park et al., 1995).

Each item adds its weight to one cell of a count table that is partitioned into buckets and sized to the data. An
item whose cell stays below the threshold is infrequent. Cells that reach it are added to a Bloom filter of bounded
size. Collisions in the table or the filter only cause false positives, so no frequent item is ever dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import to_numpy
from quillvec.llm.arrays import mix64, sum_by_key
from quillvec.llm.bundles import BUNDLE_SCHEMA, RecordBundler
from quillvec.session import BROADCAST_BYTES, checkpoint, get_max_tasks

# Takes record batches and yields pairs of arrays: the 64-bit item hashes and their weights.
ItemExtractor = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]

_CELL_BITS = 22
_ITEMS_PER_FLUSH = 2**20
_BITS_PER_CELL = 3


def _bloom_filter_bits(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each cell, return a hash that selects a Bloom filter word and the cell's bitmask within that word."""
    hashes = mix64(cells)
    bitmasks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> 6 * i & 63) for i in range(_BITS_PER_CELL)]
    )
    return (hashes >> 32).view(np.int64), bitmasks.view(np.int64)


class _SaturatingCountTable:
    """Distributed count table. Counts saturate at ``min_count``, since only reaching the threshold matters."""

    def __init__(self, n_buckets: int, min_count: int, max_direct: int) -> None:
        self.n_cells = n_buckets << _CELL_BITS
        self._least = min_count
        fields = [("slot", "<u4"), ("count", np.min_scalar_type(min_count))]
        self.bundling = RecordBundler(fields, n_buckets, max_direct, planar=True)

    def _columns(self, cells: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        cells, counts = sum_by_key(cells, weights)
        return {
            "bucket": cells >> _CELL_BITS,
            "slot": cells % 2**_CELL_BITS,
            "count": np.minimum(counts, self._least),
        }

    def send(
        self, items: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        def pack_buffer(
            buffer: list[tuple[np.ndarray, np.ndarray]],
        ) -> list[pa.RecordBatch]:
            hashes, weights = map(np.concatenate, zip(*buffer))
            sender_id = int(hashes.sum() >> 48)
            return self.bundling.pack(
                sender_id, **self._columns(hashes % self.n_cells, weights)
            ).to_batches()

        buffer, n_buffered = [], 0
        for hashes, weights in items:
            buffer.append((hashes, weights))
            if (n_buffered := n_buffered + len(hashes)) >= _ITEMS_PER_FLUSH:
                yield from pack_buffer(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield from pack_buffer(buffer)

    def combine(self, records: np.ndarray) -> np.ndarray:
        cells = records["bucket"].astype(np.int64) << _CELL_BITS | records["slot"]
        return np.rec.fromarrays(
            list(self._columns(cells, records["count"]).values()), records.dtype
        )

    def full_cells(self, bundles: pa.Table) -> pa.Table:
        records = self.bundling.unpack(bundles)
        slots = np.flatnonzero(
            np.bincount(records["slot"], records["count"]) >= self._least
        )
        return pa.table(
            list(
                _bloom_filter_bits(bundles["bucket"][0].as_py() << _CELL_BITS | slots)
            ),
            names=["draw", "bits"],
        )


class FrequentItemFilter:
    """Executor-side filter for the items of ``df`` whose total weight may reach ``min_count``.

    The constructor eagerly runs the counting job.

    :param n_items: approximate number of items, including duplicates.
    """

    def __init__(
        self,
        df: DataFrame,
        extract_items: ItemExtractor,
        n_items: int,
        min_count: int,
        max_direct_buckets: int,
    ) -> None:
        spark = df.sparkSession
        n_tasks = get_max_tasks(df.sparkSession)
        self.n_buckets = n_tasks * max(1, math.ceil(n_items / 2**_CELL_BITS / n_tasks))
        count_table = _SaturatingCountTable(
            self.n_buckets, min_count, max_direct_buckets
        )
        bundles_df = df.mapInArrow(
            lambda batches: count_table.send(extract_items(batches)), BUNDLE_SCHEMA
        )
        buckets = (
            count_table.bundling.deliver(bundles_df, count_table.combine)
            .repartitionById(n_tasks, "bucket")
            .groupBy("bucket")
        )
        saturated_df = checkpoint(
            buckets.applyInArrow(
                lambda bundles: count_table.full_cells(bundles),
                "draw bigint, bits bigint",
            )
        )

        # Collecting a filter word to the driver takes 16 bytes, so the total stays within half the broadcast limit.
        bloom_words = np.zeros(
            max(1, min(saturated_df.count(), BROADCAST_BYTES.get(spark) // 32)),
            np.int64,
        )
        word_indices, bitmasks = (
            saturated_df.groupBy(F.col("draw") % len(bloom_words))
            .agg(F.bit_or("bits"))
            .toArrow()
            .columns
        )
        bloom_words[to_numpy(word_indices)] = to_numpy(bitmasks)
        self._n_cells = count_table.n_cells
        self._words = spark.sparkContext.broadcast(bloom_words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is true for every frequent item and for a few false positives."""
        (word_selectors, bitmasks), bloom_words = (
            _bloom_filter_bits(hashes % self._n_cells),
            self._words.value,
        )
        return (
            bloom_words.take(word_selectors % len(bloom_words)) & bitmasks == bitmasks
        )
