"""Shuffle many small records as few rows by packing a task's records into one compressed bundle per bucket."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quillvec.functions.batches import to_numpy
from quillvec.llm.arrays import run_offsets

BUNDLE_SCHEMA = "bucket int, n_records bigint, payload binary"
MAX_DIRECT_BUCKETS = 2048

Records = np.ndarray | pa.Table


class _BucketRouter(ABC):
    """Base class for routing records to ``n_buckets`` buckets.

    With more than ``max_direct`` buckets, bundles would be nearly empty. Records are then shuffled in two stages
    through a nearby intermediate bucket, which limits the fan-out of each stage to about sqrt(``n_buckets``).
    """

    n_buckets: int
    max_direct: int

    @abstractmethod
    def unpack(self, bundles: pa.Table) -> Records:
        """Deserialize bundles into records. Runs on executors."""

    @abstractmethod
    def _records(self, columns: dict) -> Records: ...

    @abstractmethod
    def _payload(self, records: Records) -> bytes: ...

    @property
    def _neighbours(self) -> int:
        return 1 if self.n_buckets <= self.max_direct else math.isqrt(self.n_buckets)

    def pack(self, salt: int, **columns: np.ndarray | pa.ChunkedArray) -> pa.Table:
        """Serialize records into bundles. ``columns`` must include the destination ``bucket``. Runs on executors.

        :param salt: any integer that varies between calls; it selects the intermediate bucket.
        """
        records = self._records(columns)
        group_size = self._neighbours
        buckets = np.asarray(records["bucket"])
        return self._bundles(
            records, buckets - buckets % group_size + salt % group_size
        )

    def deliver(
        self, bundles: DataFrame, combine: Callable[[Records], Records] | None = None
    ) -> DataFrame:
        """Return bundles keyed by their records' destination bucket, running the intermediate shuffle if needed.

        :param combine: combiner that reduces the records in each intermediate bucket. Not called for direct routing.
        """
        if self._neighbours == 1:
            return bundles

        def rebundle(group: pa.Table) -> pa.Table:
            records = combine(self.unpack(group)) if combine else self.unpack(group)
            return self._bundles(records, np.asarray(records["bucket"]))

        return bundles.groupBy("bucket").applyInArrow(rebundle, BUNDLE_SCHEMA)

    def _bundles(self, records: Records, buckets: np.ndarray) -> pa.Table:
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        records, buckets = records.take(order), buckets.take(order).astype(np.int32)
        offsets = run_offsets(buckets)
        payloads = pa.array(
            [self._payload(records[start:end]) for start, end in pairwise(offsets)],
            pa.binary(),
        )
        return pa.table(
            [buckets[offsets[:-1]], np.diff(offsets), payloads],
            names=["bucket", "n_records", "payload"],
        )


@dataclass(frozen=True)
class RecordBundler(_BucketRouter):
    """Bundler for fixed-width records, stored as NumPy structured arrays with the given ``fields``.

    :param planar: use a byte-transposed layout (every record's first byte, then every second byte, and so on),
        which compresses numeric data better.
    """

    fields: list[tuple]
    n_buckets: int
    max_direct: int = MAX_DIRECT_BUCKETS
    planar: bool = False

    @property
    def _dtype(self) -> np.dtype:
        return np.dtype([("bucket", "<u4"), *self.fields])

    def unpack(self, bundles: pa.Table) -> np.ndarray:
        codec = pa.Codec("zstd")
        width = self._dtype.itemsize
        sizes = to_numpy(bundles["n_records"]) * width
        parts = (
            codec.decompress(payload.as_buffer(), size)
            for payload, size in zip(bundles["payload"], sizes)
        )
        if self.planar:
            parts = (
                np.frombuffer(part, np.uint8).reshape(width, -1).T.copy()
                for part in parts
            )
        return np.frombuffer(b"".join(parts), self._dtype)

    def _records(self, columns: dict) -> np.ndarray:
        records = np.empty(len(columns["bucket"]), self._dtype)
        for name in records.dtype.names:
            records[name] = columns[name]
        return records

    def _payload(self, records: np.ndarray) -> bytes:
        data = records.view(np.uint8).reshape(len(records), -1)
        return pa.compress(data.T.copy() if self.planar else data, "zstd", asbytes=True)


@dataclass(frozen=True)
class TableBundler(_BucketRouter):
    """Bundler for records with string columns, stored as Arrow tables."""

    n_buckets: int
    max_direct: int = MAX_DIRECT_BUCKETS

    def unpack(self, bundles: pa.Table) -> pa.Table:
        streams = (
            pa.input_stream(payload.as_buffer(), "zstd")
            for payload in bundles["payload"]
        )
        return pa.concat_tables(
            pa.ipc.open_stream(stream).read_all() for stream in streams
        )

    def _records(self, columns: dict) -> pa.Table:
        return pa.table(columns)

    def _payload(self, records: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema) as stream:
            stream.write_table(records)
        return pa.compress(sink.getvalue(), "zstd", asbytes=True)
