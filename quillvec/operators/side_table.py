"""Lookup tables that every task reads, such as a word model, a set of classifiers or search vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillvec.functions.batches import (
    BatchAppender,
    table_to_batch,
    from_matrix,
    group_batches_by_key,
    to_matrix,
    to_numpy,
)
from quillvec.functions.lists import total
from quillvec.functions.vectors import divide_vector, add_vectors
from quillvec.operators.arrow_stages import extended_schema, map_cogroups
from quillvec.operators.ordering import compute_running_totals
from quillvec.operators.sizes import estimate_row_bytes, estimate_table_bytes
from quillvec.operators.skew import join_salted
from quillvec.session import BROADCAST_BYTES, checkpoint, choose_task_count

BatchFunction = Callable[
    [Iterable[pa.RecordBatch], pa.RecordBatch], Iterator[pa.RecordBatch]
]
BatchGroups = Iterable[tuple[Iterable[pa.RecordBatch], pa.RecordBatch]]
Ranks = Iterable[np.ndarray]

# Target partition size when converting the head back to a DataFrame.
_BYTES_PER_PARTITION = 32 * 2**20


def find_rank_indices(ranks: np.ndarray, side_rows: pa.RecordBatch) -> np.ndarray:
    """Return the index of each rank in ``side_rows``, which must be sorted by rank."""
    side_ranks = to_numpy(side_rows["rank"])
    if not len(side_ranks) or side_ranks[-1] == len(side_ranks) - 1:
        return ranks
    indices = np.minimum(ranks, len(side_ranks) - 1)
    needs_search = side_ranks.take(indices) != ranks
    indices[needs_search] = side_ranks.searchsorted(ranks[needs_search])
    return indices


def shard_count_column(vector_col: str) -> str:
    """Return the name of the column that counts the shards contributing to a summed delta for ``vector_col``."""
    return f"{vector_col}_shards"


class _HeadIndex:
    """Executor-side hash index on the keys of a broadcast head, built once on first use."""

    def __init__(self, head: Broadcast, key: str) -> None:
        self._head, self._key = head, key

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(to_numpy(self._head.value[self._key]), dtype=object)

    def places(self, keys: pa.Array) -> np.ndarray:
        """Return the row index of each key, or -1 if it is missing."""
        return self._index.get_indexer(pd.Index(to_numpy(keys), dtype=object))

    def rows_for(self, key_lists: pa.Array) -> pa.RecordBatch:
        """Return at least the first head row and all rows matching ``key_lists``. Cost scales with the number of keys."""
        keys = pc.list_flatten(key_lists)
        head = self._head.value
        if len(head) <= len(keys):
            return head
        return head.take(
            np.union1d(self.places(keys.unique().drop_null()).clip(min=0), 0)
        )


class SideTable:
    """A lookup table split into a ``head`` small enough to broadcast and a ``tail`` that stays distributed.

    Each row has a zero-based ``rank`` in a given sort order. The head holds the first rows up to
    ``spark.quillvec.broadcastBytes``. Usually the whole table fits and ``tail`` is None. Otherwise,
    tail rows are shuffled to the tasks that need them, with identical results.
    """

    def __init__(
        self, spark: SparkSession, head: pa.RecordBatch, tail: DataFrame | None
    ) -> None:
        self.spark = spark
        self.head = head
        self.tail = tail
        self._selections: dict[tuple[str, ...], SideTable] = {}

    @classmethod
    def of(cls, df: DataFrame, key: str, priority: str | None = None) -> SideTable:
        """Build a side table ranked by descending ``priority``, then by the unique ``key``. Reads ``df`` twice."""
        spark = df.sparkSession
        max_bytes = BROADCAST_BYTES.get(spark)
        if estimate_table_bytes(df) <= max_bytes:
            order_by = (
                [(priority, "descending"), (key, "ascending")] if priority else key
            )
            head = df.toArrow().sort_by(order_by)
            return cls(
                spark,
                table_to_batch(head.append_column("rank", [np.arange(len(head))])),
                None,
            )

        order_by = [F.desc(priority), key] if priority else [key]
        ranked_df, _ = compute_running_totals(
            df, order_by, rank=F.lit(1), _bytes_before=estimate_row_bytes(df)
        )
        in_head = (F.col("_bytes_before") + estimate_row_bytes(df) <= max_bytes) | (
            F.col("rank") == 0
        )
        head = ranked_df.where(in_head).drop("_bytes_before").toArrow().sort_by("rank")
        return cls(
            spark,
            table_to_batch(head),
            checkpoint(ranked_df.where(~in_head).drop("_bytes_before")),
        )

    @cached_property
    def shared_head(self) -> Broadcast:
        """The head as a broadcast variable."""
        return self.spark.sparkContext.broadcast(self.head)

    def release(self) -> None:
        """Unpersist the executors' copies of the head, if it was broadcast."""
        if "shared_head" in vars(self):
            self.shared_head.unpersist()

    def select(self, *columns: str) -> SideTable:
        """Prune to ``columns`` and ``rank`` to send tasks less data. Cached so each selection is broadcast only once."""
        if columns not in self._selections:
            selected_cols = list(dict.fromkeys([*columns, "rank"]))
            tail = None if self.tail is None else self.tail.select(selected_cols)
            self._selections[columns] = SideTable(
                self.spark, self.head.select(selected_cols), tail
            )
        return self._selections[columns]

    def to_frame(self) -> DataFrame:
        """Return the head and tail as a single DataFrame."""
        head_df = self.spark.createDataFrame(pa.Table.from_batches([self.head]))
        head_df = head_df.coalesce(1 + self.head.nbytes // _BYTES_PER_PARTITION)
        return head_df if self.tail is None else head_df.unionByName(self.tail)

    def plus_mean(self, deltas_df: DataFrame, n_shards: int | None = None) -> SideTable:
        """Return the table after model averaging: divide each summed delta by the shard count and add it.

        ``deltas_df`` must have vector columns named like this table's, and one row per ``rank``. If there is
        no tail, one row per rank and partition is also accepted.

        :param n_shards: the divisor. If None, each delta is divided by the value in its :func:`shard_count_column`.
        """
        head, tail = self.head, self.tail
        vector_cols = [
            name for name in deltas_df.drop("rank").columns if name in head.schema.names
        ]
        deltas_df = deltas_df if tail is None else checkpoint(deltas_df)
        delta_sums = {
            name: np.zeros_like(to_matrix(head[name])) for name in vector_cols
        }
        shard_counts = {
            name: np.full(len(head), n_shards or 0, np.float32) for name in vector_cols
        }
        for batch in filter(
            len, deltas_df.where(f"rank < {len(head)}").toArrow().to_batches()
        ):
            for name in vector_cols:
                delta_sums[name][to_numpy(batch["rank"])] += to_matrix(batch[name])
                if n_shards is None:
                    shard_counts[name][to_numpy(batch["rank"])] += to_numpy(
                        batch[shard_count_column(name)]
                    )
        for name, delta in delta_sums.items():
            delta /= shard_counts[name].clip(min=1)[:, None]
            column = from_matrix(to_matrix(head[name]) + delta).cast(head[name].type)
            head = head.set_column(
                head.schema.get_field_index(name), head.schema.field(name), column
            )

        if tail is not None:
            divisors = {
                name: n_shards or F.greatest(shard_count_column(name), F.lit(1))
                for name in vector_cols
            }
            means_df = deltas_df.select(
                "rank",
                *(
                    divide_vector(name, divisors[name]).alias(f"_{name}")
                    for name in vector_cols
                ),
            )
            updated_cols = {
                name: add_vectors(name, f"_{name}").cast(dict(tail.dtypes)[name])
                for name in vector_cols
            }
            tail = checkpoint(
                tail.join(means_df, "rank", "left")
                .withColumns(updated_cols)
                .select(tail.columns)
            )
        return SideTable(self.spark, head, tail)

    def look_up(
        self, df: DataFrame, id_cols: Sequence[str], lookup_col: str, key: str
    ) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.RecordBatch]]:
        """Prepare a lookup of the side rows whose ``key`` occurs in each row's ``lookup_col`` array.

        Returns the DataFrame to map over and a function to call inside the task. Given a batch of that
        DataFrame, the function returns a superset of the matching side rows.

        :param id_cols: columns that uniquely identify a row of ``df``.
        """
        index = _HeadIndex(self.shared_head, key)
        if self.tail is None:
            return df, lambda batch: index.rows_for(batch[lookup_col])

        def find_head_misses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = pc.list_flatten(batch[lookup_col]).dictionary_encode()
                is_missing = (index.places(keys.dictionary) < 0)[to_numpy(keys.indices)]
                row_ids = batch.select(id_cols).take(
                    pc.list_parent_indices(batch[lookup_col]).filter(is_missing)
                )
                yield row_ids.append_column(
                    key, keys.filter(is_missing).dictionary_decode()
                )

        key_lists_df = df.select(
            *id_cols, F.array_distinct(F.array_compact(lookup_col)).alias(lookup_col)
        )
        schema = key_lists_df.select(
            *id_cols, F.explode(lookup_col).alias(key)
        ).schema.toNullable()
        requests_df = checkpoint(key_lists_df.mapInArrow(find_head_misses, schema))
        entries_df = self.tail.select(
            key, F.struct(*self.head.schema.names).alias("_entry")
        )
        fetched = join_salted(requests_df, entries_df, key, id_cols).groupBy(*id_cols)
        fetched = fetched.agg(F.collect_set("_entry").alias("_fetched"))

        def get_side_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            tail_rows = pa.RecordBatch.from_struct_array(
                pc.list_flatten(batch["_fetched"])
            )
            head_rows = index.rows_for(batch[lookup_col])
            return pa.concat_batches([head_rows, tail_rows.cast(head_rows.schema)])

        return df.join(fetched, list(id_cols), "left"), get_side_rows

    def scan(
        self, df: DataFrame, map_fn: BatchFunction, schema: StructType | str
    ) -> DataFrame:
        """Run ``map_fn(batches, side_block)`` as a block cross join, pairing each input row with each side row once.

        Blocks are sorted by rank. Without a tail there is one block and no shuffle. With a tail, an
        input row appears in the results of several blocks, which the caller must combine.
        """
        head_results_df = self._map_with_head(df, map_fn, schema)
        if self.tail is None:
            return head_results_df

        n_blocks = self._parts_for(estimate_table_bytes(self.tail))
        n_groups = self._parts_for(estimate_table_bytes(df))
        groups_df = df.withColumn("_group", F.pmod(F.hash(*df.columns), n_groups))
        groups_df = groups_df.withColumn(
            "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        blocks_df = self.tail.withColumn("_block", F.pmod("rank", n_blocks).cast("int"))
        blocks_df = blocks_df.withColumn(
            "_group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
        )

        def process_cogroup(
            group: pa.Table, block: pa.Table
        ) -> Iterable[pa.RecordBatch]:
            return (
                map_fn(group.to_batches(), table_to_batch(block.sort_by("rank")))
                if len(block)
                else []
            )

        return head_results_df.unionByName(
            map_cogroups(
                groups_df, blocks_df, ["_group", "_block"], process_cogroup, schema
            )
        )

    def fetch(
        self,
        df: DataFrame,
        group_col: str,
        ranks_fn: Callable[[Iterable[pa.RecordBatch]], Ranks],
    ) -> DataFrame:
        """For each group, return one ``_entry`` row per tail row whose rank ``ranks_fn`` requests.

        :param df: must be partitioned by ``group_col`` and sorted by it within partitions. It is not shuffled.
        """
        head_size = len(self.head)
        tail_size = self.tail.count()

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group_batches in group_batches_by_key(batches, group_col):
                first_batch = next(group_batches)
                is_requested = np.zeros(head_size + tail_size, bool)
                for ranks in ranks_fn(chain([first_batch], group_batches)):
                    is_requested[ranks] = True
                tail_ranks = head_size + np.flatnonzero(is_requested[head_size:])
                yield pa.record_batch(
                    {
                        group_col: pa.repeat(
                            first_batch[group_col][0], len(tail_ranks)
                        ),
                        "rank": tail_ranks,
                    }
                )

        requests_df = df.mapInArrow(
            build_requests, extended_schema(df, [group_col], "rank bigint")
        )
        return requests_df.join(self.tail, "rank").select(
            group_col, F.struct(*self.head.schema.names).alias("_entry")
        )

    def map_groups(
        self,
        df: DataFrame,
        group_col: str,
        map_fn: Callable[[BatchGroups], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Stream each task's groups through ``map_fn``, each with its side rows sorted by rank; see :func:`find_rank_indices`.

        A group's side vectors are valid only until the iterator advances to the next group.

        :param df: laid out as for :meth:`fetch`. If there is a tail, the fetched rows must come first in each group.
        """
        head = self.shared_head
        has_tail = self.tail is not None

        def iter_groups(batches: Iterable[pa.RecordBatch]) -> BatchGroups:
            if not has_tail:
                yield from (
                    (group_batches, head.value)
                    for group_batches in group_batches_by_key(batches, group_col)
                )
                return
            head_appender = BatchAppender(head.value)
            for group_batches in group_batches_by_key(batches, group_col):
                fetched_batches = []
                for batch in group_batches:
                    fetched_batches.append(
                        pa.RecordBatch.from_struct_array(batch["_entry"].drop_null())
                    )
                    if batch["_entry"].null_count:
                        break
                tail_rows = (
                    pa.concat_batches(fetched_batches)
                    .sort_by("rank")
                    .cast(head.value.schema)
                )
                yield chain(
                    [batch[len(fetched_batches[-1]) :]], group_batches
                ), head_appender.followed_by(tail_rows)

        return df.mapInArrow(lambda batches: map_fn(iter_groups(batches)), schema)

    def size_groups(
        self, df: DataFrame, expected_lookups: Column
    ) -> tuple[DataFrame, int]:
        """Return ``df`` and the number of groups needed to keep each group's fetched rows within the broadcast limit.

        If there is a tail, ``df`` is checkpointed for reuse.

        :param expected_lookups: the expected number of tail rows needed per input row.
        """
        if self.tail is None:
            return df, 1
        df = checkpoint(df)
        return df, self._parts_for(
            df.agg(total(expected_lookups)).first()[0]
            * self.head.nbytes
            / len(self.head)
        )

    def fetch_for_rows(
        self,
        df: DataFrame,
        expected_lookups: Column,
        ranks_fn: Callable[[pa.RecordBatch], Ranks],
        map_fn: BatchFunction,
        schema: StructType | str,
        partition_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``map_fn(batches, side_rows)`` on independent rows, fetching the ranks that ``ranks_fn`` requests.

        :param partition_cols: the columns used to hash-partition rows into groups. Defaults to all columns.
        """
        if self.tail is None:
            return self._map_with_head(df, map_fn, schema)
        combined_df = self.with_fetched(df, expected_lookups, ranks_fn, partition_cols)
        return self.map_groups(
            combined_df,
            "_group",
            lambda groups: chain.from_iterable(starmap(map_fn, groups)),
            schema,
        )

    def with_fetched(
        self,
        df: DataFrame,
        expected_lookups: Column,
        ranks_fn: Callable[[pa.RecordBatch], Ranks],
        partition_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Prepare the input for :meth:`fetch_for_rows`. If there is a tail, each ``_group`` starts with the tail rows it needs."""
        if self.tail is None:
            return df
        df, n_groups = self.size_groups(df, expected_lookups)
        n_tasks = choose_task_count(df)
        df = df.withColumn(
            "_group",
            F.pmod(F.hash(*partition_cols or df.columns), max(n_groups, n_tasks)),
        )
        partitioned_df = df.repartitionById(n_tasks, "_group").sortWithinPartitions(
            "_group"
        )
        fetched_df = self.fetch(
            partitioned_df,
            "_group",
            lambda batches: chain.from_iterable(map(ranks_fn, batches)),
        )
        combined_df = df.unionByName(
            fetched_df, allowMissingColumns=True
        ).repartitionById(n_tasks, "_group")
        return combined_df.sortWithinPartitions("_group", F.isnull("_entry"))

    def _map_with_head(
        self, df: DataFrame, map_fn: BatchFunction, schema: StructType | str
    ) -> DataFrame:
        head = self.shared_head
        return df.mapInArrow(lambda batches: map_fn(batches, head.value), schema)

    def _parts_for(self, n_bytes: float) -> int:
        return max(1, math.ceil(n_bytes / BROADCAST_BYTES.get(self.spark)))
