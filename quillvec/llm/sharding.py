"""Size-balanced sharding that never splits a group, using longest-processing-time scheduling (Graham, 1969).

Groups are assigned to the least loaded shard in descending order of size. Groups of equal size are
interchangeable, so the heap only needs their count. A total size of T has fewer than sqrt(2T) distinct
group sizes, and the result matches a single sequential pass regardless of how the input is partitioned.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.operators.ordering import with_row_index
from quillvec.operators.skew import join_aggregates
from quillvec.session import checkpoint, create_local_df

_PLAN_SCHEMA = "size bigint, first bigint, shards array<int>, ends array<bigint>"


def _assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter[int]:
    """Greedily assign ``count`` equal-sized groups to the least loaded shards and return the count per shard."""
    groups_per_shard: Counter[int] = Counter()
    while count:
        # Round-robin over the shards within one group size of the minimum load until they catch up with the next shard.
        least_loaded = [heapq.heappop(heap)]
        while (
            heap
            and len(least_loaded) < count
            and heap[0] < (least_loaded[0][0] + size, least_loaded[0][1])
        ):
            least_loaded.append(heapq.heappop(heap))
        n_rounds = count // len(least_loaded)
        if heap and size:
            n_rounds = min(n_rounds, max(1, (heap[0][0] - least_loaded[-1][0]) // size))
        for load, shard in least_loaded:
            heapq.heappush(heap, (load + n_rounds * size, shard))
            groups_per_shard[shard] += n_rounds
        count -= n_rounds * len(least_loaded)
    return groups_per_shard


def plan_shard_assignment(
    size_counts: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, int, list[int], list[int]]]:
    """Yield the shard assignment for each (group size, group count) pair, given in descending order of size.

    Each tuple holds the size, the number of larger groups, the assigned shards and their cumulative group counts.
    """
    heap = [(0, shard) for shard in range(n_shards)]
    first_rank = 0
    for size, count in size_counts:
        groups_per_shard = _assign_to_least_loaded(heap, size, count)
        yield size, first_rank, list(groups_per_shard), list(
            accumulate(groups_per_shard.values())
        )
        first_rank += count


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group_by: Column | str,
    size: Column | str,
    order_by: Column | str = "doc_id",
) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based, consecutive ``slot`` within that shard to each row.

    Shard loads differ by at most the size of the largest group. Ties are broken by the smaller shard id, and some
    shards stay empty if there are fewer groups than shards. Existing ``shard`` and ``slot`` columns are replaced.

    :param group_by: grouping key. Rows with the same key go to the same shard, and null keys form one group.
    :param size: each row's contribution to its shard's load. Null and negative sizes count as zero.
    :param order_by: sort key for slots, nulls first. Duplicate rows get separate slots; empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    keyed_df = df.select(F.struct("*"), group_by, size, order_by).toDF(
        "row", "key", "row_size", "position"
    )
    digest = F.unhex(F.sha2(F.col("key").cast("string"), 224))
    keyed_df = checkpoint(keyed_df.withColumn("key", F.coalesce(digest, F.lit(b""))))

    group_size = F.sum(F.greatest(F.col("row_size").cast("bigint"), F.lit(0)))
    groups_df = with_row_index(
        keyed_df.groupBy("key").agg(group_size.alias("size")),
        [F.desc("size"), "key"],
        "rank",
    )
    size_counts = sorted(groups_df.groupBy("size").count().collect(), reverse=True)
    plan_df = create_local_df(
        df.sparkSession, plan_shard_assignment(size_counts, n_shards), _PLAN_SCHEMA
    )
    shard_index = F.size(
        F.filter("ends", lambda end: end <= F.col("rank") - F.col("first"))
    )
    groups_df = join_aggregates(groups_df, plan_df, "size", ["key"]).select(
        "key", F.get("shards", shard_index).alias("shard")
    )

    assigned_df = with_row_index(
        join_aggregates(keyed_df, groups_df, "key", ["position"]),
        ["shard", "position", "key"],
        "number",
    )
    shard_starts_df = assigned_df.groupBy("shard").agg(F.min("number").alias("start"))
    columns = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    slot = (F.col("number") - F.col("start")).alias("slot")
    return assigned_df.join(F.broadcast(shard_starts_df), "shard").select(
        *columns, "shard", slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as a new Parquet table partitioned by shard.

    A shard may be written by many tasks, each covering a contiguous range of its slots.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
