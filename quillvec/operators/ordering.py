"""Global row indices and running totals, computed without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from numbers import Number

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillvec.operators.skew import join_aggregates
from quillvec.session import checkpoint

# Number of low bits in which monotonically_increasing_id() stores the row number within a partition.
_ROW_BITS = 33


def _partition_offset(partition_totals: dict[int, Number]) -> Column:
    """Return the sum of the totals of all partitions before the row's ``_range`` partition."""
    offsets = accumulate(
        (
            partition_totals.get(index, 0)
            for index in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    return F.get(F.array(*map(F.lit, offsets)), "_range")


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``, a consecutive zero-based row index in ``order_by`` order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one count per partition is collected.

    :param n_partitions: the number of range partitions. By default it depends on the data size.
    """
    partitioned_df = (
        df.repartitionByRange(n_partitions, *order_by)
        if n_partitions
        else df.repartitionByRange(*order_by)
    )
    partitioned_df = checkpoint(
        partitioned_df.sortWithinPartitions(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                index_col: F.monotonically_increasing_id() % 2**_ROW_BITS,
            }
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    return partitioned_df.withColumn(
        index_col, F.col(index_col) + _partition_offset(partition_sizes)
    ).drop("_range")


def with_group_row_index(
    df: DataFrame, key: str, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add ``index_col``, a zero-based row index in ``order_by`` order within each ``key``. Keys must not be null.

    Unlike a window function, this distributes a skewed group across many tasks.
    """
    indexed_df = with_row_index(df, [key, *order_by], index_col)
    indexed_df = join_aggregates(
        indexed_df,
        indexed_df.groupBy(key).agg(F.min(index_col).alias("_first")),
        key,
        [index_col],
        "inner",
    )
    return indexed_df.withColumn(index_col, F.col(index_col) - F.col("_first")).drop(
        "_first"
    )


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **weights: Column
) -> tuple[DataFrame, dict[str, Number]]:
    """Add one column per keyword argument, holding that weight's sum over all preceding rows in ``order_by`` order.

    Returns the DataFrame and each weight's grand total. Only per-partition totals are collected.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_totals = (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .collect()
    )
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        name: _partition_offset({row["_range"]: row[name] for row in partition_totals})
        + F.coalesce(F.sum(weight).over(preceding_window), F.lit(0))
        for name, weight in weights.items()
    }
    # Repartition explicitly, as the window's default hash partitioning would put several ranges in one task.
    partitioned_df = partitioned_df.repartitionById(
        1 + max((row["_range"] for row in partition_totals), default=0), "_range"
    )
    return partitioned_df.withColumns(running_totals).drop("_range"), {
        name: sum(row[name] for row in partition_totals) for name in weights
    }


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group with a one-based ``rank``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so skewed groups are not a bottleneck.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in ``order_by`` order, with nulls sorting first. Uses map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    last_rows_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return last_rows_df.select(*keys, "_winner.*").select(*df.columns)
