"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.operators.sizes import fits_broadcast_join
from quillvec.session import HOT_KEY_ROWS, checkpoint, get_max_tasks

# Maximum number of keys to salt. Any key beyond this limit holds less than 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 1000


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table with one row per ``key``, salting hot keys.

    Hot keys are detected by counting rows per key. Their rows are distributed across tasks by a hash
    of ``salt_cols``, and only their ``lookup_df`` rows are replicated for each salt value.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(key)
    hot_key_counts = (
        df.groupBy(key_hash).count().filter(F.col("count") > HOT_KEY_ROWS.get(spark))
    )
    hot_hashes = [
        row[0] for row in hot_key_counts.orderBy(F.desc("count")).take(_MAX_SALTED_KEYS)
    ]
    if not hot_hashes:
        return df.join(lookup_df, key, how)

    n_salts = F.when(key_hash.isin(hot_hashes), 4 * get_max_tasks(spark)).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_cols), n_salts))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join per-``key`` aggregates, broadcasting them if small to avoid shuffling ``df`` and salting otherwise."""
    aggregates = checkpoint(aggregates)
    if fits_broadcast_join(aggregates):
        return df.join(F.broadcast(aggregates), key, how)
    return join_salted(df, aggregates, key, salt_cols, how)
