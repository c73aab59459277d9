"""Stable assignment of documents to size-bounded home buckets, for operators that make multiple passes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.functions.lists import total
from quillvec.session import checkpoint, get_max_tasks

# Bytes added to each document's size so that large numbers of empty documents are also spread across buckets.
_ROW_OVERHEAD = 64


def assign_home_buckets(df: DataFrame, home_bytes: int) -> tuple[DataFrame, int]:
    """Add a ``bucket`` column and return the result with the bucket count, a multiple of the task count.

    A row must map to the same bucket on every read, so the bucket is a hash of its id and text. Rows that share
    both would cause skew, so if such duplicates exceed ``home_bytes``, the row position is hashed instead and
    the result is checkpointed.
    """
    row_hash = F.xxhash64("doc_id", F.crc32("text"))
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD
    sizes_by_hash = df.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("weight"), F.max(row_bytes).alias("largest")
    )
    total_bytes, duplicate_bytes = sizes_by_hash.agg(
        total("weight"), F.max(F.col("weight") - F.col("largest"))
    ).first()
    n_tasks = get_max_tasks(df.sparkSession)
    n_buckets = n_tasks * max(1, math.ceil(total_bytes / home_bytes / n_tasks))

    def with_bucket(hash_col: Column) -> DataFrame:
        return df.withColumn("bucket", F.pmod(hash_col, n_buckets).cast("int"))

    if (duplicate_bytes or 0) > home_bytes:
        return (
            checkpoint(with_bucket(F.xxhash64(F.monotonically_increasing_id()))),
            n_buckets,
        )
    return with_bucket(row_hash), n_buckets
