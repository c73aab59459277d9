"""Prefix filtering (Xiao et al., 2011) for large buckets: pair only sets that can reach the similarity threshold.

All sets sort their shingles in one global order, rarest first. Two sets have no overlap before their first common
shingle, so its position in either set bounds the size of the other. Only a short prefix of a set can produce a match.
For variants of a template, that prefix holds their distinct words rather than the template's, so they are not paired.
No similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import (
    parent_indices,
    element_positions,
    to_numpy,
    with_columns,
)
from quillvec.llm.shingles import shingle_sets
from quillvec.llm.texts import chunks
from quillvec.operators.skew import join_aggregates
from quillvec.session import checkpoint, checkpoint_to_parquet

# A block paired with only a few sets is this many times smaller than a full block, since those are cheap to replicate.
SLIM_BLOCKS = 32
# Number of hash table slots for shingle counts. Collisions overestimate counts, which only degrades the ordering.
_COUNT_TABLE_SIZE = 2**22
# Fixed overhead, in shingles, added to each set's weight so that the number of sets per block is bounded too.
_SET_OVERHEAD = 1000
_MEMBERS_SCHEMA = "doc_id bigint, component bigint, size bigint, cap bigint, bucket bigint, previous bigint"


def set_weight() -> Column:
    """Return the weight that a set of ``size`` shingles contributes to a block."""
    return F.col("size") + _SET_OVERHEAD


def max_partner_size[Sizes: (Column, np.ndarray)](
    size: Sizes, n_shared: Sizes, threshold: float
) -> Sizes:
    """Return the largest size of a similar set sharing ``n_shared`` shingles with one of ``size``, plus a rounding margin."""
    return n_shared * (1 + 1 / threshold) - size + 1e-3


def _shingle_counts(docs: DataFrame, n_words: int) -> np.ndarray:
    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNT_TABLE_SIZE, np.int64)
        for chunk in chunks(batches, "text"):
            np.add.at(
                counts,
                (shingle_sets(chunk["text"], n_words)[0] % _COUNT_TABLE_SIZE).view(
                    np.int64
                ),
                1,
            )
        slots = np.flatnonzero(counts > 0)
        yield pa.record_batch({"cell": slots, "n": counts[slots]})

    slots, sums = (
        docs.select("text")
        .mapInArrow(count_shingles, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    count_table = np.zeros(_COUNT_TABLE_SIZE, np.float32)
    count_table[to_numpy(slots)] = to_numpy(sums)
    return count_table


def prefix_members(docs: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """Explode each ``doc_id``, ``component`` and ``text`` into one row per prefix shingle that another set may share.

    The shingle is the ``bucket``. Each row also has the set's ``size``, the ``cap`` on the size of a partner that
    shares no earlier shingle, and the ``previous`` shingle in sort order (the document id for the first shingle).
    """
    docs = checkpoint_to_parquet(docs, "crowd")
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _shingle_counts(docs, n_words)
    )

    def explode_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            shingles, offsets = shingle_sets(chunk["text"], n_words)
            rows = parent_indices(offsets)
            positions = element_positions(offsets)
            counts = broadcast_counts.value[shingles % _COUNT_TABLE_SIZE]
            order = np.lexsort([counts, rows])
            sizes = np.diff(offsets)[rows]
            caps = max_partner_size(sizes, sizes - positions, threshold)
            shingles = shingles[order].view(np.int64)
            prefix_idx = np.flatnonzero(
                (caps >= threshold * sizes) & (counts[order] > 1)
            )
            sets = chunk.select(["doc_id", "component"]).take(rows[prefix_idx])
            previous = np.where(
                positions[prefix_idx] > 0,
                shingles[prefix_idx - 1],
                to_numpy(sets["doc_id"]),
            )
            size_cols = {
                "size": sizes[prefix_idx],
                "cap": caps[prefix_idx].astype(np.int64),
            }
            yield with_columns(
                sets,
                sets.column_names,
                **size_cols,
                bucket=shingles[prefix_idx],
                previous=previous,
            )

    return checkpoint(docs.mapInArrow(explode_prefixes, _MEMBERS_SCHEMA))


def prefix_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign members to size-bounded tiles that cover every pair in a bucket that could merge two components.

    A ``tile`` has one block of members as ``side`` 0, or two as sides 1 and 2. A pair can be skipped if both members
    are in the bucket's largest component, or if both allow only smaller partners. ``kind`` is a bitmask of these flags.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum(set_weight()).alias("weight")
    )
    bucket_stats = component_weights.groupBy("bucket").agg(
        F.max_by("component", "weight").alias("largest"), F.count("*").alias("n_parts")
    )
    members = join_aggregates(
        members,
        bucket_stats.filter("n_parts > 1").drop("n_parts"),
        "bucket",
        ["doc_id"],
        "inner",
    )
    members = checkpoint(
        members.withColumn(
            "kind", F.expr("int(component = largest) + 2 * int(cap < size)")
        )
    )

    kind_aggs = (
        F.sum(set_weight()).alias("weight"),
        F.min("size").alias("least_size"),
        F.max("cap").alias("most_cap"),
    )
    kind_stats = members.groupBy("bucket", "kind").agg(
        F.struct("kind", *kind_aggs).alias("figures")
    )
    kind_stats = kind_stats.groupBy("bucket").agg(
        F.collect_list("figures").alias("kinds")
    )
    pairings = join_aggregates(members, kind_stats, "bucket", ["doc_id"], "inner")
    pairings = (
        pairings.withColumn("own", F.explode("kinds"))
        .filter("own.kind = kind")
        .withColumn("other", F.explode("kinds"))
    )
    pairings = pairings.filter(
        "kind & other.kind = 0 AND other.least_size <= cap AND size <= other.most_cap"
    )

    min_weight = F.least("own.weight", "other.weight", F.lit(block_shingles))
    block_weight = F.greatest(min_weight, F.lit(block_shingles / SLIM_BLOCKS))
    n_own_blocks, n_other_blocks = (
        F.ceil(F.col(name) / block_weight) for name in ("own.weight", "other.weight")
    )
    pairings = pairings.withColumn(
        "number", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
    )
    own_block = 4 * F.pmod(F.xxhash64("doc_id"), n_own_blocks) + F.col("kind")
    other_block = 4 * F.col("number") + F.col("other.kind")
    tile = F.xxhash64(
        "bucket", F.least(own_block, other_block), F.greatest(own_block, other_block)
    ).alias("tile")
    side = (
        F.when(own_block == other_block, 0)
        .when(own_block < other_block, 1)
        .otherwise(2)
        .alias("side")
    )
    return pairings.select(tile, side, "doc_id", "component", "size", "cap", "previous")
