"""Exact top-k maximum inner product search for many queries over a table of vectors.

Queries are partitioned into blocks and the corpus into shards. Each task multiplies one query block by one corpus
shard, tile by tile, keeping only the top candidates per query. The per-shard lists are then merged by tree
aggregation. Neither side is broadcast, so both may be of any size.

Vectors are quantized to fixed point, so scores are exact integers that do not depend on tiling or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import (
    from_ragged,
    lengths_to_offsets,
    parent_indices,
    element_positions,
    to_numpy,
    to_ragged,
)
from quillvec.functions.lists import total
from quillvec.operators.arrow_stages import map_cogroups
from quillvec.session import checkpoint

_TILE_QUERIES = 128
_TILE_CANDIDATES = 4096
_LISTS_PER_MERGE = 16
# Doubles represent every integer up to this bound, so float64 matrix multiplication is exact below it.
_MAX_EXACT_DOUBLE = 2.0**53
_INT64_INFO = np.iinfo(np.int64)
_TOP_K_SCHEMA = (
    "query_id bigint, shard bigint, top array<struct<inverse: bigint, vec_id: bigint>>"
)


def is_finite(column: str) -> Column:
    """Return whether a vector is non-null and contains no null, NaN or infinite values."""
    return F.coalesce(
        F.forall(column, lambda value: F.abs(value) < math.inf), F.lit(False)
    )


def _to_fixed_point(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    """Return ``floor(scale * x)`` as a float64 matrix, zero-padding shorter vectors."""
    values, offsets = to_ragged(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max()))
    clipped = (
        to_numpy(values)
        .astype(np.float64)
        .clip(_INT64_INFO.min / scale, _INT64_INFO.max / scale)
    )
    matrix[parent_indices(offsets), element_positions(offsets)] = np.floor(
        scale * clipped
    )
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    n_dims = min(queries.shape[1], candidates.shape[1])
    queries, candidates = queries[:, :n_dims], candidates[:, :n_dims]
    products = queries @ candidates.T
    if (
        n_dims * np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0)
        < _MAX_EXACT_DOUBLE
    ):
        return products.astype(np.int64)
    maybe_inexact = np.abs(queries) @ np.abs(candidates).T >= _MAX_EXACT_DOUBLE
    scores = np.where(maybe_inexact, 0, products).astype(np.int64)
    for row, column in np.argwhere(maybe_inexact):
        exact_score = sum(
            int(left) * int(right)
            for left, right in zip(queries[row], candidates[column])
        )
        scores[row, column] = min(max(exact_score, _INT64_INFO.min), _INT64_INFO.max)
    return scores


def _top_k_per_query(hits: np.ndarray, n_queries: int, k: int) -> np.ndarray:
    """Sort (query index, bitwise-inverted score, candidate id) rows and keep the first ``k`` per query."""
    hits = hits[np.lexsort(hits.T[::-1])]
    return hits[
        element_positions(
            lengths_to_offsets(np.bincount(hits[:, 0], minlength=n_queries))
        )
        < k
    ]


def _top_k_candidate_mask(
    scores: np.ndarray, eligible: np.ndarray, top_hits: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the tile entries that may enter ``top_hits``.

    It selects at most ``2 * k`` entries per query on average, even with ties. Candidates arrive in id order, so
    one that only ties with the last entry of a full list is excluded.
    """
    if len(top_hits) == k * len(scores):
        eligible = eligible & (scores > ~top_hits[k - 1 :: k, 1, None])
    if np.count_nonzero(eligible) <= 2 * k * len(scores):
        return eligible
    kth_scores = np.partition(np.where(eligible, scores, _INT64_INFO.min), -k)[
        :, -k, None
    ]
    mask = eligible & (scores >= kth_scores)
    overfull_rows = np.flatnonzero(np.count_nonzero(mask, axis=1) > 2 * k)
    tied = mask[overfull_rows] & (scores[overfull_rows] == kth_scores[overfull_rows])
    mask[overfull_rows] &= ~tied | (tied.cumsum(axis=1) <= k)
    return mask


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, scale: float, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by("id")
    shard_slices = (
        shard[start : start + _TILE_CANDIDATES]
        for start in range(0, len(shard), _TILE_CANDIDATES)
    )
    candidate_tiles = [
        (to_numpy(tile["id"]), _to_fixed_point(tile["embedding"], scale))
        for tile in shard_slices
    ]
    for start in range(0, len(block), _TILE_QUERIES):
        query_tile = block[start : start + _TILE_QUERIES]
        query_ids = to_numpy(query_tile["id"])
        queries = _to_fixed_point(query_tile["embedding"], scale)
        top_hits = np.empty((0, 3), np.int64)
        for candidate_ids, candidates in candidate_tiles:
            scores = _inner_products(queries, candidates)
            eligible = (
                query_ids[:, None] != candidate_ids
                if skip_own
                else np.ones(scores.shape, bool)
            )
            rows, columns = np.divmod(
                np.flatnonzero(_top_k_candidate_mask(scores, eligible, top_hits, k)),
                len(candidate_ids),
            )
            hits = np.column_stack(
                [rows, ~scores[rows, columns], candidate_ids[columns]]
            )
            top_hits = _top_k_per_query(np.vstack([top_hits, hits]), len(query_tile), k)
        entries = pa.StructArray.from_arrays(
            [top_hits[:, 1], top_hits[:, 2]], ["inverse", "vec_id"]
        )
        top_lists = from_ragged(
            entries, top_hits[:, 0].searchsorted(np.arange(len(query_tile) + 1))
        )
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "shard": to_numpy(query_tile["shard"]),
                "top": top_lists,
            }
        )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    scale: float = 1024,
    skip_own: bool = True,
    block_values: int = 2**22,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The score is the inner
    product of ``floor(scale * x)``, clamped to the int64 range. Ranks start at 1, and ties are broken by the
    smaller id. Rows with a null id or vector, or with a null or non-finite element, are dropped. Shorter
    vectors are zero-padded. Duplicate candidates are kept; queries are deduplicated by id, keeping the
    lexicographically greatest vector. If either input is empty, the result is empty.

    :param skip_own: exclude candidates with the same id as the query.
    :param block_values: approximate maximum number of values per task from each input. Does not affect results.
    """
    if k < 1 or not scale > 0:
        raise ValueError("k and scale must be positive.")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("CAST(vec_id AS bigint) AS id", "embedding")
            .dropna()
            .filter(is_finite("embedding"))
        )

    def estimate_partitions(df: DataFrame) -> int:
        return 1 + df.agg(total(F.size("embedding") + 1)).first()[0] // block_values

    def partition_and_replicate(
        df: DataFrame,
        hash_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        replica_id = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit(n_replicas - 1))
        )
        return df.withColumn(
            hash_col, F.pmod(F.xxhash64("id"), n_partitions)
        ).withColumn(replica_col, replica_id)

    queries = checkpoint(
        select_valid_vectors(queries)
        .groupBy("id")
        .agg(F.max("embedding").alias("embedding"))
    )
    corpus = select_valid_vectors(corpus)
    n_blocks = estimate_partitions(queries)
    n_shards = max(
        estimate_partitions(corpus),
        corpus.sparkSession.sparkContext.defaultParallelism // n_blocks,
    )
    top_k_df = map_cogroups(
        partition_and_replicate(corpus, "shard", n_shards, "block", n_blocks),
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards),
        ["shard", "block"],
        lambda shard, block: _search_shard(shard, block, k, scale, skip_own),
        _TOP_K_SCHEMA,
    )
    while n_shards > 1:
        merged_top = F.slice(
            F.sort_array(F.flatten(F.collect_list("top"))), 1, k
        ).alias("top")
        top_k_df = top_k_df.groupBy(
            "query_id", F.floor(F.col("shard") / _LISTS_PER_MERGE).alias("shard")
        ).agg(merged_top)
        n_shards = math.ceil(n_shards / _LISTS_PER_MERGE)
    hits_df = top_k_df.select("query_id", F.posexplode("top").alias("place", "hit"))
    return hits_df.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "~hit.inverse AS score"
    )
