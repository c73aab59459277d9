"""Exact top-k similarity search over vectors.

Scores are computed tile by tile inside tasks, and only each tile's top matches are emitted as rows. Scores
are rounded to nine decimals for comparison, so ties are broken by tag or word, not floating-point error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import (
    ArrowColumn,
    index_of,
    to_matrix,
    unit_rows,
    with_columns,
)
from quillvec.functions.matrices import row_ranges
from quillvec.functions.vectors import is_nonzero, sigmoid
from quillvec.operators.arrow_stages import extended_schema
from quillvec.operators.ordering import top_k_per_group
from quillvec.operators.side_table import SideTable
from quillvec.session import choose_task_count

_ROUNDING_SCALE = 1e9


def rounded_score_desc(score: Column) -> Column:
    """Return a descending sort expression on the rounded score, so that nearly equal scores tie."""
    return F.rint(score * _ROUNDING_SCALE).desc()


class TopKMatches(NamedTuple):
    """Query and candidate indices of the top-k matches, with each match's 1-based rank and score."""

    query: np.ndarray
    candidate: np.ndarray
    rank: np.ndarray
    score: np.ndarray


def find_top_k_matches(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    excluded: np.ndarray | None = None,
) -> TopKMatches:
    """Find each query's top ``k`` candidates by dot product within a task, breaking ties by lowest index.

    :param excluded: for each query, the index of a candidate to exclude, or -1 for none.
    """
    k = min(k, len(candidates))
    top_indices = np.zeros((len(queries), k), np.int64)
    scores = np.zeros((len(queries), k))
    for tile in row_ranges(len(queries), len(candidates)):
        products = queries[tile] @ candidates.T
        rows = np.arange(len(products))
        remaining = np.rint(products * _ROUNDING_SCALE)
        if excluded is not None:
            remaining[
                rows[excluded[tile] >= 0], excluded[tile][excluded[tile] >= 0]
            ] = -np.inf
        for rank_idx in range(k):
            top_indices[tile, rank_idx] = best_idx = remaining.argmax(axis=1)
            scores[tile, rank_idx] = np.where(
                remaining[rows, best_idx] > -np.inf, products[rows, best_idx], np.nan
            )
            remaining[rows, best_idx] = -np.inf
    query_idx, rank_idx = np.nonzero(~np.isnan(scores))
    return TopKMatches(
        query_idx,
        top_indices[query_idx, rank_idx],
        (rank_idx + 1).astype(np.int32),
        scores[query_idx, rank_idx],
    )


def find_nearest_to_probes(vectors: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of ``vectors`` by cosine ``similarity`` for each ``probe_id``, with their ``rank``.

    Both inputs must contain only nonzero vectors. The large ``vectors`` table is scanned once and not shuffled.
    """
    passthrough_cols = vectors.drop("vector").columns

    def search(
        batches: Iterable[pa.RecordBatch], block: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        queries = unit_rows(block["vector"])
        for batch in batches:
            sorted_batch = batch.sort_by("tag")
            matches = find_top_k_matches(queries, unit_rows(sorted_batch["vector"]), k)
            matched_rows = sorted_batch.select(passthrough_cols).take(matches.candidate)
            yield with_columns(
                matched_rows,
                passthrough_cols,
                probe_id=block["probe_id"].take(matches.query),
                similarity=matches.score,
            )

    schema = extended_schema(
        vectors, passthrough_cols, "probe_id bigint, similarity double"
    )
    batch_top_k = SideTable.of(probes.select("probe_id", "vector"), "probe_id").scan(
        vectors, search, schema
    )
    top_k = top_k_per_group(
        batch_top_k, ["probe_id"], [rounded_score_desc(F.col("similarity")), "tag"], k
    )
    return top_k.select("probe_id", "rank", *passthrough_cols, "similarity")


def _find_top_k_words(
    queries: DataFrame,
    key: str,
    words: DataFrame,
    k: int,
    as_matrix: Callable[[ArrowColumn], np.ndarray],
    bar_own: bool,
) -> DataFrame:
    """Return the top ``k`` ``words`` for each query's ``vector`` as ``key``, ``rank``, ``match`` and ``score``."""

    def search(
        batches: Iterable[pa.RecordBatch], block: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        candidates = as_matrix(block["vector"])
        for batch in batches:
            excluded = index_of(batch[key], block["word"]) if bar_own else None
            matches = find_top_k_matches(
                as_matrix(batch["vector"]), candidates, k, excluded
            )
            columns = [
                batch[key].take(matches.query),
                matches.rank,
                block["word"].take(matches.candidate),
                matches.score,
            ]
            yield pa.record_batch(columns, names=[key, "rank", "match", "score"])

    vocabulary = SideTable.of(words, "word")
    schema = extended_schema(queries, [key], "rank int, match string, score double")
    top_k = vocabulary.scan(queries.select(key, "vector"), search, schema)
    if vocabulary.tail is None:
        return top_k
    return top_k_per_group(
        top_k, [key], [rounded_score_desc(F.col("score")), "match"], k
    )


def find_nearest_words(words: DataFrame, k: int) -> DataFrame:
    """Return each word's ``k`` nearest neighbours by cosine ``similarity``, excluding the word itself."""
    nonzero_vectors = words.filter(is_nonzero("word_vector")).select(
        "word", F.col("word_vector").alias("vector")
    )
    queries = nonzero_vectors.repartition(choose_task_count(words), "word")
    top_k = _find_top_k_words(
        queries, "word", nonzero_vectors, k, unit_rows, bar_own=True
    )
    return top_k.withColumnsRenamed({"match": "neighbour", "score": "similarity"})


def predict_top_words(vectors: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` predicted words for each tag, with their logistic ``score``. Vectors must be valid."""
    output_weights = words.select("word", F.col("output_weights").alias("vector"))
    top_k = _find_top_k_words(
        vectors,
        "tag",
        output_weights,
        k,
        lambda column: to_matrix(column, np.float64),
        bar_own=False,
    )
    return top_k.select(
        "tag", "rank", F.col("match").alias("word"), sigmoid("score").alias("score")
    )
