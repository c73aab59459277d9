from __future__ import annotations

import math

import duckdb
import numpy as np

from quillvec.llm import queries
from quillvec.llm.search import top_k
from quillvec.session import create_local_df
from quillvec.sources.tables import table_path
from tests.comparison import assert_same_rows, assert_scalable_plan
from tests.llm.support import add_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int
) -> list[tuple]:
    def to_fixed_point(rows: list[tuple]) -> list[tuple]:
        non_null_rows = [
            (i, vector)
            for i, vector in rows
            if i is not None and vector is not None and None not in vector
        ]
        return [
            (i, [math.floor(1024 * x) for x in vector])
            for i, vector in non_null_rows
            if all(map(math.isfinite, vector))
        ]

    def score(left: list[int], right: list[int]) -> int:
        return max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(left, right))))

    results = []
    candidates = to_fixed_point(corpus_rows)
    for query_id, query_vector in dict(sorted(to_fixed_point(query_rows))).items():
        top_matches = sorted(
            (-score(query_vector, vector), i)
            for i, vector in candidates
            if i != query_id
        )[:k]
        results += [
            (query_id, rank, i, -negated_score)
            for rank, (negated_score, i) in enumerate(top_matches, start=1)
        ]
    return results


def test_tie_breaking_is_preserved_across_shards_and_two_level_merge(spark, scattered):
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-1, 2, (400, 3)).astype(float).tolist()
        )
    )
    embeddings_df = create_local_df(spark, rows, SCHEMA)
    with scattered():
        result_df = top_k(
            embeddings_df.filter("vec_id % 10 = 0"), embeddings_df, k=7, block_values=70
        )
        assert_scalable_plan(result_df)
        assert sorted(result_df.collect()) == brute_force_top_k(rows[::10], rows, 7)


def test_identical_vectors_across_tiles_break_ties_by_smallest_id(spark):
    embedding_expr = "IF(id % 30000 = 29999, array(2d), array(1d)) AS embedding"
    embeddings_df = spark.range(119_999, -1, -1).selectExpr(
        "id AS vec_id", embedding_expr
    )
    actual = sorted(
        top_k(embeddings_df.filter("vec_id = 1"), embeddings_df, k=7).collect()
    )
    assert [row.vec_id for row in actual] == [29_999, 59_999, 89_999, 119_999, 0, 2, 3]


def test_shard_with_multiple_tiles_matches_numpy(spark):
    vectors = np.random.default_rng(2).normal(size=(40_000, 2))
    embeddings_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = np.array(
        sorted(
            top_k(
                embeddings_df.filter("vec_id < 150"), embeddings_df, k=3, skip_own=False
            ).collect()
        )
    )
    scores = np.floor(1024 * vectors[:150]) @ np.floor(1024 * vectors).T
    assert (
        actual[:, 2].tolist()
        == np.argsort(-scores, kind="stable")[:, :3].ravel().tolist()
    )


def test_handles_invalid_overflowing_short_and_duplicate_vectors(spark):
    rows = [
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
        (5, []),
    ]
    rows += [
        (6, [0.0, 0.0]),
        (7, [-0.0001]),
        (8, [1.0, 2.0, 3.0]),
        (8, [1.0, 2.0, 3.0]),
        (9, [1e30, -1e30]),
    ]
    rows += [(10, [1e6 + 0.001, 3.0]), (11, [1e6 + 0.003, 0.001]), (11, [0.5, 0.5])]
    embeddings_df = add_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "id", "shard", "score", "rank"
    )
    assert sorted(top_k(embeddings_df, embeddings_df).collect()) == brute_force_top_k(
        rows, rows, 10
    )


def test_empty_inputs_and_single_vector_return_no_rows(spark):
    single_df = create_local_df(spark, [(1, [1.0])], SCHEMA)
    empty_df = create_local_df(spark, [], SCHEMA)
    assert (
        top_k(single_df, empty_df).collect()
        == top_k(empty_df, single_df).collect()
        == top_k(single_df, single_df).collect()
        == []
    )


def test_query_matches_reference_sql(spark, large_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(large_dir, "embeddings")).create_view(
            "embeddings"
        )
        expected = connection.sql(queries.LARGEST_INNER_PRODUCTS_SQL).to_arrow_table()
    assert_same_rows(queries.largest_inner_products(spark, large_dir), expected)
