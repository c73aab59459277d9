from __future__ import annotations

import math

import numpy as np
import pytest

from quillvec.llm import queries
from quillvec.llm.cover_tree import CoverTree, find_linked_node_pairs
from quillvec.llm.embedding_dedup import embedding_groups
from quillvec.session import create_local_df
from tests.llm.support import (
    find_connected_components,
    read_table_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(seed: int, count: int, dim: int) -> np.ndarray:
    """Generate unit vectors in equal thirds: exact or near duplicates of one vector, loose clusters and random noise."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, dim))
    group_size = count // 3
    duplicates = centroids[0] + rng.normal(size=(group_size, dim)) * rng.choice(
        [0, 1e-9, 0.02], (group_size, 1)
    )
    clustered = (
        centroids[rng.integers(0, 6, group_size)]
        + rng.normal(size=(group_size, dim)) * 0.27
    )
    vectors = rng.permutation(
        np.vstack([duplicates, clustered, rng.normal(size=(group_size, dim))])
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors: np.ndarray, min_cosine: float = 0.95) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= min_cosine
    roots = find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i)
        for i in range(len(normalized))
    ]


@pytest.mark.parametrize("size", [2, 5, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.5, 0.95, 0.9999])
def test_traversal_yields_every_similar_pair_exactly_once(size, min_cosine):
    left, right = (
        CoverTree.build(half)[0]
        for half in np.split(generate_clustered_vectors(size, 600, size), 2)
    )
    counts = np.zeros((300, 300), int)
    for left_nodes, right_nodes in find_linked_node_pairs(left, right, min_cosine):
        for a, b in zip(left_nodes, right_nodes):
            counts[left.first[a] : left.end[a], right.first[b] : right.end[b]] += 1
    np.testing.assert_array_equal(counts, left.points @ right.points.T >= min_cosine)


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree, _ = CoverTree.build(generate_clustered_vectors(1, 600, 4))
    for node in np.flatnonzero(tree.radius > 1e-3):
        children = tree.children(node)
        half_radius = 2.0 ** np.ceil(np.log2(tree.radius[node])) / 2
        centres = tree.points[tree.first[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert [*tree.first[children], tree.end[node]] == [
            tree.first[node],
            *tree.end[children],
        ]
        assert tree.radius[children].max() <= half_radius < distances.min()


@pytest.mark.parametrize("size", [4, 32])
def test_groups_match_brute_force_across_many_cells_and_blocks(spark, scattered, size):
    vectors = generate_clustered_vectors(size, 330, size) * np.arange(1, 331)[:, None]
    with scattered():
        actual = embedding_groups(
            create_local_df(spark, enumerate(vectors.tolist()), SCHEMA), block_size=25
        ).collect()
    assert sorted(actual) == brute_force_dedup(vectors)


def test_handles_invalid_vectors_extreme_values_and_duplicate_rows(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [
        *enumerate(singletons),
        (None, [1.0, 1.0]),
        (20, [1e300, 1e300]),
        (21, [1e-300] * 2),
        (21, [1e-300] * 2),
    ]
    groups_df = embedding_groups(
        add_conflicting_columns(
            create_local_df(spark, rows, SCHEMA), "size", "number", "n_links", "kept"
        )
    )
    expected = (
        [(i, 0, i, True) for i in [*range(8), None]]
        + [(20, 2, 20, True)]
        + [(21, 2, 20, False)] * 2
    )
    assert collect_sorted_tuples(groups_df) == sorted(expected, key=repr)


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_local_df(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    rows = sorted(
        read_table_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    actual = queries.near_duplicate_embeddings(spark, medium_dir).collect()
    assert sorted(actual) == brute_force_dedup(
        np.array([row["embedding"] for row in rows])
    )
