import numpy as np
import pytest

from quillvec.operators.clustering import cluster_unit_vectors
from quillvec.operators.neighbours import find_approximate_neighbours
from quillvec.plans import exploration
from quillvec.session import create_local_df
from tests import brute_force, tables
from tests.comparison import assert_same_rows, assert_scalable_plan


def to_tagged_vectors(matrix):
    return {
        f"t{i}": vector for i, vector in enumerate(np.float32(matrix).astype(float))
    }


def make_vectors_df(spark, vectors):
    rows = [(tag, vector.tolist()) for tag, vector in vectors.items()]
    return create_local_df(spark, rows, "tag string, vector array<float>")


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_similar_words_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    model_rows = tables.read(data_dir, "word_model")
    unit_vectors = brute_force.unit_vectors(
        {row["word"]: np.array(row["word_vector"]) for row in model_rows}
    )
    words = list(unit_vectors)
    matrix = np.array(list(unit_vectors.values()))
    actual = {
        row[:2]: row[2:] for row in exploration.similar_words(spark, data_dir).collect()
    }
    assert len(actual) == 10 * len(words)
    for word in words[:100]:
        cosines = {
            other: cosine
            for other, cosine in zip(words, (matrix @ unit_vectors[word]).tolist())
            if other != word
        }
        nearest = sorted(cosines, key=lambda other: (-round(cosines[other], 9), other))[
            :10
        ]
        for rank, other in enumerate(nearest, start=1):
            assert actual[word, rank] == (other, pytest.approx(cosines[other]))


def test_similar_words_are_unchanged_above_size_limits(spark, awkward_dir, as_if_huge):
    expected = exploration.similar_words(spark, awkward_dir).toArrow()
    with as_if_huge(broadcast_bytes=3000):
        assert_same_rows(exploration.similar_words(spark, awkward_dir), expected)


def assert_valid_neighbours(result_df, vectors):
    unit_vectors = brute_force.unit_vectors(vectors)
    tag_to_index = {tag: index for index, tag in enumerate(unit_vectors)}
    matrix = np.array(list(unit_vectors.values()))
    k = min(10, len(unit_vectors) - 1)
    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == [
        (tag, rank) for tag in sorted(unit_vectors) for rank in range(1, k + 1)
    ]
    assert len({(row.tag, row.neighbour) for row in rows}) == len(rows)
    if rows:
        cosines = matrix @ matrix.T - 3 * np.eye(len(matrix))
        query_indices = [tag_to_index[row.tag] for row in rows]
        similarities = np.array([row.similarity for row in rows])
        np.testing.assert_allclose(
            similarities,
            cosines[query_indices, [tag_to_index[row.neighbour] for row in rows]],
            atol=1e-12,
        )
        assert (np.diff(similarities.reshape(-1, k)) <= 0).all()
        assert (
            similarities >= np.sort(cosines)[query_indices, -k] - 1e-6
        ).mean() >= 0.92
    assert_scalable_plan(result_df)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approximate_neighbours(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_valid_neighbours(
        exploration.approx_neighbours(spark, data_dir),
        brute_force.read_valid_vectors(data_dir),
    )


@pytest.mark.parametrize(("n_random", "n_copies"), [(1, 0), (4, 0), (1200, 600)])
def test_approximate_neighbours_with_random_and_duplicate_vectors(
    spark, n_random, n_copies
):
    vectors = to_tagged_vectors(
        np.vstack(
            [
                np.random.default_rng(5).normal(size=(n_random, 30)),
                np.ones((n_copies, 30)),
            ]
        )
    )
    assert_valid_neighbours(
        find_approximate_neighbours(
            make_vectors_df(spark, vectors), k=10, tile_rows=50
        ),
        vectors,
    )


def assert_clusters_converged(result_df, vectors, n_clusters):
    unit_vectors = brute_force.unit_vectors(vectors)
    rows = result_df.collect()
    assert sorted(row.tag for row in rows) == sorted(unit_vectors)
    assert {row.cluster_id for row in rows} == set(range(n_clusters))
    if rows:
        points = np.array([unit_vectors[row.tag] for row in rows])
        cluster_ids = np.array([row.cluster_id for row in rows])
        centroids = np.array(
            [
                points[cluster_ids == cluster_id].mean(axis=0)
                for cluster_id in range(n_clusters)
            ]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), cluster_ids]
        np.testing.assert_allclose(
            [row.distance for row in rows], assigned_distances, atol=1e-9
        )
        assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
        assert len(np.unique(np.column_stack([points, cluster_ids]), axis=0)) == len(
            np.unique(points, axis=0)
        )


@pytest.mark.parametrize(
    ("folder", "n_clusters"),
    [("medium_dir", 20), ("awkward_dir", 20), ("empty_dir", 0)],
)
def test_clustering_converges(spark, request, folder, n_clusters):
    data_dir = request.getfixturevalue(folder)
    result_df = exploration.cluster_doc_vectors(spark, data_dir)
    assert_clusters_converged(
        result_df, brute_force.read_valid_vectors(data_dir), n_clusters
    )


@pytest.mark.parametrize(
    ("n_random", "n_copies", "n_clusters"), [(4000, 0, 4), (3, 9000, 4), (1, 50, 2)]
)
def test_clustering_converges_with_unrepresentative_sample(
    spark, n_random, n_copies, n_clusters
):
    vectors = to_tagged_vectors(
        np.vstack(
            [
                np.random.default_rng(5).normal(size=(n_random, 6)),
                np.ones((n_copies, 6)),
            ]
        )
    )
    assert_clusters_converged(
        cluster_unit_vectors(make_vectors_df(spark, vectors), k=4), vectors, n_clusters
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_projection_matches_svd(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = brute_force.read_valid_vectors(data_dir)
    rows = exploration.project_doc_vectors(spark, data_dir).collect()
    assert sorted(row.tag for row in rows) == sorted(vectors)
    centred = np.array([vectors[row.tag] for row in rows]) - np.mean(
        list(vectors.values()), axis=0
    )
    principal_axes = [
        axis * np.sign(max(axis, key=abs))
        for axis in np.linalg.svd(centred, full_matrices=False)[2][:2]
    ]
    np.testing.assert_allclose(
        [(row.x, row.y) for row in rows],
        centred @ np.transpose(principal_axes),
        atol=1e-9,
    )


def test_projection_handles_empty_input(spark, empty_dir):
    result_df = exploration.project_doc_vectors(spark, empty_dir)
    assert result_df.isEmpty() and result_df.dtypes == [
        ("tag", "string"),
        ("x", "double"),
        ("y", "double"),
    ]
