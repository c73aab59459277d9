"""K-means clustering of L2-normalised document vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import unit_rows, with_columns
from quillvec.functions.draws import random_fraction
from quillvec.functions.matrices import grouped_sums, row_ranges
from quillvec.operators.arrow_stages import extended_schema
from quillvec.operators.vector_sums import sum_matrices
from quillvec.session import checkpoint
from quillvec.settings import SEED

# Sample size per cluster and number of refinement passes used to initialise the centres.
_SAMPLE_PER_CLUSTER = 200
_SAMPLE_PASSES = 30
# K-means converges once at most this fraction of vectors would be reassigned, and fails after _MAX_PASSES.
_CONVERGENCE_THRESHOLD = 0.01
_MAX_PASSES = 200
# Unit vectors closer than this are treated as equal up to floating-point error.
_DIRECTION_TOLERANCE = 1e-6


def sample_vectors(vectors: DataFrame, n_rows: int, size: int, seed: int) -> pa.Table:
    """Collect a deterministic random sample of at most ``size`` of the ``n_rows`` rows in ``vectors``."""
    sample_key = random_fraction(seed, "sample", "tag")
    # Filter first so that each task does not send its own ``size`` rows to the final sort.
    return (
        vectors.filter(sample_key < 2 * size / max(n_rows, 1))
        .orderBy(sample_key, "tag")
        .limit(size)
        .toArrow()
    )


def centre_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each unit vector to each centre."""
    return (1 + np.einsum("cd,cd->c", centres, centres)) - 2 * (points @ centres.T)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each unit vector's nearest centre. Rounding makes equal points break ties the same way."""
    nearest = np.zeros(len(points), np.int32)
    for row_slice in row_ranges(len(points), len(centres)):
        nearest[row_slice] = (
            centre_distances(points[row_slice], centres).round(13).argmin(axis=1)
        )
    return nearest


def _kmeans_plus_plus(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Choose up to ``k`` initial centres from sampled unit vectors with k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(seed)
    centre_indices = []
    min_sq_dists = np.full(len(points), 4.0)
    while len(centre_indices) < k and min_sq_dists.sum() > 0:
        centre_indices.append(
            rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
        )
        new_sq_dists = 2 - 2 * (points @ points[centre_indices[-1]])
        min_sq_dists = np.minimum(
            min_sq_dists,
            np.where(new_sq_dists > _DIRECTION_TOLERANCE**2, new_sq_dists, 0),
        )
    return points[centre_indices]


def _refine_on_sample(
    points: np.ndarray, centres: np.ndarray, passes: int
) -> np.ndarray:
    """Refine the centres with local Lloyd iterations on sampled unit vectors, dropping empty clusters."""
    for _ in range(passes):
        clusters = nearest_centre(points, centres)
        sizes = np.bincount(clusters, minlength=len(centres))
        centres = (
            grouped_sums(clusters, len(centres), points)[sizes > 0]
            / sizes[sizes > 0, None]
        )
    return centres


def _assign_clusters(
    vectors: DataFrame, centres: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Return each tag's nearest centre as ``cluster_id``, and its ``distance`` from that cluster's mean."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unit_rows(batch["vector"])
            clusters = nearest_centre(points, centres)
            distances = np.linalg.norm(points - means[clusters], axis=1)
            yield with_columns(batch, ["tag"], cluster_id=clusters, distance=distances)

    return vectors.mapInArrow(
        assign, extended_schema(vectors, ["tag"], "cluster_id int, distance double")
    )


def _means_and_reassignment_rate(
    vectors: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the means of the non-empty clusters and the fraction of rows reassigned since ``prev_centres``."""

    def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
        points = unit_rows(batch["vector"])
        clusters = nearest_centre(points, centres)
        is_reassigned = clusters != nearest_centre(points, prev_centres)
        return grouped_sums(
            clusters,
            len(centres),
            np.column_stack([np.ones(len(points)), is_reassigned, points]),
        )

    sums = sum_matrices(vectors.select("vector"), sum_by_cluster)
    sums = sums[sums[:, 0] > 0]
    return sums[:, 2:] / sums[:, :1], sums[:, 1].sum() / sums[:, 0].sum()


def refine_centres(vectors: DataFrame, centres: np.ndarray, passes: int) -> np.ndarray:
    """Refine the centres with distributed Lloyd iterations, dropping empty clusters."""

    def sum_by_cluster(batch: pa.RecordBatch, current: np.ndarray) -> np.ndarray:
        points = unit_rows(batch["vector"])
        counts_and_points = np.column_stack([np.ones(len(points)), points])
        return grouped_sums(
            nearest_centre(points, current), len(current), counts_and_points
        )

    for _ in range(passes):
        sums = sum_matrices(
            vectors.select("vector"), partial(sum_by_cluster, current=centres)
        )
        centres = sums[sums[:, 0] > 0, 1:] / sums[sums[:, 0] > 0, :1]
    return centres


def _add_farthest_centres(
    vectors: DataFrame, centres: np.ndarray, k: int
) -> np.ndarray:
    """Add the unit vector farthest from all centres as a new centre, until there are ``k`` or no distinct one remains."""
    while len(centres) < k:
        farthest = (
            _assign_clusters(vectors, centres, centres)
            .orderBy(F.desc("distance"), "tag")
            .first()
        )
        if farthest.distance < _DIRECTION_TOLERANCE:
            break
        vector = vectors.filter(F.col("tag") == farthest.tag).toArrow()["vector"]
        centres = np.vstack([centres, unit_rows(vector)])
    return centres


def cluster_unit_vectors(vectors: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Assign each tag a ``cluster_id`` below ``k``, with the ``distance`` of its unit vector from the cluster mean.

    Centres are initialised on a small sample, so few full passes are needed. Each pass shuffles one
    row per cluster and task. No cluster is empty as long as there are ``k`` distinct unit vectors.
    """
    vectors = checkpoint(vectors.select("tag", "vector"))
    sample = unit_rows(
        sample_vectors(vectors, vectors.count(), k * _SAMPLE_PER_CLUSTER, seed)[
            "vector"
        ]
    )
    if not len(sample):
        return _assign_clusters(vectors, sample, sample)

    centres = _add_farthest_centres(
        vectors,
        _refine_on_sample(sample, _kmeans_plus_plus(sample, k, seed), _SAMPLE_PASSES),
        k,
    )
    means, _ = _means_and_reassignment_rate(vectors, centres, centres)
    for _ in range(_MAX_PASSES):
        next_centres = _add_farthest_centres(vectors, means, len(centres))
        next_means, reassignment_rate = _means_and_reassignment_rate(
            vectors, next_centres, centres
        )
        if len(means) == len(centres) and reassignment_rate <= _CONVERGENCE_THRESHOLD:
            return _assign_clusters(vectors, centres, means)
        centres, means = next_centres, next_means
    raise RuntimeError(f"The clusters did not settle in {_MAX_PASSES} passes")
