"""Vector compression by product quantization (Jégou et al., 2011), using one byte per subvector.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
subspace's codebook. The codebooks are trained on all vectors with Lloyd's algorithm (k-means). All arithmetic uses
exact integers, so the codes are deterministic across machines and partitionings.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillvec.functions.batches import ArrowColumn, from_matrix, to_numpy, to_ragged
from quillvec.functions.matrices import row_ranges
from quillvec.llm.arrays import from_flat, to_flat
from quillvec.llm.limbs import exact_matmul, integer_type, max_abs
from quillvec.llm.search import is_finite
from quillvec.llm.texts import with_computed_columns
from quillvec.session import checkpoint
from quillvec.sources import files

_MAX_VALUE = 2.0**62
# Written after the codes, so this file also serves as the success marker.
_CODEBOOKS_FILE = "codebooks.json"


@dataclass(frozen=True)
class QuantizerSettings:
    """Code size and codebook training settings.

    :param n_parts: number of subvectors per vector, which is also the code size in bytes.
    :param n_entries: number of centroids per codebook, at most 256.
    :param n_passes: maximum number of k-means iterations over all vectors.
    :param scale: fixed-point scale. A value x is converted to ``floor(scale * x)``, clipped to [-2^62, 2^62].
    """

    n_parts: int = 8
    n_entries: int = 16
    n_passes: int = 6
    scale: float = 4096

    def __post_init__(self) -> None:
        if (
            self.n_parts < 1
            or not 1 <= self.n_entries <= 256
            or self.n_passes < 0
            or not self.scale > 0
        ):
            raise ValueError(
                "n_parts and scale must be positive, n_entries from 1 to 256, and n_passes not negative."
            )


def _to_integer_subvectors(
    vectors: ArrowColumn, n_parts: int, sub_dim: int, scale: float
) -> np.ndarray:
    """Convert finite vectors to integers of shape ``(n_parts, n_vectors, sub_dim)``, zero-padding short vectors."""
    values, offsets = to_ragged(vectors)
    matrix = np.zeros((len(vectors), n_parts * sub_dim), np.int64)
    clipped = (
        to_numpy(values)
        .astype(np.float64)
        .clip(-_MAX_VALUE / scale, _MAX_VALUE / scale)
    )
    matrix[np.arange(n_parts * sub_dim) < np.diff(offsets)[:, None]] = np.floor(
        scale * clipped
    )
    return np.ascontiguousarray(matrix.reshape(-1, n_parts, sub_dim).swapaxes(0, 1))


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) of shape ``(n_parts, n_entries, sub_dim)`` and their fixed-point ``scale``."""

    entries: np.ndarray
    scale: float

    @property
    def vector_size(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def can_encode(self, column: str) -> Column:
        """Check that a vector is finite and no longer than ``vector_size``, and that the codebooks are not empty."""
        return (
            is_finite(column)
            & (F.size(column) <= self.vector_size)
            & F.lit(self.entries.size > 0)
        )

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of subvectors, nearest centroid indices and squared distances, indexed by subspace and row."""
        n_parts, n_entries, sub_dim = self.entries.shape
        for rows in row_ranges(len(vectors), n_parts * max(n_entries, sub_dim)):
            subvectors = _to_integer_subvectors(
                vectors[rows], n_parts, sub_dim, self.scale
            )
            dtype = integer_type(
                self.vector_size * (max_abs(subvectors) + max_abs(self.entries)) ** 2
            )
            sq_norms, centroid_sq_norms = (
                np.square(values.astype(dtype, copy=False)).sum(axis=2)
                for values in (subvectors, self.entries)
            )
            # A subvector's squared norm is constant across centroids, so it does not affect the argmin.
            distances = centroid_sq_norms[:, None] - 2 * exact_matmul(
                subvectors, self.entries.mT
            ).astype(dtype, copy=False)
            nearest = distances.argmin(axis=2)
            yield subvectors, nearest, sq_norms + np.take_along_axis(
                distances, nearest[..., None], axis=2
            )[..., 0]


def _update_codebooks(codebooks: Codebooks, vectors_df: DataFrame) -> Codebooks:
    """Run one k-means iteration. Each task emits only per-centroid sums and counts, regardless of its input size."""
    n_parts, n_entries, sub_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, sub_dim + 1), object)
        for batch in batches:
            for subvectors, nearest, _ in codebooks.assign(batch["embedding"]):
                one_hot = (nearest[:, None] == np.arange(n_entries)[:, None]).astype(
                    np.int64
                )
                sums += np.dstack(
                    [exact_matmul(one_hot, subvectors), one_hot.sum(axis=2)]
                ).astype(object)
        yield pa.record_batch(
            {
                "cell": np.arange(sums.size),
                "sum": pa.array(sums.ravel(), pa.decimal128(38)),
            }
        )

    cell_sums = (
        vectors_df.mapInArrow(compute_partial_sums, "cell bigint, sum decimal(38, 0)")
        .groupBy("cell")
        .sum("sum")
        .collect()
    )
    totals = np.array([int(value) for _, value in sorted(cell_sums)], object).reshape(
        n_parts, n_entries, -1
    )
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = (sums // np.maximum(counts, 1)).astype(np.int64)
    return replace(codebooks, entries=np.where(counts > 0, means, codebooks.entries))


def _iterate_until_converged(
    codebooks: Codebooks, vectors_df: DataFrame, n_passes: int
) -> Codebooks:
    """Run up to ``n_passes`` k-means iterations, stopping early on convergence to avoid redundant scans."""
    for _ in range(n_passes):
        previous = codebooks
        codebooks = _update_codebooks(codebooks, vectors_df.select("embedding"))
        if np.array_equal(previous.entries, codebooks.entries):
            break
    return codebooks


def fit_codebooks(
    embeddings: DataFrame, settings: QuantizerSettings = QuantizerSettings()
) -> Codebooks:
    """Train one codebook per subspace on every non-null ``embedding`` that contains only finite values.

    Centroids are initialized from the vectors with the smallest ``vec_id``, with null ids last and ties broken by
    vector. There are never more centroids than vectors, so empty input gives empty codebooks. Each iteration moves a
    centroid to the mean of its assigned subvectors, rounded down. Centroids of empty clusters are left unchanged.

    Duplicate rows are each counted. Vectors are zero-padded to the smallest multiple of ``n_parts`` that fits the
    longest vector. Other columns are ignored.
    """
    vectors_df = checkpoint(
        embeddings.select("vec_id", "embedding").filter(is_finite("embedding"))
    )
    sub_dim = math.ceil(
        (vectors_df.agg(F.max(F.size("embedding"))).first()[0] or 1) / settings.n_parts
    )
    seeds = (
        vectors_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(settings.n_entries)
        .toArrow()
    )
    codebooks = Codebooks(
        _to_integer_subvectors(
            seeds["embedding"], settings.n_parts, sub_dim, settings.scale
        ),
        settings.scale,
    )
    return (
        _iterate_until_converged(codebooks, vectors_df, settings.n_passes)
        if len(seeds)
        else codebooks
    )


def refine_codebooks(
    embeddings: DataFrame, codebooks: Codebooks, n_passes: int
) -> Codebooks:
    """Warm-start :func:`fit_codebooks` from existing ``codebooks``, on the same vectors or on new ones.

    Centroids keep their indices, and those of empty clusters are left unchanged. Only rows that :func:`encode_vectors`
    would keep are used, including duplicates. If there are no such rows, the codebooks are returned unchanged.
    """
    vectors_df = checkpoint(
        embeddings.select("embedding").filter(codebooks.can_encode("embedding"))
    )
    return (
        codebooks
        if vectors_df.isEmpty()
        else _iterate_until_converged(codebooks, vectors_df, n_passes)
    )


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace each ``embedding`` with its ``code`` (one byte per subvector) and squared quantization ``error``.

    Ties go to the lowest centroid index. The error is null if it overflows a long. A row is dropped if its vector is
    null, contains a null or non-finite value, or is longer than ``vector_size``. Empty codebooks drop all rows.
    Duplicate rows and other columns are preserved, but existing ``code`` and ``error`` columns are overwritten.
    """
    n_parts = len(codebooks.entries)

    def encode(vectors: pa.Array) -> list[pa.Array]:
        nearest, distances = (
            np.hstack(arrays)
            for arrays in zip(
                *(assignment[1:] for assignment in codebooks.assign(vectors))
            )
        )
        codes = nearest.T.astype(np.uint8).ravel()
        errors = distances.sum(axis=0)
        is_overflow = errors > np.iinfo(np.int64).max
        errors = pa.array(
            np.where(is_overflow, 0, errors).astype(np.int64), mask=is_overflow
        )
        return [from_flat(codes, np.arange(len(vectors) + 1) * n_parts), errors]

    encodable_df = embeddings.filter(codebooks.can_encode("embedding"))
    return with_computed_columns(
        encodable_df, "embedding", encode, "code binary, error bigint", consume=True
    )


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct each row's ``embedding`` from its ``code``, overwriting any existing ``embedding`` column.

    All rows and other columns are preserved. The vector is null if the code is null, has the wrong length, or
    contains an out-of-range centroid index. Empty input gives empty output.
    """
    centroids, (n_parts, n_entries, _) = (
        codebooks.entries / codebooks.scale,
        codebooks.entries.shape,
    )

    def decode(codes: pa.Array) -> list[pa.Array]:
        (data, offsets), subspace_ids = to_flat(codes), np.arange(n_parts)
        is_valid = np.diff(offsets) == n_parts
        centroid_ids = data[offsets[:-1][is_valid, None] + subspace_ids]
        in_range = centroid_ids.max(axis=1) < n_entries
        is_valid[np.flatnonzero(is_valid)] = in_range
        vectors = from_matrix(
            centroids[subspace_ids, centroid_ids[in_range]].reshape(
                -1, codebooks.vector_size
            )
        )
        return [vectors.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))]

    return with_computed_columns(encoded_df, "code", decode, "embedding array<double>")


def write_compressed(embeddings: DataFrame, path: str, codebooks: Codebooks) -> None:
    """Write the output of :func:`encode_vectors` to a new directory, along with the codebooks needed to decode it."""
    spark = embeddings.sparkSession
    encoded_df = encode_vectors(embeddings, codebooks)
    files.require_path_absent(spark, path)
    encoded_df.write.parquet(f"{path}/codes")
    entries = {
        "shape": codebooks.entries.shape,
        "entries": codebooks.entries.ravel().tolist(),
    }
    metadata = {
        **entries,
        "scale": codebooks.scale,
        "schema": encoded_df.schema.jsonValue(),
    }
    files.write_json(spark, f"{path}/{_CODEBOOKS_FILE}", metadata)


def read_compressed(spark: SparkSession, path: str) -> tuple[DataFrame, Codebooks]:
    """Read the rows and codebooks written by :func:`write_compressed`, raising an error if the write is incomplete."""
    if not files.exists(spark, f"{path}/{_CODEBOOKS_FILE}"):
        raise FileNotFoundError(f"{path} holds no complete set of compressed vectors")
    metadata = files.read_json(spark, f"{path}/{_CODEBOOKS_FILE}")
    codebooks = Codebooks(
        np.array(metadata["entries"], np.int64).reshape(metadata["shape"]),
        metadata["scale"],
    )
    return (
        spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{path}/codes"
        ),
        codebooks,
    )
