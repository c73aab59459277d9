"""Principal component analysis (PCA) of document vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import to_matrix, with_columns
from quillvec.operators.arrow_stages import extended_schema
from quillvec.operators.vector_sums import sum_matrices


def compute_pca_projection(
    vectors_df: DataFrame, output_cols: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Project each tag's mean-centred vector onto the top principal components, one per output column.

    Expects valid vectors. Each component's sign is chosen so that its largest-magnitude element is positive.
    Moments are summed in one pass, and the eigendecomposition scales with the vector dimension, not the row count.
    """
    vectors_df = vectors_df.select("tag", "vector")
    first_row = vectors_df.first()
    if first_row is None:
        return vectors_df.select(
            "tag", *(F.lit(0.0).alias(name) for name in output_cols)
        )
    # Compute moments relative to one of the vectors for numerical stability when the mean is much larger than the variance.
    origin = np.array(first_row.vector)

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(batch)), to_matrix(batch["vector"]) - origin]
        )
        return augmented.T @ augmented

    moments = sum_matrices(vectors_df.select("vector"), compute_moments)
    mean_offset = moments[0, 1:] / moments[0, 0]
    components = np.linalg.eigh(
        moments[1:, 1:] / moments[0, 0] - np.outer(mean_offset, mean_offset)
    )[1][:, ::-1][:, : len(output_cols)]
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(output_cols))]
    )

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = (
                to_matrix(batch["vector"]) - origin - mean_offset
            ) @ components
            yield with_columns(batch, ["tag"], **dict(zip(output_cols, coordinates.T)))

    return vectors_df.mapInArrow(
        project,
        extended_schema(
            vectors_df, ["tag"], ", ".join(f"{name} double" for name in output_cols)
        ),
    )
