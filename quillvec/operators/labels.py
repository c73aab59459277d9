"""Labels and random splits of labelled examples. Labels are joined by key, never by row position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.functions.draws import random_bits, random_fraction
from quillvec.operators.ordering import with_row_index
from quillvec.settings import SEED

TRAIN_FRACTION = 0.7


def get_latest_labels(judgements: DataFrame) -> DataFrame:
    """Return each tag's latest valid ``label`` (exactly 0 or 1) and its ``labelled_at``. Ties resolve to 1."""
    valid = judgements.filter(F.col("label").isin(0.0, 1.0))
    latest = valid.groupBy("tag").agg(
        F.max("labelled_at").alias("labelled_at"),
        F.max(F.when(F.col("label") == 1, F.col("labelled_at"))).alias("positive_at"),
    )
    label = F.col("positive_at").eqNullSafe(F.col("labelled_at")).cast("double")
    return latest.select("tag", label.alias("label"), "labelled_at")


def join_vectors_with_labels(vectors: DataFrame, judgements: DataFrame) -> DataFrame:
    """Inner-join vectors with their latest labels to build classifier examples: ``tag``, ``label`` and ``vector``."""
    return vectors.join(get_latest_labels(judgements), "tag").select(
        "tag", "label", "vector"
    )


def is_training_row(
    key: str, seed: int = SEED, train_fraction: float = TRAIN_FRACTION
) -> Column:
    """Return whether a row is in the training set of a seeded random split that depends only on its ``key``."""
    return random_fraction(seed, "split", key) < train_fraction


def with_shuffled_label(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``shuffled_label``: a random permutation of the labels across the examples."""
    shuffled = with_row_index(
        examples, [random_bits(seed, "shuffle", "tag"), "tag"], "_place"
    )
    n_positive = shuffled.filter(F.col("label") == 1).count()
    return shuffled.withColumn(
        "shuffled_label", (F.col("_place") < n_positive).cast("double")
    ).drop("_place")
