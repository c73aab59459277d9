"""Helpers for running small corpora through the JVM training path used for large ones."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from quillvec.functions.batches import to_matrix
from quillvec.operators.lexicon import WordModel
from quillvec.session import create_local_df
from quillvec.settings import ModelSettings
from quillvec.training.frozen import TagBatch
from quillvec.training.shard import NegativeSamplingPass

N_WORDS, SIZE = 30, 21
# At this learning rate, update order barely matters but different random samples are still detectable. The tolerance
# allows for float32 rounding over hundreds of steps. Loss is measured between steps, so it is slightly more order-sensitive.
GENTLE_RATE = 2e-5
GENTLE_TOLERANCE = 3e-6
LOSS_TOLERANCE = 5e-5


@contextmanager
def in_jvm(configured) -> Iterator[None]:
    """Force every corpus onto the JVM training path, and fail if any training step runs in NumPy."""

    def fail_on_numpy_step(*_):
        raise AssertionError("A large corpus took its steps in NumPy.")

    with configured(
        {"spark.quillvec.jvmTokens": 0}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(TagBatch, "train", fail_on_numpy_step)
        patch.setattr(NegativeSamplingPass, "train", fail_on_numpy_step)
        yield


def make_small_model(
    spark: SparkSession, stddev: float = 0.2, n_noise: int = 8, output_scale: float = 1
) -> WordModel:
    vectors = (
        np.random.default_rng(0).normal(0, stddev, (N_WORDS, 2, SIZE))
        * [[1], [output_scale]]
    ).tolist()
    rows = [
        (rank, f"w{rank}", 5 + 40 // (rank + 1), *vectors[rank])
        for rank in range(N_WORDS)
    ]
    schema = "word_id bigint, word string, word_count bigint, word_vector array<float>, output_weights array<float>"
    return WordModel(create_local_df(spark, rows, schema), ModelSettings(SIZE, n_noise))


def make_small_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus with a shared tag, a duplicate row, null and unknown words, and empty, null and full-vocabulary documents."""
    rng = np.random.default_rng(1)
    texts = [
        [f"w{rank}" for rank in rng.integers(N_WORDS, size=size)]
        for size in rng.integers(1, 20, 24)
    ]
    texts += [
        [],
        None,
        ["unknown", None, "w3"],
        [f"w{rank}" for rank in range(N_WORDS)],
    ]
    rows = [
        (doc_id, "shared" if doc_id % 4 == 2 else str(doc_id), text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(
        spark, rows + rows[:1], "doc_id bigint, tag string, tokens array<string>"
    ).coalesce(2)


def assert_same_weights(
    actual: WordModel, expected: WordModel, tolerance: float
) -> None:
    tables = [model.words.toArrow().sort_by("word") for model in (actual, expected)]
    for name in "word_vector", "output_weights":
        np.testing.assert_allclose(
            *(to_matrix(table[name]) for table in tables),
            rtol=0,
            atol=tolerance,
            err_msg=name,
        )
