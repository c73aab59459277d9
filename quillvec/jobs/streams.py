"""Structured Streaming jobs that read Parquet files from an input directory.

Each job processes the available files and exits, or keeps running if a trigger ``interval`` is set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quillvec.operators.vector_store import filter_valid_vectors
from quillvec.settings import FROZEN, VECTOR_SIZE, TrainingSettings
from quillvec.sources.model_store import load_word_model
from quillvec.sources.stored_vectors import read_vectors
from quillvec.sources.tables import read_with_schema, read_stream
from quillvec.streaming import corpus, error_rates, training, vectors


@dataclass(frozen=True)
class StreamSourceSettings:
    """File source, checkpoint and trigger settings for a streaming job.

    :param checkpoint_path: checkpoint location; reuse it to resume the job after a restart.
    :param files_per_batch: maximum number of files per micro-batch; defaults to all available files.
    :param interval: trigger interval, such as ``"1 minute"``.
    """

    input_folder: str
    checkpoint_path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the input directory as a stream, using the schema of the standard ``table``."""
        return read_stream(spark, self.input_folder, table, self.files_per_batch)


def ingest_reviews(
    spark: SparkSession,
    arrivals: StreamSourceSettings,
    corpus_path: str,
    unlabelled_path: str,
) -> None:
    """Deduplicate and tokenise incoming review lines, and append them to the corpus table or the unlabelled table."""
    lines = arrivals.read(spark, "review_lines")
    queries = corpus.ingest_reviews(
        lines, corpus_path, unlabelled_path, arrivals.checkpoint_path, arrivals.interval
    )
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def count_vocabulary(
    spark: SparkSession,
    arrivals: StreamSourceSettings,
    model_path: str,
    output_path: str,
) -> None:
    """Maintain running word counts over incoming token lists, and flag words missing from the model's vocabulary."""
    docs = arrivals.read(spark, "tagged_docs")
    model = load_word_model(spark, model_path)
    corpus.count_vocabulary(
        docs, model, output_path, arrivals.checkpoint_path, arrivals.interval
    ).awaitTermination()


def watch_unknown_words(
    spark: SparkSession,
    arrivals: StreamSourceSettings,
    model_path: str,
    output_path: str,
) -> None:
    """Track a model's daily out-of-vocabulary rate on incoming review text."""
    lines = arrivals.read(spark, "review_lines")
    model = load_word_model(spark, model_path)
    query = corpus.track_unknown_word_rate(
        lines, model, output_path, arrivals.checkpoint_path, arrivals.interval
    )
    query.awaitTermination()


def embed_arrivals(
    spark: SparkSession,
    arrivals: StreamSourceSettings,
    model_path: str,
    output_path: str,
    settings: TrainingSettings = FROZEN,
) -> None:
    """Embed incoming token lists with a frozen model and append their vectors to a table."""
    docs = arrivals.read(spark, "tagged_docs")
    model = load_word_model(spark, model_path)
    query = vectors.embed_document_stream(
        docs, model, output_path, arrivals.checkpoint_path, settings, arrivals.interval
    )
    query.awaitTermination()


def upsert_arrivals(
    spark: SparkSession,
    arrivals: StreamSourceSettings,
    store_path: str,
    vector_size: int = VECTOR_SIZE,
) -> None:
    """Upsert incoming vector blocks into a vector store."""
    blocks = arrivals.read(spark, "vector_blocks")
    query = vectors.upsert_block_stream(
        blocks, store_path, arrivals.checkpoint_path, vector_size, arrivals.interval
    )
    query.awaitTermination()


def track_error_rates(
    spark: SparkSession,
    arrivals: StreamSourceSettings,
    vectors_path: str,
    classifiers_path: str,
    output_path: str,
    vector_size: int = VECTOR_SIZE,
) -> None:
    """Track the daily error rates of saved classifiers against incoming labels."""
    labels = arrivals.read(spark, "tag_labels")
    classifiers = read_with_schema(spark, classifiers_path, "linear_models")
    valid_vectors = filter_valid_vectors(read_vectors(spark, vectors_path), vector_size)
    paths = output_path, arrivals.checkpoint_path
    error_rates.track_error_rates(
        labels, valid_vectors, classifiers, *paths, arrivals.interval
    ).awaitTermination()


def train_on_arrivals(
    spark: SparkSession,
    arrivals: StreamSourceSettings,
    model_path: str,
    output_path: str,
    settings: TrainingSettings = training.PER_BATCH,
) -> None:
    """Incrementally train a model and document vectors on incoming token lists, publishing a model per micro-batch."""
    docs = arrivals.read(spark, "tagged_docs")
    model = load_word_model(spark, model_path)
    query = training.train_on_arrivals(
        docs, model, output_path, arrivals.checkpoint_path, settings, arrivals.interval
    )
    query.awaitTermination()
