"""Jobs that validate and update the document vector store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillvec.operators.corpus import build_tagged_corpus
from quillvec.operators.skew import join_aggregates
from quillvec.operators.vector_store import (
    build_refresh_plan,
    upsert_blocks,
    validate_vectors,
    with_vector_status,
)
from quillvec.session import checkpoint
from quillvec.settings import FROZEN, VECTOR_SIZE, TrainingSettings
from quillvec.sources.model_store import load_word_model
from quillvec.sources.stored_vectors import open_store, read_vectors
from quillvec.sources.tables import read_with_schema
from quillvec.training.frozen import embed_tags


def check_vectors(
    spark: SparkSession,
    vectors_path: str,
    quarantine_path: str,
    vector_size: int = VECTOR_SIZE,
) -> DataFrame:
    """Report the validation status of each saved vector, and write invalid ones unmodified to a quarantine table."""
    vectors = read_vectors(spark, vectors_path)
    with_vector_status(vectors, vector_size).filter(
        F.col("status") != "ok"
    ).write.parquet(quarantine_path)
    return validate_vectors(vectors, vector_size)


def merge_blocks(
    spark: SparkSession,
    blocks_path: str,
    store_path: str,
    initial_path: str | None = None,
    vector_size: int = VECTOR_SIZE,
) -> DataFrame:
    """Upsert exported blocks into the store as a new version, and return it with the action taken for each tag.

    :param initial_path: saved vectors used to bootstrap the store if it has no versions yet.
    """
    store = open_store(spark, store_path)
    needs_bootstrap = initial_path is not None and store.next_number() == 0
    existing_vectors = (
        read_vectors(spark, initial_path) if needs_bootstrap else store.read()
    )
    return store.replace(
        upsert_blocks(
            existing_vectors,
            read_with_schema(spark, blocks_path, "vector_blocks"),
            vector_size,
        )
    )


def refresh(
    spark: SparkSession,
    model_path: str,
    corpus_path: str,
    store_path: str,
    initial_path: str | None = None,
    settings: TrainingSettings = FROZEN,
) -> DataFrame:
    """Embed tags that are new, changed or have invalid vectors, and upsert only those into the store.

    Returns the status, document count and vector of every tag.

    :param initial_path: saved vectors copied into the store if it has no versions yet.
    """
    model = load_word_model(spark, model_path)
    store = open_store(spark, store_path)
    if initial_path is not None and store.next_number() == 0:
        store.replace(read_vectors(spark, initial_path))

    corpus = build_tagged_corpus(
        read_with_schema(spark, corpus_path, "tagged_docs"), "created_at"
    )
    plan = checkpoint(
        build_refresh_plan(store.read(), corpus, model.settings.vector_size)
    )
    tags_to_refresh = plan.filter(F.col("status") != "kept")
    docs_to_embed = checkpoint(
        join_aggregates(
            corpus.drop("created_at"),
            tags_to_refresh.select("tag"),
            "tag",
            ["doc_id"],
            "inner",
        )
    )

    # Even with clock skew, a new vector must be at least as recent as its documents and newer than the one it replaces.
    min_saved_at = F.col("saved_at") + F.expr("INTERVAL 1 MICROSECOND")
    saved_at = F.greatest(F.current_timestamp(), "newest_doc", min_saved_at).alias(
        "saved_at"
    )
    new_vectors = embed_tags(docs_to_embed, model, settings).vectors.select(
        "tag", "vector"
    )
    store.add(
        new_vectors.join(tags_to_refresh.select("tag", saved_at), "tag"),
        store.next_number(),
    )
    return plan.select("tag", "status", "n_docs").join(
        store.read().select("tag", "vector"), "tag"
    )
