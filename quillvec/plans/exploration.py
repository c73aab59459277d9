"""Queries for exploring trained vectors through similarity search, clustering and projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillvec.operators import similarity
from quillvec.operators.clustering import cluster_unit_vectors
from quillvec.operators.neighbours import find_approximate_neighbours
from quillvec.operators.projection import compute_pca_projection
from quillvec.operators.vector_store import filter_nonzero_vectors
from quillvec.plans.inputs import (
    VALID_VECTORS,
    sql_dot,
    sql_is_valid_vector,
    load_saved_vectors,
)
from quillvec.sources.tables import read_table


def _sql_nonzero_vectors(table: str, key: str, vector: str = "vector") -> str:
    is_valid_nonzero = f"{sql_is_valid_vector(vector)} AND (list_max({vector}) > 0 OR list_min({vector}) < 0)"
    return f"MATERIALIZED (SELECT {key}, {vector}::DOUBLE[] AS vector FROM {table} WHERE {is_valid_nonzero})"


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 saved documents most similar to each probe vector using exact search."""
    vectors = filter_nonzero_vectors(read_table(spark, data_dir, "saved_vectors"))
    probes = filter_nonzero_vectors(read_table(spark, data_dir, "probe_vectors"))
    return similarity.find_nearest_to_probes(
        vectors.select("tag", "vector"), probes, k=10
    )


NEAREST_DOCUMENTS_SQL = f"""
WITH probes AS {_sql_nonzero_vectors("probe_vectors", "probe_id")}, docs AS {_sql_nonzero_vectors("saved_vectors", "tag")}
SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY round(similarity, 9) DESC, tag)::INT AS rank,
    tag, similarity
FROM probes, LATERAL (SELECT tag, list_cosine_similarity(probes.vector, docs.vector) AS similarity FROM docs)
QUALIFY rank <= 10"""


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's 10 nearest neighbours, for a quick manual check of a word model."""
    return similarity.find_nearest_words(
        read_table(spark, data_dir, "word_model"), k=10
    )


def predicted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 predicted words for each document vector, to help interpret it."""
    vectors = load_saved_vectors(spark, data_dir, spread=True)
    return similarity.predict_top_words(
        vectors, read_table(spark, data_dir, "word_model"), k=5
    )


PREDICTED_WORDS_SQL = f"""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY round(margin, 9) DESC, word)::INT AS rank,
    word, 1 / (1 + exp(-margin)) AS score
FROM {VALID_VECTORS}, LATERAL (SELECT word, {sql_dot("vector", "output_weights")} AS margin FROM word_model)
QUALIFY rank <= 5"""


def approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for each saved document, avoiding an all-pairs comparison."""
    return find_approximate_neighbours(
        filter_nonzero_vectors(read_table(spark, data_dir, "saved_vectors")), k=10
    )


def cluster_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the saved documents into 20 clusters without using labels."""
    return cluster_unit_vectors(
        filter_nonzero_vectors(read_table(spark, data_dir, "saved_vectors")), k=20
    )


def project_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the saved document vectors onto their first two principal components."""
    return compute_pca_projection(load_saved_vectors(spark, data_dir))
