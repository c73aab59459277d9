"""Queries that save, load, validate and merge models and vectors. Output is written to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillvec.jobs import embedding, store
from quillvec.operators.vector_store import (
    get_distinct_entries,
    merge_latest_duplicates,
)
from quillvec.plans.inputs import (
    VALID_VECTORS,
    sql_is_valid_vector,
    load_pretrained_model,
)
from quillvec.session import new_shared_path
from quillvec.sources.model_store import load_word_model, save_word_model
from quillvec.sources.tables import read_table, table_path

BLOCK_ENTRIES = f"""(
    SELECT DISTINCT block_id, entry.tag AS tag, entry.slot AS slot, vectors[entry.slot::BIGINT + 1] AS vector, saved_at
    FROM (SELECT *, unnest(lookup) AS entry FROM vector_blocks)
    WHERE entry.tag IS NOT NULL AND entry.slot >= 0 AND {sql_is_valid_vector("vectors[entry.slot::BIGINT + 1]")})"""


def save_load_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the pretrained model and its settings, then reload and validate them from the saved files."""
    path = new_shared_path(spark, "model")
    save_word_model(load_pretrained_model(spark, data_dir), path)
    model = load_word_model(spark, path)
    setting_names = ["vector_size", "n_noise", "window_size", "min_count"]
    return model.words.withColumns(
        {name: F.lit(getattr(model.settings, name)) for name in setting_names}
    )


RELOADED_MODEL_SQL = """
SELECT word, word_id, word_count, word_vector, output_weights,
    100 AS vector_size, 8 AS n_noise, 5 AS window_size, 5 AS min_count
FROM word_model"""


def export_model_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export document vectors, word vectors and output weights as three keyed tables and read them back."""
    input_paths = table_path(data_dir, "word_model"), table_path(
        data_dir, "saved_vectors"
    )
    return embedding.export_state(
        spark, *input_paths, new_shared_path(spark, "model")
    ).drop("n_tokens")


MODEL_STATE_SQL = f"""
SELECT 'doc' AS matrix, tag AS name, NULL::BIGINT AS word_id, vector FROM {VALID_VECTORS}
UNION ALL SELECT 'word', word, word_id, word_vector FROM word_model
UNION ALL SELECT 'output', word, word_id, output_weights FROM word_model"""


def extend_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the pretrained model with the corpus vocabulary, preserving existing word IDs and weights."""
    input_paths = table_path(data_dir, "word_model"), table_path(
        data_dir, "tagged_docs"
    )
    return embedding.extend_model(spark, *input_paths, new_shared_path(spark, "model"))


def load_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved vector with its validation status, writing invalid vectors to a quarantine table."""
    return store.check_vectors(
        spark,
        table_path(data_dir, "saved_vectors"),
        new_shared_path(spark, "quarantine"),
    )


VECTOR_STATUS_SQL = f"""
SELECT *, sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x))) AS norm FROM (
    SELECT tag,
        CASE WHEN vector IS NULL THEN 'missing' WHEN len(vector) <> 100 THEN 'wrong_size'
             WHEN {sql_is_valid_vector("vector")} THEN 'ok' ELSE 'not_finite' END AS status,
        len(vector)::INT AS n_values, CASE WHEN {sql_is_valid_vector("vector")} THEN vector END AS vector
    FROM saved_vectors)"""


def doc_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the workers' exported blocks into one row per distinct entry with a tag and a valid vector."""
    return get_distinct_entries(read_table(spark, data_dir, "vector_blocks")).drop(
        "saved_at"
    )


UNPACKED_BLOCKS_SQL = f"SELECT block_id, tag, slot, vector FROM {BLOCK_ENTRIES}"


def merge_shared_tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each tag's latest vectors across workers and report their RMS distance from the mean."""
    return merge_latest_duplicates(read_table(spark, data_dir, "vector_blocks"))


MERGED_COPIES_SQL = f"""
WITH copies AS (SELECT * FROM {BLOCK_ENTRIES} QUALIFY saved_at = max(saved_at) OVER (PARTITION BY tag))
SELECT tag, n_copies, list(mean ORDER BY place) AS vector, sqrt(sum(variance)) AS spread FROM (
    SELECT tag, place, count(*) AS n_copies, avg(value) AS mean, var_pop(value) AS variance
    FROM (SELECT tag, unnest(vector)::DOUBLE AS value, generate_subscripts(vector, 1) AS place FROM copies)
    GROUP BY ALL)
GROUP BY ALL"""


def upsert_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exported blocks into a copy of the saved vectors, keeping the latest valid vector per tag."""
    blocks_path = table_path(data_dir, "vector_blocks")
    vectors_path = table_path(data_dir, "saved_vectors")
    merged = store.merge_blocks(
        spark, blocks_path, new_shared_path(spark, "store"), initial_path=vectors_path
    )
    return merged.select("tag", "action", "block_id", "vector")


UPSERTED_VECTORS_SQL = f"""
SELECT tag,
    CASE WHEN block_id IS NULL THEN 'kept' WHEN tag IN (SELECT tag FROM saved_vectors) THEN 'updated'
         ELSE 'inserted' END AS action,
    block_id, vector
FROM (SELECT * FROM {BLOCK_ENTRIES} UNION ALL BY NAME SELECT * FROM saved_vectors WHERE {sql_is_valid_vector("vector")})
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY saved_at DESC, block_id DESC NULLS LAST, slot DESC) = 1"""


def refresh_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a copy of the saved vectors, embedding only new, changed or invalid entries."""
    model_path, docs_path, vectors_path = (
        table_path(data_dir, name)
        for name in ("word_model", "tagged_docs", "saved_vectors")
    )
    return store.refresh(
        spark,
        model_path,
        docs_path,
        new_shared_path(spark, "store"),
        initial_path=vectors_path,
    )
