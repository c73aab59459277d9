"""Schemas, readers and writers for the standard Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillvec.sources import files

SCHEMAS = {
    "review_lines": (
        "line_id bigint, folder string, file_name string, line_no int, film_id bigint, text string, "
        "posted_at timestamp, received_at timestamp"
    ),
    "documents": "doc_id bigint, text string",
    "tagged_docs": "doc_id bigint, tags array<string>, words array<string>, created_at timestamp",
    "tag_labels": "tag string, label double, labelled_at timestamp",
    "saved_vectors": "tag string, vector array<float>, saved_at timestamp",
    "vector_blocks": (
        "block_id bigint, lookup array<struct<tag: string, slot: int>>, vectors array<array<float>>, saved_at timestamp"
    ),
    "training_samples": (
        "sample_id bigint, shard_id bigint, epoch int, tag string, word string, noise_words array<string>"
    ),
    "weight_deltas": "shard_id bigint, epoch int, matrix string, word_id bigint, delta array<float>",
    "word_model": (
        "word string, word_id bigint, word_count bigint, word_vector array<float>, output_weights array<float>"
    ),
    "linear_models": "model_id bigint, weights array<double>",
    "probe_vectors": "probe_id bigint, vector array<float>",
}

# Approximate Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the standard table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(
    spark: SparkSession, path: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the standard table ``name``.

    :param spread: increase parallelism for expensive per-row work. A table smaller than one row group per core
        is repartitioned across all cores by its first column; a larger one keeps its scan partitioning.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    if spread and files.get_size_in_bytes(spark, path) < n_cores * _ROW_GROUP_BYTES:
        return df.repartition(n_cores, df.columns[0])
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the standard table ``name`` from ``data_dir``; see :func:`read_with_schema`."""
    return read_with_schema(spark, table_path(data_dir, name), name, spread)


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, with the schema of the standard table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, so that downstream actions do not recompute ``df``."""
    # Vector values rarely repeat, so dictionary encoding would only add overhead.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
