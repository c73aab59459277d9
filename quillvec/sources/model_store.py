"""Save and load word models and document vectors as keyed Parquet tables.

A saved model is a directory with the tables ``vocabulary``, ``word_vectors`` and ``output_weights``, and
optionally ``doc_vectors``. ``settings.json`` is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillvec.functions.vectors import is_valid_vector
from quillvec.operators.lexicon import WordModel
from quillvec.session import map_concurrently, create_local_df
from quillvec.settings import ModelSettings
from quillvec.sources import files
from quillvec.sources.tables import read_with_schema, write_table

_SETTINGS_FILE = "settings.json"
_WORD_TABLE_SCHEMAS = {
    "vocabulary": "word string, word_id bigint, word_count bigint",
    "word_vectors": "word string, word_id bigint, word_vector array<float>",
    "output_weights": "word string, word_id bigint, output_weights array<float>",
}
_DOC_VECTORS_DIR = "doc_vectors"


class InvalidModelError(ValueError):
    """Raised when a saved word model is incomplete or inconsistent."""


def save_word_model(
    model: WordModel, path: str, doc_vectors: DataFrame | None = None
) -> None:
    """Write a model to a new directory, along with optional ``doc_vectors``, whose ``tag`` is cast to string."""
    spark = model.words.sparkSession
    files.require_path_absent(spark, path)
    tables = {
        "vocabulary": model.words.select("word", "word_id", "word_count"),
        "word_vectors": model.words.select("word", "word_id", "word_vector"),
        "output_weights": model.words.select("word", "word_id", "output_weights"),
    }
    if doc_vectors is not None:
        tables[_DOC_VECTORS_DIR] = _with_string_tags(doc_vectors)
    map_concurrently(
        spark, lambda name: write_table(tables[name], f"{path}/{name}"), tables
    )
    files.write_json(spark, f"{path}/{_SETTINGS_FILE}", asdict(model.settings))


def add_doc_vectors(path: str, doc_vectors: DataFrame) -> None:
    """Add document vectors to a model that was saved without them."""
    write_table(_with_string_tags(doc_vectors), f"{path}/{_DOC_VECTORS_DIR}")


def _with_string_tags(doc_vectors: DataFrame) -> DataFrame:
    return doc_vectors.withColumn("tag", F.col("tag").cast("string"))


def read_doc_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``tag``, ``n_tokens`` and ``vector`` of a saved model's documents, or an empty DataFrame if it has none."""
    schema = "tag string, n_tokens bigint, vector array<float>"
    table_path = f"{path}/{_DOC_VECTORS_DIR}"
    return (
        spark.read.schema(schema).parquet(table_path)
        if files.exists(spark, table_path)
        else create_local_df(spark, [], schema)
    )


def read_matrices(spark: SparkSession, path: str) -> DataFrame:
    """Read all vectors under ``path`` as ``matrix`` (``doc``, ``word`` or ``output``), ``name`` and ``vector``.

    Word rows also have a ``word_id``, and document rows have ``n_tokens`` if it was saved.
    """
    docs = read_doc_vectors(spark, path)
    matrices = docs.select(
        F.lit("doc").alias("matrix"), F.col("tag").alias("name"), "n_tokens", "vector"
    )
    for matrix, table_name in ("word", "word_vectors"), ("output", "output_weights"):
        matrix_df = _read_word_table(spark, path, table_name).toDF(
            "name", "word_id", "vector"
        )
        matrix_df = matrix_df.withColumn("matrix", F.lit(matrix))
        matrices = matrices.unionByName(matrix_df, allowMissingColumns=True)
    return matrices.select("matrix", "name", "word_id", "n_tokens", "vector")


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word``, ``word_id`` and ``word_count`` of the model saved under ``path``."""
    return _read_word_table(spark, path, "vocabulary")


def _read_word_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(_WORD_TABLE_SCHEMAS[name]).parquet(f"{path}/{name}")


def load_word_model(spark: SparkSession, path: str) -> WordModel:
    """Load a model written by :func:`save_word_model`, or from a single table with all model columns.

    A single table uses the default settings. Raises :class:`InvalidModelError` unless every word has
    one id, a positive count, and exactly one valid vector of the configured size in each matrix.
    """
    required = [_SETTINGS_FILE, *_WORD_TABLE_SCHEMAS]
    missing = [name for name in required if not files.exists(spark, f"{path}/{name}")]
    if missing == required:
        settings = ModelSettings()
        tables = [read_with_schema(spark, path, "word_model")]
    elif missing:
        raise InvalidModelError(f"The model at {path} lacks {', '.join(missing)}")
    else:
        settings = ModelSettings(**files.read_json(spark, f"{path}/{_SETTINGS_FILE}"))
        tables = [_read_word_table(spark, path, name) for name in _WORD_TABLE_SCHEMAS]
    _validate_model_tables(tables, settings.vector_size, path)
    return WordModel(
        reduce(lambda left, right: left.join(right, ["word", "word_id"]), tables),
        settings,
    )


def _validate_model_tables(
    tables: list[DataFrame], vector_size: int, path: str
) -> None:
    rules = {
        "word_count": F.coalesce(F.col("word_count") > 0, F.lit(False)),
        "word_vector": is_valid_vector("word_vector", vector_size),
        "output_weights": is_valid_vector("output_weights", vector_size),
    }

    def encode_validity(table: DataFrame, name: str) -> Column:
        """Return 1 if valid, 2 if invalid or 0 if the column is absent, so a sum of 1 means exactly one valid value."""
        return (
            F.when(rules[name], 1).otherwise(2) if name in table.columns else F.lit(0)
        ).alias(name)

    validity_dfs = [
        table.select(
            "word", "word_id", *(encode_validity(table, name) for name in rules)
        )
        for table in tables
    ]
    by_word = reduce(DataFrame.union, validity_dfs).groupBy("word")
    has_single_id = F.expr(
        "count(word_id) = count(*) AND min(word_id) = max(word_id)"
    ).alias("word_id")
    checks = by_word.agg(
        has_single_id, *((F.sum(name) == 1).alias(name) for name in rules)
    )
    invalid_row = checks.filter(F.isnull("word") | ~F.least("word_id", *rules)).first()
    if invalid_row is not None:
        invalid_columns = [
            name for name in ("word_id", *rules) if not invalid_row[name]
        ] or ["word"]
        raise InvalidModelError(
            f"The model at {path} does not have exactly one valid {' and '.join(invalid_columns)} for {invalid_row.word!r}"
        )
