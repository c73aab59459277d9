"""Inputs shared by several queries, as DataFrame loaders and equivalent DuckDB subqueries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillvec.functions.text import tokens_of_document
from quillvec.operators.corpus import (
    deduplicate_lines,
    build_tagged_corpus,
    build_token_corpus,
)
from quillvec.operators.labels import join_vectors_with_labels
from quillvec.operators.lexicon import WordModel, build_lexicon
from quillvec.operators.side_table import SideTable
from quillvec.operators.vector_store import filter_valid_vectors
from quillvec.sources.tables import read_table


def load_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``line_id`` and ``text`` of the deduplicated review lines."""
    return deduplicate_lines(read_table(spark, data_dir, "review_lines"), "text")


def load_film_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load review lines with a non-null ``film_id`` as a corpus, using the film as the ``tag``."""
    lines = deduplicate_lines(
        read_table(spark, data_dir, "review_lines").filter(F.isnotnull("film_id")),
        "film_id",
        "text",
    )
    return lines.select("line_id", "film_id", tokens_of_document("text")).toDF(
        "doc_id", "tag", "tokens"
    )


def load_token_corpus(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load all tokenised documents as a corpus."""
    return build_token_corpus(read_table(spark, data_dir, "tagged_docs", spread))


def load_tagged_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tokenised documents whose first tag is non-null."""
    return build_tagged_corpus(read_table(spark, data_dir, "tagged_docs"))


def load_pretrained_model(spark: SparkSession, data_dir: str) -> WordModel:
    """Load the pretrained word model."""
    return WordModel(read_table(spark, data_dir, "word_model"))


def load_pretrained_lexicon(
    spark: SparkSession, data_dir: str, *columns: str
) -> SideTable:
    """Build a lexicon from the pretrained model, reading only ``word``, ``word_count`` and ``columns``."""
    return build_lexicon(
        read_table(spark, data_dir, "word_model").select("word", "word_count", *columns)
    )


def load_saved_vectors(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load ``tag`` and ``vector`` of the valid saved vectors."""
    return filter_valid_vectors(
        read_table(spark, data_dir, "saved_vectors", spread)
    ).select("tag", "vector")


def load_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid saved vectors that have a label."""
    return join_vectors_with_labels(
        load_saved_vectors(spark, data_dir), read_table(spark, data_dir, "tag_labels")
    )


_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def sql_split(text: str) -> str:
    """Return a SQL expression that splits ``text`` on whitespace."""
    return f"regexp_extract_all({text}, '[^{_WHITESPACE_CHARS}]+')"


def sql_clean_text(text: str) -> str:
    """Return a SQL expression that applies the five text-cleaning steps in order."""
    text = f"""regexp_replace(lower({text}), '[''"-]', '', 'g')"""
    text = rf"regexp_replace({text}, '([^\p{{L}}\p{{N}}_]+)', ' \1 ', 'g')"
    text = f"regexp_replace({text}, '[{_WHITESPACE_CHARS}][^{_WHITESPACE_CHARS}][{_WHITESPACE_CHARS}]', ' ', 'g')"
    return rf"regexp_replace({text}, '[ \t-\r]+', ' ', 'g')"


def sql_is_valid_vector(vector: str) -> str:
    """Return a SQL predicate checking that ``vector`` has exactly 100 values, all finite."""
    return f"(len({vector}) = 100 AND len(list_filter({vector}, lambda x: isfinite(x))) = 100)"


def sql_dot(left: str, right: str) -> str:
    """Return a SQL expression for the dot product in double precision."""
    return f"list_dot_product({left}::DOUBLE[], {right}::DOUBLE[])"


def sql_margins(vectors: str) -> str:
    """Return a subquery that cross joins ``vectors`` with the stored classifiers and computes each ``margin``."""
    return f"""(
    SELECT * EXCLUDE (model), model.model_id AS model_id, {sql_dot("model.weights", "vector")} AS margin
    FROM (SELECT *, unnest((SELECT list(linear_models) FROM linear_models)) AS model FROM {vectors}))"""


SENTENCES = r"""string_split(
    rtrim(regexp_replace(coalesce(text, ''), '([!?])', ' \1 .', 'g'), '()\.*' || chr(10)), '.')"""
CLEAN_TOKENS = f"flatten(list_transform({SENTENCES}, lambda piece: {sql_split(sql_clean_text('piece'))}))"
PLAIN_TOKENS = sql_split("lower(coalesce(text, ''))")

DISTINCT_LINES = "(SELECT DISTINCT * FROM review_lines)"
LABELLED_LINES = """(
    SELECT DISTINCT *, (folder = 'positive')::DOUBLE AS label
    FROM review_lines WHERE folder IN ('positive', 'negative'))"""
TAGGED_DOCS = (
    "(SELECT doc_id, tags[1] AS tag, words FROM tagged_docs WHERE tags[1] IS NOT NULL)"
)
KNOWN_TOKENS = """(
    SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY place) - 1 AS pos, word, word_id
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM tagged_docs)
    JOIN word_model USING (word))"""
VALID_VECTORS = (
    f"(SELECT tag, vector FROM saved_vectors WHERE {sql_is_valid_vector('vector')})"
)
LABELLED_EXAMPLES = f"""(
    SELECT tag, label, labelled_at, vector
    FROM (
        SELECT * FROM tag_labels WHERE label IN (0, 1)
        QUALIFY row_number() OVER (PARTITION BY tag ORDER BY labelled_at DESC, label DESC) = 1)
    JOIN {VALID_VECTORS} USING (tag))"""

OUTCOME_COUNTS = """
    count(*) FILTER (label = 1 AND positive) AS tp, count(*) FILTER (label = 0 AND positive) AS fp,
    count(*) FILTER (label = 1 AND NOT positive) AS fn, count(*) FILTER (label = 0 AND NOT positive) AS tn"""
ERROR_RATES = """
    (fp + fn) / nullif(tp + fp + fn + tn, 0) AS error_rate,
    fp / nullif(fp + tn, 0) AS fpr, fn / nullif(fn + tp, 0) AS fnr"""
