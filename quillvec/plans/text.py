"""Queries for text cleaning, tokenisation, document ID assignment and corpus profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillvec.functions.text import cleaned, tokens_of_document, whitespace_tokens
from quillvec.operators import corpus, profile
from quillvec.plans.inputs import (
    CLEAN_TOKENS,
    LABELLED_LINES,
    DISTINCT_LINES,
    PLAIN_TOKENS,
    SENTENCES,
    TAGGED_DOCS,
    load_tagged_corpus,
    load_review_texts,
    sql_clean_text,
    sql_split,
)
from quillvec.sources.tables import read_table


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review line and split it on whitespace, keeping punctuation."""
    lines = load_review_texts(spark, data_dir).select(
        "line_id", whitespace_tokens("text").alias("tokens")
    )
    return lines.withColumn("n_tokens", F.size("tokens"))


WHITESPACE_TOKENS_SQL = f"SELECT line_id, {PLAIN_TOKENS} AS tokens, len(tokens)::INT AS n_tokens FROM {DISTINCT_LINES}"


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise case, quotes and punctuation in each review line so that variants do not inflate the vocabulary."""
    return load_review_texts(spark, data_dir).select(
        "line_id", cleaned("text").alias("cleaned")
    )


CLEANED_TEXT_SQL = (
    f"SELECT line_id, {sql_clean_text('text')} AS cleaned FROM {DISTINCT_LINES}"
)


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each review line into one row per raw sentence, keeping empty sentences."""
    return corpus.explode_sentences(load_review_texts(spark, data_dir), "line_id")


SENTENCES_SQL = f"""
SELECT line_id, generate_subscripts(pieces, 1)::INT - 1 AS sent_idx, unnest(pieces) AS sentence
FROM (SELECT line_id, {SENTENCES} AS pieces FROM {DISTINCT_LINES})"""


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the long documents into one row of cleaned tokens per sentence, as input for vocabulary building."""
    return corpus.tokenise_sentences(
        read_table(spark, data_dir, "documents", spread=True), "doc_id"
    )


SENTENCE_TOKENS_SQL = f"""
SELECT doc_id, sent_idx, {sql_split(sql_clean_text("sentence"))} AS tokens
FROM (
    SELECT doc_id, generate_subscripts(pieces, 1)::INT - 1 AS sent_idx, unnest(pieces) AS sentence
    FROM (SELECT doc_id, {SENTENCES} AS pieces FROM documents))"""


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenise each review line into the token list used for training."""
    lines = load_review_texts(spark, data_dir).select(
        "line_id", tokens_of_document("text").alias("tokens")
    )
    return lines.withColumn("n_tokens", F.size("tokens"))


DOCUMENT_TOKENS_SQL = f"""
SELECT *, len(tokens)::INT AS n_tokens FROM (SELECT line_id, {CLEAN_TOKENS} AS tokens FROM {DISTINCT_LINES})"""


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense document IDs to the labelled lines, ordered by label (positives first), file name and line."""
    lines = corpus.labelled_lines(
        read_table(spark, data_dir, "review_lines"), "file_name", "line_no"
    )
    return corpus.number_documents(lines, ["file_name", "line_no", "line_id"]).select(
        "line_id", "doc_id", "label"
    )


DOCUMENT_IDS_SQL = f"""
SELECT line_id, row_number() OVER (ORDER BY label DESC, file_name, line_no, line_id) - 1 AS doc_id, label
FROM {LABELLED_LINES}"""


def tag_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tokenised document with its training tag and the number of documents sharing that tag."""
    tokens = F.coalesce(
        F.array_compact("tokens"), F.array().cast("array<string>")
    ).alias("tokens")
    return corpus.with_tag_doc_count(load_tagged_corpus(spark, data_dir)).select(
        "doc_id", "tag", tokens, "n_sharing"
    )


TAGGED_DOCUMENTS_SQL = f"""
SELECT doc_id, tag, list_filter(coalesce(words, []), lambda word: word IS NOT NULL) AS tokens,
    count(*) OVER (PARTITION BY tag) AS n_sharing
FROM {TAGGED_DOCS}"""


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact document, sentence, token and distinct word counts for the labelled corpus."""
    return profile.summarise_corpus(
        corpus.labelled_lines(read_table(spark, data_dir, "review_lines"), "text")
    )


CORPUS_SIZE_SQL = f"""
WITH docs AS (SELECT label, len({SENTENCES}) AS n_sentences, {CLEAN_TOKENS} AS tokens FROM {LABELLED_LINES}),
counts AS (SELECT count(*) AS n FROM (SELECT unnest(tokens) AS word FROM docs) GROUP BY word)
SELECT count(*) AS n_docs, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (len(tokens) = 0) AS n_empty,
    coalesce(sum(n_sentences), 0)::BIGINT AS n_sentences, coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens,
    (SELECT count(*) FROM counts) AS n_words, (SELECT count(*) FROM counts WHERE n >= 5) AS vocab_size,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts WHERE n >= 5) AS n_known_tokens
FROM docs"""


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts and line lengths per class with sketches, to size a training run cheaply."""
    is_labelled = F.col("folder").isin(corpus.CLASS_FOLDERS)
    corpus_name = (
        F.when(is_labelled, F.col("folder")).otherwise("other").alias("corpus")
    )
    lines = corpus.deduplicate_lines(
        read_table(spark, data_dir, "review_lines"), corpus_name, "text"
    )
    return profile.profile_with_sketches(
        lines.select("corpus", whitespace_tokens("text").alias("tokens")), "corpus"
    )
