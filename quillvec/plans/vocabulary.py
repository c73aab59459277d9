"""Queries that count words, build vocabularies and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillvec.functions.lists import length
from quillvec.functions.text import tokens_of_document, whitespace_tokens
from quillvec.operators import vocabulary
from quillvec.operators.lexicon import encode
from quillvec.operators.profile import compute_coverage_by_group
from quillvec.plans.inputs import (
    CLEAN_TOKENS,
    KNOWN_TOKENS,
    DISTINCT_LINES,
    PLAIN_TOKENS,
    load_token_corpus,
    load_film_corpus,
    load_review_texts,
    load_pretrained_lexicon,
)
from quillvec.sources.tables import read_table

_WORD_COUNTS = """(
    SELECT word, count(*) AS word_count FROM (SELECT unnest(words) AS word FROM tagged_docs)
    WHERE word IS NOT NULL GROUP BY word)"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each cleaned token in the reviews, with no minimum count."""
    return vocabulary.count_words(
        load_review_texts(spark, data_dir).select(
            tokens_of_document("text").alias("tokens")
        )
    )


WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS word_count FROM (SELECT unnest({CLEAN_TOKENS}) AS word FROM {DISTINCT_LINES}) GROUP BY word"""


def build_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of words that occur at least five times, with IDs assigned by descending frequency."""
    return vocabulary.build_vocabulary(load_token_corpus(spark, data_dir))


VOCABULARY_SQL = f"""
SELECT word, row_number() OVER (ORDER BY word_count DESC, word) - 1 AS word_id, word_count
FROM {_WORD_COUNTS} WHERE word_count >= 5"""


def build_vocab_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent words in the long documents with their cumulative token coverage."""
    docs = read_table(spark, data_dir, "documents", spread=True).select(
        whitespace_tokens("text").alias("tokens")
    )
    return vocabulary.build_capped_vocabulary(docs, max_size=5000)


CAPPED_VOCABULARY_SQL = f"""
WITH counts AS (
    SELECT word, count(*) AS word_count FROM (SELECT unnest({PLAIN_TOKENS}) AS word FROM documents) GROUP BY word)
SELECT word, row_number() OVER by_frequency - 1 AS word_id, word_count,
    sum(word_count) OVER by_frequency / (SELECT sum(word_count) FROM counts) AS coverage
FROM counts WHERE word_count >= 5
WINDOW by_frequency AS (ORDER BY word_count DESC, word) QUALIFY word_id < 5000"""


def min_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary size, retained tokens, empty documents and weight memory for each ``min_count`` threshold."""
    return vocabulary.sweep_min_count(
        load_token_corpus(spark, data_dir), [1, 2, 5, 10, 20, 50, 100]
    )


MIN_COUNT_SWEEP_SQL = f"""
WITH counts AS {_WORD_COUNTS},
tokens AS (SELECT * FROM (SELECT doc_id, unnest(words) AS word FROM tagged_docs) JOIN counts USING (word))
SELECT *, 800 * vocab_size AS weight_bytes FROM (
    SELECT min_count, (SELECT count(*) FROM counts WHERE word_count >= min_count) AS vocab_size,
        (SELECT count(*) FROM tokens WHERE word_count >= min_count) AS n_known_tokens,
        (SELECT count(*) FROM tagged_docs)
            - (SELECT count(DISTINCT doc_id) FROM tokens WHERE word_count >= min_count) AS n_empty_docs
    FROM (SELECT unnest([1, 2, 5, 10, 20, 50, 100]) AS min_count))"""


def noise_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative noise distribution used for negative sampling."""
    return vocabulary.compute_noise_intervals(
        vocabulary.filter_frequent_words(
            vocabulary.count_words(load_token_corpus(spark, data_dir))
        )
    )


NOISE_DISTRIBUTION_SQL = f"""
SELECT *, cum_lo + probability AS cum_hi FROM (
    SELECT *, coalesce(sum(probability) OVER earlier, 0) AS cum_lo
    FROM (SELECT word, word_id, word_count ** 0.75 / sum(word_count ** 0.75) OVER () AS probability
          FROM ({VOCABULARY_SQL}))
    WINDOW earlier AS (ORDER BY word_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as pretrained vocabulary IDs and count the null or out-of-vocabulary tokens dropped."""
    docs = load_token_corpus(spark, data_dir).withColumn("n_words", length("tokens"))
    encoded = encode(
        docs, ["doc_id"], load_pretrained_lexicon(spark, data_dir, "word_id"), "word_id"
    )
    n_unknown = (F.col("n_words") - F.size("tokens")).alias("n_unknown")
    return encoded.select("doc_id", F.col("tokens").alias("word_ids"), n_unknown)


ENCODED_TOKENS_SQL = f"""
SELECT doc_id, coalesce(ids, []) AS word_ids, (coalesce(len(words), 0) - coalesce(len(ids), 0))::INT AS n_unknown
FROM tagged_docs
LEFT JOIN (SELECT doc_id, list(word_id ORDER BY pos) AS ids FROM {KNOWN_TOKENS} GROUP BY doc_id) USING (doc_id)"""


def vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained vocabulary's coverage of each film's reviews, as a check before embedding."""
    film_docs = load_film_corpus(spark, data_dir)
    return compute_coverage_by_group(
        film_docs, "tag", load_pretrained_lexicon(spark, data_dir)
    ).withColumnRenamed("tag", "film_id")


FILM_COVERAGE_SQL = f"""
WITH lines AS (SELECT line_id, film_id, {CLEAN_TOKENS} AS tokens FROM {DISTINCT_LINES} WHERE film_id IS NOT NULL),
words AS (SELECT line_id, film_id, unnest(tokens) AS word FROM lines),
known AS (SELECT line_id, count(*) AS n FROM words JOIN word_model USING (word) GROUP BY line_id),
missing AS (
    SELECT film_id, count(*) AS n_words, first(word ORDER BY n DESC, word) AS top_unknown
    FROM (SELECT film_id, word, count(*) AS n FROM words ANTI JOIN word_model USING (word) GROUP BY ALL)
    GROUP BY film_id),
films AS (
    SELECT film_id, count(*) AS n_lines, count(*) - count(n) AS n_blind_lines,
        sum(len(tokens))::BIGINT AS n_tokens, coalesce(sum(n), 0)::BIGINT AS n_known
    FROM lines LEFT JOIN known USING (line_id) GROUP BY film_id)
SELECT films.*, coalesce(n_words, 0) AS n_unknown_words, top_unknown, n_known / nullif(n_tokens, 0) AS coverage
FROM films LEFT JOIN missing USING (film_id)"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.02% of review tokens, using a bounded-memory sketch."""
    lines = load_review_texts(spark, data_dir).select(
        whitespace_tokens("text").alias("tokens")
    )
    return vocabulary.sketch_frequent_words(lines, min_share=0.0002)
