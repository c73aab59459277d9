"""Queries for the individual training steps: initialisation, sampling, gradients and weight merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillvec.functions.draws import initial_vector_column
from quillvec.operators import samples, sampling, vocabulary
from quillvec.operators.averaging import apply_weight_deltas
from quillvec.operators.loss import tag_loss, word_loss
from quillvec.plans.inputs import (
    KNOWN_TOKENS,
    VALID_VECTORS,
    TAGGED_DOCS,
    load_token_corpus,
    load_tagged_corpus,
    sql_dot,
    sql_is_valid_vector,
    load_saved_vectors,
    load_pretrained_lexicon,
    load_pretrained_model,
)
from quillvec.sources.tables import read_table
from quillvec.training.replay import replay_frozen, replay_sharded


def init_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a seeded random document vector for each tag."""
    tag_counts = (
        load_tagged_corpus(spark, data_dir)
        .groupBy("tag")
        .agg(F.count("*").alias("n_docs"))
    )
    return tag_counts.withColumn("vector", initial_vector_column("doc", "tag"))


def init_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a word model for the tokenised corpus with random word vectors and zero output weights."""
    return vocabulary.with_initial_weights(
        vocabulary.filter_frequent_words(
            vocabulary.count_words(load_token_corpus(spark, data_dir))
        )
    )


def context_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each in-vocabulary token with its context words, using a randomly reduced window size."""
    return sampling.build_context_windows(
        load_token_corpus(spark, data_dir, spread=True),
        load_pretrained_lexicon(spark, data_dir),
    )


def context_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word-context pairs and compute how often each is expected to be sampled per epoch."""
    return sampling.count_context_pairs(
        load_token_corpus(spark, data_dir, spread=True),
        load_pretrained_lexicon(spark, data_dir),
    )


CONTEXT_PAIR_COUNTS_SQL = f"""
WITH tokens AS {KNOWN_TOKENS}
SELECT centre.word, context.word AS context_word, count(*) AS n_pairs, sum(6 - abs(step)) / 5 AS expected_pairs
FROM (SELECT *, unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS step FROM tokens) centre
JOIN tokens context ON context.doc_id = centre.doc_id AND context.pos = centre.pos + step
GROUP BY ALL"""


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw eight negative samples per in-vocabulary token, excluding the token itself."""
    docs = load_token_corpus(spark, data_dir)
    lexicon = load_pretrained_lexicon(spark, data_dir, "word_id")
    return sampling.sample_noise_words(docs, lexicon, exclusive=False)


def sample_negatives_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw eight negative samples per in-vocabulary token, excluding all words in the same document."""
    docs = load_token_corpus(spark, data_dir)
    lexicon = load_pretrained_lexicon(spark, data_dir, "word_id")
    return sampling.sample_noise_words(docs, lexicon, exclusive=True).withColumn(
        "n_noise", F.size("noise_ids")
    )


def _load_samples_and_vectors(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "training_samples", spread), load_saved_vectors(
        spark, data_dir
    )


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score and gradient of each document-word pair in the training samples."""
    lexicon = load_pretrained_lexicon(spark, data_dir, "output_weights")
    return samples.compute_pair_scores(
        *_load_samples_and_vectors(spark, data_dir, spread=True), lexicon
    )


_SCORED_PAIRS = f"""(
    SELECT *, (label - score) * 0.025 / sqrt(epoch + 1.0) AS gradient FROM (
        SELECT *, (slot = 0)::DOUBLE AS label, 1 / (1 + exp(-{sql_dot("vector", "output_weights")})) AS score
        FROM (
            SELECT sample_id, epoch, tag, generate_subscripts(targets, 1)::INT - 1 AS slot, unnest(targets) AS word
            FROM (SELECT *, list_prepend(word, coalesce(noise_words, [])) AS targets
                  FROM training_samples SEMI JOIN word_model USING (word)))
        JOIN word_model USING (word) JOIN {VALID_VECTORS} USING (tag)))"""
PAIR_SCORES_SQL = (
    f"SELECT sample_id, slot, word, label, score, gradient FROM {_SCORED_PAIRS}"
)


def sum_pair_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deltas that one full-batch gradient step would apply to document vectors and output weights."""
    lexicon = load_pretrained_lexicon(spark, data_dir, "output_weights")
    return samples.compute_batch_updates(
        *_load_samples_and_vectors(spark, data_dir, spread=True), lexicon
    )


SUMMED_UPDATES_SQL = f"""
WITH pairs AS {_SCORED_PAIRS},
sides AS (
    SELECT 'doc' AS matrix, tag AS name, gradient, output_weights AS direction FROM pairs
    UNION ALL SELECT 'output', word, gradient, vector FROM pairs)
SELECT matrix, name, n_pairs, list(value ORDER BY place) AS delta FROM (
    SELECT matrix, name, place, count(*) AS n_pairs, sum(gradient * value) AS value
    FROM (SELECT matrix, name, gradient, unnest(direction)::DOUBLE AS value, generate_subscripts(direction, 1) AS place
          FROM sides)
    GROUP BY ALL)
GROUP BY ALL"""


def merge_weight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the workers' weight deltas to the pretrained model, averaging over each epoch's shards."""
    return apply_weight_deltas(
        load_pretrained_model(spark, data_dir),
        read_table(spark, data_dir, "weight_deltas"),
    )


MERGED_WEIGHTS_SQL = f"""
WITH shards AS (SELECT epoch, count(DISTINCT shard_id) AS n_shards FROM weight_deltas GROUP BY epoch),
terms AS (
    SELECT 'word' AS matrix, word_id, word_vector AS vector, 1 AS n_shards FROM word_model
    UNION ALL SELECT 'output', word_id, output_weights, 1 FROM word_model
    UNION ALL SELECT matrix, word_id, delta, n_shards
    FROM (SELECT DISTINCT * FROM weight_deltas) JOIN shards USING (epoch) SEMI JOIN word_model USING (word_id)
    WHERE matrix IN ('word', 'output') AND {sql_is_valid_vector("delta")})
SELECT matrix, word_id, n_deltas, list(value ORDER BY place) AS vector FROM (
    SELECT matrix, word_id, place, count(*) - 1 AS n_deltas, sum(value / n_shards) AS value
    FROM (SELECT matrix, word_id, n_shards, unnest(vector)::DOUBLE AS value, generate_subscripts(vector, 1) AS place
          FROM terms)
    GROUP BY ALL)
GROUP BY ALL"""


def train_frozen_from_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved vectors by replaying the training samples in order, with the output weights frozen."""
    return replay_frozen(
        *_load_samples_and_vectors(spark, data_dir),
        load_pretrained_lexicon(spark, data_dir, "output_weights"),
    )


def train_sharded_from_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the output weights on each shard's samples, averaging across shards after every epoch."""
    return replay_sharded(
        *_load_samples_and_vectors(spark, data_dir),
        load_pretrained_model(spark, data_dir),
    )


def document_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved vector's negative-sampling loss on its documents; an untrained vector scores about 6.24."""
    return tag_loss(
        load_tagged_corpus(spark, data_dir),
        load_saved_vectors(spark, data_dir),
        load_pretrained_model(spark, data_dir),
    )


DOCUMENT_LOSS_SQL = f"""
WITH vectors AS (SELECT * FROM {VALID_VECTORS} SEMI JOIN {TAGGED_DOCS} USING (tag)),
noise AS (SELECT output_weights, word_count ** 0.75 / sum(word_count ** 0.75) OVER () AS chance FROM word_model),
own AS (
    SELECT tag, count(*) AS n_tokens, avg(ln(1 + exp(-{sql_dot("vector", "output_weights")}))) AS loss
    FROM (SELECT tag, unnest(words) AS word FROM {TAGGED_DOCS}) JOIN word_model USING (word) JOIN vectors USING (tag)
    GROUP BY tag)
SELECT tag, coalesce(n_tokens, 0) AS n_tokens,
    own.loss + 8 * (SELECT sum(chance * ln(1 + exp({sql_dot("vector", "output_weights")}))) FROM noise) AS loss
FROM vectors LEFT JOIN own USING (tag)"""


def word_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained model's per-word loss on adjacent tokens. A high loss indicates drift in word usage."""
    return word_loss(
        load_token_corpus(spark, data_dir), load_pretrained_model(spark, data_dir)
    )


NEIGHBOUR_LOSS_SQL = f"""
WITH tokens AS {KNOWN_TOKENS},
model AS MATERIALIZED (
    SELECT word, word_vector::DOUBLE[100] AS vector, output_weights::DOUBLE[100] AS weights,
        word_count ** 0.75 / sum(word_count ** 0.75) OVER () AS chance
    FROM word_model),
pairs AS (
    SELECT centre.word, neighbour.word AS target
    FROM (SELECT *, unnest([-1, 1]) AS step FROM tokens) centre
    JOIN tokens neighbour ON neighbour.doc_id = centre.doc_id AND neighbour.pos = centre.pos + step),
own AS (
    SELECT pairs.word, any_value(a.vector) AS own_vector, count(*) AS n_pairs,
        avg(ln(1 + exp(-array_inner_product(a.vector, b.weights)))) AS loss
    FROM pairs JOIN model a ON a.word = pairs.word JOIN model b ON b.word = target GROUP BY pairs.word)
SELECT word, n_pairs,
    loss + 8 * (SELECT sum(chance * ln(1 + exp(array_inner_product(own_vector, weights)))) FROM model) AS loss
FROM own"""
