"""Queries that train document vectors and word models. Output is written to the shared directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillvec.functions.text import tokens_of_document
from quillvec.jobs import embedding
from quillvec.ml import DocumentEmbedder, DocumentEmbedderModel
from quillvec.operators.averaging import average_word_vectors, weight_rows
from quillvec.operators.corpus import tokenise_sentences
from quillvec.operators.vocabulary import count_words, init_word_model
from quillvec.plans.inputs import (
    TAGGED_DOCS,
    load_token_corpus,
    load_tagged_corpus,
    load_film_corpus,
    load_review_texts,
    load_pretrained_model,
)
from quillvec.session import map_concurrently, new_shared_path, run_concurrently
from quillvec.settings import (
    DOCS_AND_OUTPUT,
    FINE_TUNING,
    FROZEN,
    FROZEN_EXCLUSIVE,
    JOINT,
    TrainingSettings,
)
from quillvec.sources.model_store import read_matrices, read_vocabulary
from quillvec.sources.tables import read_table, table_path
from quillvec.training import experiments, hierarchical
from quillvec.training.documents import TrainingResult
from quillvec.training.frozen import embed_in_parts, embed_rows, embed_tags
from quillvec.training.joint import train_jointly
from quillvec.training.resumable import ResumableRun, resume, train_resumably


def _read_saved_state(spark: SparkSession, path: str, counts: DataFrame) -> DataFrame:
    """Read the three saved matrices, setting each word's ``n_tokens`` to its count in ``counts``."""
    matrices = read_matrices(spark, path).drop("word_id")
    counts = counts.select(
        F.col("word").alias("name"), F.col("word_count").alias("n_tokens")
    )
    words = (
        matrices.filter(F.col("matrix") != "doc")
        .drop("n_tokens")
        .join(counts, "name", "left")
        .fillna(0, "n_tokens")
    )
    return matrices.filter(F.col("matrix") == "doc").unionByName(words)


def _get_trained_state(result: TrainingResult) -> DataFrame:
    """Return the three matrices of a model trained from scratch, with each word's count as ``n_tokens``."""
    doc_vectors = result.vectors.select(
        F.lit("doc").alias("matrix"), F.col("tag").alias("name"), "n_tokens", "vector"
    )
    return doc_vectors.unionByName(
        weight_rows(result.model, "name", "word_count").withColumnRenamed(
            "word_count", "n_tokens"
        )
    )


def train_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly train document vectors, word vectors and output weights from scratch, and save them."""
    output_path = new_shared_path(spark, "model")
    embedding.train_from_scratch(
        spark, table_path(data_dir, "tagged_docs"), output_path
    )
    return _read_saved_state(spark, output_path, read_vocabulary(spark, output_path))


def train_docs_and_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train only document vectors and output weights, which is the cheapest way to train from scratch."""
    docs = load_tagged_corpus(spark, data_dir)
    return _get_trained_state(
        train_jointly(docs, init_word_model(docs), DOCS_AND_OUTPUT)
    ).filter(F.col("matrix") != "word")


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretrain a word model on the full tokenised corpus and save it for later frozen training."""
    output_path = new_shared_path(spark, "model")
    return embedding.pretrain_words(
        spark, table_path(data_dir, "tagged_docs"), output_path
    ).drop("word_id")


def embed_corpus_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretrain a word model, use it to embed each document, and save the model and vectors."""
    output_path = new_shared_path(spark, "model")
    embedding.pretrain_and_embed(
        spark, table_path(data_dir, "tagged_docs"), output_path
    )
    return _read_saved_state(spark, output_path, read_vocabulary(spark, output_path))


def fine_tune_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the pretrained model on the tagged documents and save it with their vectors to a new path."""
    output_path = new_shared_path(spark, "model")
    embedding.fine_tune(
        spark,
        table_path(data_dir, "word_model"),
        table_path(data_dir, "tagged_docs"),
        output_path,
    )
    return _read_saved_state(
        spark, output_path, count_words(load_tagged_corpus(spark, data_dir))
    )


def adapt_output_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train document vectors, fine-tuning only the pretrained model's output weights, and save both to a new path."""
    input_paths = table_path(data_dir, "word_model"), table_path(
        data_dir, "tagged_docs"
    )
    output_path = new_shared_path(spark, "model")
    embedding.adapt_output_weights(spark, *input_paths, output_path)
    return _read_saved_state(
        spark, output_path, count_words(load_tagged_corpus(spark, data_dir))
    )


def train_hierarchical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train document vectors with hierarchical softmax and save them with the tree's word codes and node weights."""
    output_path = new_shared_path(spark, "model")
    embedding.train_with_tree(spark, table_path(data_dir, "tagged_docs"), output_path)
    table_schemas = hierarchical.TABLES.items()
    docs, words, nodes = (
        spark.read.schema(schema).parquet(f"{output_path}/{name}")
        for name, schema in table_schemas
    )
    return (
        docs.selectExpr(
            "'doc' AS kind", "tag AS name", "n_tokens", "NULL AS code", "vector"
        )
        .union(words.selectExpr("'word'", "word", "word_count", "code", "NULL"))
        .union(nodes.selectExpr("'node'", "string(node)", "NULL", "code", "weights"))
    )


def fit_apply_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fine-tuned and frozen embedders from the pretrained model, then save, reload and apply each to the reviews."""
    docs = load_tagged_corpus(spark, data_dir)
    pretrained_path = table_path(data_dir, "word_model")
    lines = (
        load_review_texts(spark, data_dir)
        .select("line_id", tokens_of_document("text"))
        .toDF("doc_id", "tokens")
    )

    def fit_and_apply(learn_hidden: bool) -> DataFrame:
        path = new_shared_path(spark, "embedder")
        estimator = DocumentEmbedder(
            startModel=pretrained_path,
            tagCol="tag",
            learnHidden=learn_hidden,
            maxIter=FINE_TUNING.epochs,
        )
        estimator.fit(docs).write().session(spark).save(path)
        embedder = DocumentEmbedderModel.read().session(spark).load(path)
        words = embedder.word_model.words.drop("word_count").join(
            count_words(docs), "word", "left"
        )
        return (
            embedder.doc_vectors.selectExpr(
                "'doc' AS matrix", "tag AS name", "n_tokens", "vector"
            )
            .union(
                embedder.embed(lines).selectExpr(
                    "'line'", "string(doc_id)", "n_tokens", "vector"
                )
            )
            .union(
                words.selectExpr(
                    "'output'", "word", "coalesce(word_count, 0)", "output_weights"
                )
            )
            .select(F.lit(learn_hidden).alias("learn_hidden"), "*")
        )

    fine_tuned, frozen = map_concurrently(spark, fit_and_apply, [True, False])
    return fine_tuned.union(frozen)


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop training halfway, resume from the checkpoint, and join with an uninterrupted run that it must match."""
    docs = load_tagged_corpus(spark, data_dir)
    settings = replace(JOINT, epochs=4)

    def train_with_restart() -> ResumableRun:
        state_path = new_shared_path(spark, "training-state")
        train_resumably(docs, state_path, settings=settings, stop_after=2)
        return resume(spark, state_path, settings=settings)

    def train_uninterrupted() -> TrainingResult:
        return train_jointly(docs, init_word_model(docs), settings)

    resumed, uninterrupted = run_concurrently(
        spark, train_with_restart, train_uninterrupted
    )
    expected = _get_trained_state(uninterrupted).select(
        "matrix", "name", F.col("vector").alias("straight_vector")
    )
    joined = _get_trained_state(resumed.result).join(
        expected, ["matrix", "name"], "full"
    )
    return joined.withColumn("epochs_after_restart", F.lit(resumed.epochs_trained))


def train_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one vector per tag, keeping the pretrained model frozen."""
    input_paths = table_path(data_dir, "word_model"), table_path(
        data_dir, "tagged_docs"
    )
    return embedding.embed_frozen(
        spark, *input_paths, new_shared_path(spark, "vectors")
    )


def train_frozen_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one vector per tag against the frozen model, excluding each document's words from its negative samples."""
    result = embed_tags(
        load_tagged_corpus(spark, data_dir),
        load_pretrained_model(spark, data_dir),
        FROZEN_EXCLUSIVE,
    )
    return result.vectors.select("tag", "n_tokens", "n_noise", "vector")


def embed_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one distributed memory (PV-DM) vector per tag, capturing what context words do not predict."""
    input_paths = table_path(data_dir, "word_model"), table_path(
        data_dir, "tagged_docs"
    )
    return embedding.embed_with_context(
        spark, *input_paths, new_shared_path(spark, "vectors")
    )


def training_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch metrics for frozen training: learning rate, shard passes, documents, tokens and loss."""
    result = embed_tags(
        load_tagged_corpus(spark, data_dir),
        load_pretrained_model(spark, data_dir),
        replace(FROZEN, shards=5),
    )
    return result.progress


def joint_training_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch metrics for the first epochs of joint training from scratch, as an early convergence check."""
    docs = load_tagged_corpus(spark, data_dir)
    return train_jointly(docs, init_word_model(docs), replace(JOINT, epochs=4)).progress


def word_training_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word model's training and held-out loss after each epoch, for tuning the number of epochs."""
    return experiments.word_learning_curve(load_token_corpus(spark, data_dir))


def embed_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one vector per film from all its review lines, using the pretrained model.

    The data is skewed towards popular films, so each film is trained in chunks whose vectors are averaged.
    """
    vectors = embed_in_parts(
        load_film_corpus(spark, data_dir),
        load_pretrained_model(spark, data_dir),
        part_tokens=2048,
    )
    return vectors.select(
        F.col("tag").alias("film_id"),
        F.col("n_docs").alias("n_lines"),
        "n_tokens",
        "vector",
    )


def embed_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each review sentence that has at least one word in the pretrained model's vocabulary."""
    sentences = tokenise_sentences(load_review_texts(spark, data_dir), "line_id")
    return embed_rows(
        sentences,
        ["line_id", "sent_idx"],
        load_pretrained_model(spark, data_dir),
        keep_empty=False,
    )


def mean_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each tag's word vectors to produce a baseline embedding that requires no training."""
    return average_word_vectors(
        load_tagged_corpus(spark, data_dir), load_pretrained_model(spark, data_dir)
    )


MEAN_WORD_VECTORS_SQL = f"""
WITH means AS (
    SELECT tag, n_tokens, list(value ORDER BY place) AS vector FROM (
        SELECT tag, place, count(*) AS n_tokens, avg(value) AS value FROM (
            SELECT tag, unnest(word_vector)::DOUBLE AS value, generate_subscripts(word_vector, 1) AS place
            FROM (SELECT tag, unnest(words) AS word FROM {TAGGED_DOCS}) JOIN word_model USING (word))
        GROUP BY ALL)
    GROUP BY ALL)
SELECT tag, coalesce(n_tokens, 0) AS n_tokens, vector
FROM (SELECT DISTINCT tag FROM {TAGGED_DOCS}) LEFT JOIN means USING (tag)"""


def train_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training entry point's results for each combination of ``learn_hidden`` and ``learn_words``."""
    settings = TrainingSettings(epochs=2, shards=5)
    return experiments.compare_modes(
        load_tagged_corpus(spark, data_dir),
        load_pretrained_model(spark, data_dir),
        settings,
    )


def compare_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error rates of the mean word vector baseline, frozen training and training from scratch."""
    labels = read_table(spark, data_dir, "tag_labels")
    return experiments.compare_methods(
        load_tagged_corpus(spark, data_dir),
        load_pretrained_model(spark, data_dir),
        labels,
    )


def shard_epoch_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep shard and epoch counts for joint training to measure the trade-off between accuracy and network traffic."""
    labels = read_table(spark, data_dir, "tag_labels")
    return experiments.sweep_shards_and_epochs(
        load_tagged_corpus(spark, data_dir), labels, [5, 15], [10, 20]
    )
