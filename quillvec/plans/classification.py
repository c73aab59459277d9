"""Queries that train, apply and evaluate sentiment classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillvec.functions.text import tokens_of_document
from quillvec.jobs import sentiment
from quillvec.operators import classifier, metrics
from quillvec.operators.corpus import labelled_lines
from quillvec.operators.labels import is_training_row
from quillvec.plans.inputs import (
    LABELLED_EXAMPLES,
    OUTCOME_COUNTS,
    ERROR_RATES,
    VALID_VECTORS,
    sql_margins,
    load_labelled_examples,
    load_saved_vectors,
)
from quillvec.session import new_shared_path
from quillvec.sources.tables import read_table, table_path
from quillvec.training.experiments import rate_on_unseen


def _load_examples_and_classifiers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_labelled_examples(spark, data_dir), read_table(
        spark, data_dir, "linear_models"
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier input by joining each valid saved vector with its tag's latest label."""
    return load_labelled_examples(spark, data_dir)


LABELLED_VECTORS_SQL = f"SELECT tag, label, vector FROM {LABELLED_EXAMPLES}"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled lines to a reproducible random 70/30 train/test split."""
    lines = labelled_lines(read_table(spark, data_dir, "review_lines"))
    return lines.withColumn(
        "split", F.when(is_training_row("line_id"), "train").otherwise("test")
    )


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final classifier on all labelled vectors and return it with its training loss."""
    return classifier.fit_summary(load_labelled_examples(spark, data_dir))


def classify_saved_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a classifier's hold-out error rates on the saved vectors, skipping the embedding step."""
    return sentiment.classify_stored(
        spark, table_path(data_dir, "saved_vectors"), table_path(data_dir, "tag_labels")
    )


def classify_unseen_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error rates on unseen reviews, training both the word model and classifier without the test set."""
    lines = labelled_lines(read_table(spark, data_dir, "review_lines"), "text")
    corpus = lines.select("line_id", "label", tokens_of_document("text")).toDF(
        "doc_id", "label", "tokens"
    )
    return rate_on_unseen(corpus)


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every labelled vector out of fold, giving a lower-variance error estimate than a single split."""
    return classifier.out_of_fold_predictions(load_labelled_examples(spark, data_dir))


def shuffled_label_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for data leakage: the same evaluation must drop to chance level when the labels are shuffled."""
    return classifier.rates_with_control(
        load_labelled_examples(spark, data_dir)
    ).withColumnRenamed("n_docs", "n_examples")


def score_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of raw review lines using the pretrained word model and the first stored classifier."""
    paths = (
        table_path(data_dir, name)
        for name in ("review_lines", "word_model", "linear_models")
    )
    return sentiment.score_reviews(spark, *paths, new_shared_path(spark, "predictions"))


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of every valid saved vector with each stored classifier."""
    scored = metrics.predictions(
        load_saved_vectors(spark, data_dir),
        read_table(spark, data_dir, "linear_models"),
    )
    return scored.select("model_id", "tag", "probability", "prediction")


PREDICTIONS_SQL = f"""
SELECT model_id, tag, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS prediction
FROM {sql_margins(VALID_VECTORS)}"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored classifier's error, false positive and false negative rates, plus a majority-class baseline."""
    return metrics.rate_classifiers(*_load_examples_and_classifiers(spark, data_dir))


CLASSIFIER_RATES_SQL = f"""
SELECT *, {ERROR_RATES}, least(tp + fn, fp + tn) / nullif(tp + fp + fn + tn, 0) AS baseline_error FROM (
    SELECT model_id, {OUTCOME_COUNTS}
    FROM linear_models LEFT JOIN (SELECT *, margin > 0 AS positive FROM {sql_margins(LABELLED_EXAMPLES)}) USING (model_id)
    GROUP BY model_id)"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's trade-off between false positives and false negatives across decision thresholds."""
    return metrics.rates_by_threshold(*_load_examples_and_classifiers(spark, data_dir))


RATES_BY_THRESHOLD_SQL = f"""
SELECT *, {ERROR_RATES} FROM (
    SELECT model_id, threshold_pct, {OUTCOME_COUNTS} FROM (
        SELECT model_id, threshold_pct, label, 1 / (1 + exp(-margin)) > threshold_pct / 100 AS positive
        FROM (SELECT model_id, unnest(range(1, 100))::INT AS threshold_pct FROM linear_models)
        LEFT JOIN {sql_margins(LABELLED_EXAMPLES)} USING (model_id))
    GROUP BY model_id, threshold_pct)"""


def classifier_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored classifier's exact ROC AUC for a threshold-independent comparison."""
    return metrics.area_under_roc(*_load_examples_and_classifiers(spark, data_dir))


AREA_UNDER_ROC_SQL = f"""
SELECT model_id, n_positive, n_negative,
    (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT model_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
        sum(mid_rank * label) AS rank_sum
    FROM linear_models LEFT JOIN (
        SELECT model_id, label, rank() OVER (PARTITION BY model_id ORDER BY margin)
            + (count(*) OVER (PARTITION BY model_id, margin) - 1) / 2 AS mid_rank
        FROM {sql_margins(LABELLED_EXAMPLES)}) USING (model_id)
    GROUP BY model_id)"""


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's 50 most confident errors of each type, which suggest wrong labels or bad vectors."""
    return metrics.confident_mistakes(
        *_load_examples_and_classifiers(spark, data_dir), k=50
    )


CONFIDENT_MISTAKES_SQL = f"""
SELECT model_id, CASE label WHEN 0 THEN 'fp' ELSE 'fn' END AS kind,
    row_number() OVER (PARTITION BY model_id, label ORDER BY round(abs(margin), 9) DESC, tag)::INT AS rank, tag, margin
FROM {sql_margins(LABELLED_EXAMPLES)} WHERE (margin > 0) <> (label = 1) QUALIFY rank <= 50"""
