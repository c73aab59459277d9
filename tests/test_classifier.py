from collections import Counter

import numpy as np
import pytest
from quillvec.plans import classification
from quillvec.plans.inputs import load_labelled_examples
from quillvec.session import create_local_df
from tests import brute_force, tables
from tests.comparison import assert_beats_majority_baseline


def make_examples_df(spark, vectors, labels):
    rows = [
        (str(i), float(label), list(vector))
        for i, (vector, label) in enumerate(zip(vectors, labels))
    ]
    return create_local_df(spark, rows, "tag string, label double, vector array<float>")


def compute_min_log_loss(vectors, labels):
    weights = np.zeros(vectors.shape[1])
    for _ in range(30):
        probs = brute_force.sigmoid(vectors @ weights)
        weights += (
            np.linalg.pinv((vectors.T * probs * (1 - probs)) @ vectors)
            @ vectors.T
            @ (labels - probs)
        )
    return np.logaddexp(0, (1 - 2 * labels) * (vectors @ weights)).mean()


def assert_optimal_fit(summary, examples_df):
    rows = examples_df.collect()
    vectors = np.array([row.vector for row in rows])
    labels = np.array([row.label for row in rows])
    assert (summary.n_examples, summary.n_positive) == (len(labels), labels.sum())
    assert summary.log_loss == pytest.approx(
        np.logaddexp(0, (1 - 2 * labels) * (vectors @ summary.weights)).mean()
    )
    assert summary.log_loss == pytest.approx(
        compute_min_log_loss(vectors, labels), abs=1e-4
    )


def test_fit_converges_to_minimum_log_loss(spark, medium_dir):
    assert_optimal_fit(
        classification.fit_classifier(spark, medium_dir).first(),
        load_labelled_examples(spark, medium_dir),
    )


RNG = np.random.default_rng(3)
SIGNAL = RNG.normal(size=600)
LABELS = SIGNAL + RNG.normal(size=600) > 0.5
EDGE_CASE_FEATURES = {
    "wild scales": np.column_stack(
        [SIGNAL * 1e-3, RNG.normal(size=600) * 100, np.ones(600)]
    ),
    "repeated and empty columns": np.column_stack([SIGNAL, SIGNAL, np.zeros(600)]),
    "all vectors equal": np.ones((600, 3)),
    "all vectors zero": np.zeros((600, 3)),
}


def test_classification_handles_empty_input(spark, empty_dir):
    assert classification.fit_classifier(spark, empty_dir).collect() == [
        (0, 0, None, None)
    ]
    assert classification.classify_saved_vectors(spark, empty_dir).collect() == [
        (0,) * 7 + (None,) * 3
    ]
    assert classification.cross_validate_classifier(spark, empty_dir).collect() == []
    assert [
        row.n_examples
        for row in classification.shuffled_label_control(spark, empty_dir).collect()
    ] == [0, 0]


def test_train_test_split_is_70_30_per_class(spark, medium_dir):
    rows = classification.train_test_split(spark, medium_dir).collect()
    label_by_folder = {"positive": 1.0, "negative": 0.0}
    lines = [
        line
        for line in brute_force.read_distinct_lines(medium_dir)
        if line["folder"] in label_by_folder
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        (line["line_id"], label_by_folder[line["folder"]]) for line in lines
    )
    for label in label_by_folder.values():
        split_counts = Counter(row.split for row in rows if row.label == label)
        assert split_counts.keys() == {"train", "test"}
        assert abs(split_counts["train"] - 0.7 * split_counts.total()) < 5 * np.sqrt(
            0.21 * split_counts.total()
        )


def test_classifier_on_saved_vectors_beats_majority_baseline(spark, medium_dir):
    (metrics,) = classification.classify_saved_vectors(spark, medium_dir).collect()
    assert metrics.n_docs == load_labelled_examples(spark, medium_dir).count()
    assert metrics.n_docs + metrics.n_skipped == len(
        tables.read(medium_dir, "saved_vectors")
    )
    assert_beats_majority_baseline(metrics, by=0.1)


def test_shuffled_labels_give_chance_level_performance(spark, medium_dir):
    real, shuffled = sorted(
        classification.shuffled_label_control(spark, medium_dir).collect()
    )
    assert real[1:3] == shuffled[1:3] and sum(real[3:7]) == sum(shuffled[3:7])
    assert real.fpr + real.fnr < 0.8
    error_scale = np.sqrt(
        1 / (shuffled.tp + shuffled.fn) + 1 / (shuffled.fp + shuffled.tn)
    )
    assert abs(shuffled.fpr + shuffled.fnr - 1) < 2.5 * error_scale
