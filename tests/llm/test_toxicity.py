from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillvec.llm import queries
from quillvec.llm.toxicity import (
    TrainingBatch,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    hash_subwords,
)
from quillvec.session import create_local_df
from tests.llm.support import (
    make_documents_df,
    generate_text,
    generate_words,
    read_table_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# The insults and their misspellings are made up for these tests.
INSULTS = ["grobnoxious", "snarflewit"]
TEXTS = [
    (i, generate_text(i, 20 + i % 40) + (f" {INSULTS[i % 2]}" if i % 5 == 0 else ""))
    for i in range(300)
]
LABEL_ROWS = [(i, int(i % 5 == 0)) for i in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        make_documents_df(spark, TEXTS),
        create_local_df(spark, LABEL_ROWS, LABEL_SCHEMA),
    )


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    return [
        row.toxicity
        for row in sorted(
            score_toxicity(make_documents_df(spark, enumerate(texts)), model).collect()
        )
    ]


def reference_bag_of_words(text: str) -> Counter:
    bag = Counter()
    for word in (f" {word} " for word in text.split()):
        for ngram in (
            word[pos : pos + size]
            for size in range(3, 7)
            for pos in range(len(word) - size + 1)
        ):
            hash_value = 0
            for character in ngram:
                hash_value = (
                    ((hash_value ^ hash_value >> 15) + ord(character))
                    * 0x9E3779B1
                    % 2**32
                )
            bag[hash_value >> 10] += 1
    return bag


def reference_evidence_score(counts: np.ndarray, labels: np.ndarray) -> float:
    def g_statistic(hits: np.ndarray, n_trials: int) -> float:
        observed_table = np.array(
            [
                [class_hits.sum(), (n_trials - class_hits).sum()]
                for class_hits in (hits[labels == 0], hits[labels == 1])
            ]
        )
        expected_table = (
            np.outer(observed_table.sum(axis=1), observed_table.sum(axis=0))
            / observed_table.sum()
        )
        return 2 * sum(
            observed * math.log(observed / expected)
            for observed, expected in zip(observed_table.flat, expected_table.flat)
            if observed
        )

    counts = counts.clip(max=5)
    burstiness = (1 + (counts[labels == 0] ** 2).sum()) / (
        1 + counts[labels == 0].sum()
    )
    return max(
        g_statistic(counts.clip(max=1), 1), g_statistic(counts, 5) / (2 * burstiness)
    )


def test_feature_selection_and_training_match_dense_reference(spark):
    settings = ToxicitySettings(epochs=3)
    docs_df = make_documents_df(spark, TEXTS[:100])
    fitted_model = fit_toxicity(
        docs_df, create_local_df(spark, LABEL_ROWS, LABEL_SCHEMA), settings
    )
    ordered_rows = docs_df.orderBy(
        F.pmod(F.xxhash64("text", F.lit(settings.seed)), F.lit(2**62))
    ).collect()
    bags = [reference_bag_of_words(row.text) for row in ordered_rows]
    labels = np.array([LABEL_ROWS[row.doc_id][1] for row in ordered_rows])
    candidate_buckets = sorted(
        bucket for bucket, count in sum(bags, Counter()).items() if count > 1
    )
    selected_buckets = [
        key
        for key in candidate_buckets
        if reference_evidence_score(np.array([bag[key] for bag in bags]), labels) >= 16
    ]
    assert (
        fitted_model.buckets.tolist() == selected_buckets and len(selected_buckets) > 50
    )

    features = np.array(
        [[bag[bucket] / bag.total() for bucket in selected_buckets] for bag in bags]
    )
    features = np.column_stack([1 - features.sum(axis=1), features])
    vectors = np.zeros((features.shape[1], 16))
    layer = np.random.default_rng(settings.seed).normal(0, 0.1, (16, 2))
    clean_doc_freq, toxic_doc_freq = (
        (features[labels == label, 1:] > 0).mean(axis=0) for label in (0, 1)
    )
    feature_lr_scales = np.append(
        0.01,
        ((toxic_doc_freq - clean_doc_freq) / (toxic_doc_freq + clean_doc_freq)) ** 6,
    )[:, None]
    moments = [np.zeros((2, *vectors.shape)), np.zeros((2, *layer.shape))]
    for step, batch in enumerate(3 * np.array_split(np.arange(100), 4), start=1):
        hidden = features[batch] @ vectors
        exp_logits = np.exp(hidden @ layer)
        errors = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True)
            - np.eye(2)[labels[batch]]
        ) / len(batch)
        penalty = (
            settings.sparsity
            * vectors
            / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1)
        )
        vector_gradient = features[batch].T @ errors @ layer.T + penalty
        active_mask = features[batch].any(axis=0)[:, None]
        param_groups = (vectors, vector_gradient, active_mask, feature_lr_scales), (
            layer,
            hidden.T @ errors,
            1,
            1,
        )
        for (params, gradient, update_mask, lr_scale), (
            first_moment,
            second_moment,
        ) in zip(param_groups, moments):
            first_moment += update_mask * 0.1 * (gradient - first_moment)
            second_moment += update_mask * 0.05 * (gradient**2 - second_moment)
            params -= (
                update_mask
                * lr_scale
                * 0.2
                * (1 - step / 12)
                * first_moment
                / (np.sqrt(second_moment) + 1e-15)
            )
    np.testing.assert_allclose(fitted_model.vectors, vectors, atol=1e-4)
    np.testing.assert_allclose(fitted_model.layer, layer, atol=1e-4)


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([0, 1, 1])
    features = rng.random((3, 5))
    params = [rng.normal(size=(5, 4)), rng.normal(size=(4, 2))]

    def compute_loss(vectors: np.ndarray, layer: np.ndarray) -> float:
        logits = features @ vectors @ layer
        return np.mean(np.logaddexp(*logits.T) - logits[range(3), labels])

    batch = TrainingBatch(
        labels, np.arange(5), 5 * np.arange(4), np.tile(range(5), 3), features.ravel()
    )
    for param_index, gradient in enumerate(batch.gradients(*params)):
        for cell in np.ndindex(gradient.shape):
            perturbed = [matrix.copy() for matrix in params]
            perturbed[param_index][cell] += 1e-7
            assert gradient[cell] == pytest.approx(
                (compute_loss(*perturbed) - compute_loss(*params)) / 1e-7, abs=1e-5
            )


def test_learns_large_insult_vocabulary(spark):
    insults = ["".join(generate_words(10**6 + i, 9))[:18] for i in range(1500)]
    rows = [
        (i, generate_text(i, 8) + (f" {insults[i // 3 % 1500]}" if i % 3 == 0 else ""))
        for i in range(36_000)
    ]
    fitted_model = fit_toxicity(
        make_documents_df(spark, rows),
        spark.range(36_000).selectExpr("id AS doc_id", "id % 3 = 0 AS toxic"),
    )
    clean_texts = [generate_text(10**7 + i, 8) for i in range(1500)]
    flagged = (
        np.array(
            score_texts(
                spark,
                fitted_model,
                clean_texts + [*map(" ".join, zip(clean_texts, insults))],
            )
        )
        >= 0.3
    )
    assert (
        len(fitted_model.buckets) > 30_000
        and flagged[:1500].mean() < 0.01
        and flagged[1500:].mean() > 0.98
    )


def test_flags_unseen_misspellings_but_not_clean_text(spark, model):
    clean_text = generate_text(999, 15)
    scores = score_texts(
        spark,
        model,
        [
            clean_text,
            f"{clean_text} GROBNOXIUS!",
            f"snarfflewit {clean_text}",
            f"{clean_text} gr0bnoxious",
        ],
    )
    assert scores[0] < 0.1 and min(scores[1:]) > 0.9


def test_learns_stem_repeated_in_only_three_documents(spark):
    def generate_toxic_text(seed: int) -> str:
        return " ".join(
            [
                generate_text(seed, 40),
                *(f"snarfle{suffix}" for suffix in generate_words(seed + 500, 5)),
            ]
        )

    texts = [
        (i, generate_toxic_text(i) if i < 3 else text)
        for i, text in TEXTS
        if i % 5 == 0 or i < 3 or i > 100
    ]
    texts = [(i, text.replace("snarflewit", "grobnoxious")) for i, text in texts]
    labels_df = create_local_df(
        spark, [(i, int(i < 3 or i % 5 == 0)) for i, _ in texts], LABEL_SCHEMA
    )
    scores = score_texts(
        spark,
        fit_toxicity(make_documents_df(spark, texts), labels_df),
        [generate_text(999, 40), generate_toxic_text(999)],
    )
    assert scores[0] < 0.1 and scores[1] > 0.9


def test_score_is_softmax_of_mean_vector_logits(spark, model):
    text = generate_text(7, 150) + " snarflewit"
    buckets = np.concatenate(
        [buckets for buckets, _ in hash_subwords(pa.array([text]))]
    )
    assert len(buckets) == sum(
        max(0, len(word) + 3 - size) for word in text.split() for size in range(3, 7)
    )
    bucket_to_index = {
        bucket: index for index, bucket in enumerate(model.buckets, start=1)
    }
    logits = (
        np.mean(
            [model.vectors[bucket_to_index.get(bucket, 0)] for bucket in buckets],
            axis=0,
        )
        @ model.layer
    )
    assert score_texts(spark, model, [text]) == pytest.approx(
        [1 / (1 + np.exp(logits[0] - logits[1]))]
    )


def test_null_and_empty_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text(1, 100_000)
    scores = score_texts(
        spark, model, [None, "", "?!", long_text, long_text + " snarflewit" * 4000]
    )
    assert (
        scores[0] == scores[1] == scores[2] and max(scores[:4]) < 0.1 < 0.9 < scores[4]
    )


def test_model_is_unaffected_by_duplicates_invalid_rows_and_partitioning(
    spark, model, scattered
):
    docs_df = make_documents_df(
        spark, TEXTS + TEXTS[:50] + [(None, "no id"), (300, None), (301, "no label")]
    ).repartition(5)
    labels_df = create_local_df(
        spark,
        LABEL_ROWS + [(0, 0), (5, 1), (None, 1), (300, 1), (301, None), (301, 7)],
        LABEL_SCHEMA,
    )
    with scattered():
        refitted_model = fit_toxicity(
            add_conflicting_columns(docs_df, "toxic", "draw"),
            add_conflicting_columns(labels_df, "text"),
        )
    np.testing.assert_array_equal(refitted_model.vectors, model.vectors)


def test_filtering_preserves_duplicate_rows_and_conflicting_columns(spark, model):
    column_names = ("toxicity", "row", "a.b")
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark, [(1, "fine"), (1, "fine"), (None, None), (2, "snarflewit")]
        ),
        *column_names,
    )
    assert collect_sorted_tuples(drop_toxic(docs_df, model)) == [
        (1, "fine", *column_names),
        (1, "fine", *column_names),
        (None, None, *column_names),
    ]
    assert score_toxicity(docs_df, model).columns == [
        "doc_id",
        "text",
        "row",
        "a.b",
        "toxicity",
    ]


def test_handles_empty_input_single_class_and_small_size_limits(spark):
    docs_df = make_documents_df(spark, TEXTS)
    untrained_model = fit_toxicity(docs_df, create_local_df(spark, [], LABEL_SCHEMA))
    assert score_texts(spark, untrained_model, ["snarflewit"]) == [0]
    assert score_toxicity(make_documents_df(spark, []), untrained_model).collect() == []
    assert (
        score_texts(
            spark,
            fit_toxicity(
                docs_df, create_local_df(spark, [(1, 0), (2, 0)], LABEL_SCHEMA)
            ),
            ["any"],
        )[0]
        < 0.1
    )
    capped_settings = ToxicitySettings(max_examples=200, max_entries=900)
    capped_model = fit_toxicity(
        docs_df, create_local_df(spark, LABEL_ROWS, LABEL_SCHEMA), capped_settings
    )
    assert score_texts(spark, capped_model, ["a snarflewit"])[0] > 0.9


def test_toxicity_query_is_accurate_on_held_out_documents(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    y_true, y_pred = np.array(
        [
            (labels[r.doc_id], r.predicted)
            for r in rows
            if r.held_out and r.doc_id in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.015
