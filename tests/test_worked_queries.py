"""Test named queries against hand-computed results on small synthetic tables."""

import math

import pytest

from quillvec.plans import (
    classification,
    exploration,
    steps,
    storage,
    text,
    training,
    vocabulary,
)
from tests import tables

DAY = tables.timestamp_for_day(0)


def vector(*values):
    return [*map(float, values), *[0.0] * (100 - len(values))]


def make_review_line(line_id, folder, film_id, review_text):
    return line_id, folder, "file", line_id, film_id, review_text, DAY, DAY


def entries(*pairs):
    return [{"tag": tag, "slot": slot} for tag, slot in pairs]


ROWS = {
    "word_model": [
        ("up", 0, 9, vector(2, 0), vector(0, 1)),
        ("down", 1, 4, vector(0, 4), vector(0, -1)),
    ],
    "linear_models": [(1, vector(1))],
    # Tags a-d have margins 2, 2, 0 and -1, and labels 1, 0, 1 and 0.
    "saved_vectors": [
        (tag, values, DAY)
        for tag, values in zip(
            "abcdx",
            [vector(2), vector(2), vector(0, 3), vector(-1), [1.0]],
            strict=True,
        )
    ],
    "tag_labels": [
        *(
            (tag, label, DAY)
            for tag, label in zip("aabcdx", [0.0, 1.0, 1.0, 1.0, 0.0, 1.0], strict=True)
        ),
        ("b", 0.0, tables.timestamp_for_day(1)),
        ("c", 0.5, tables.timestamp_for_day(1)),
    ],
    "probe_vectors": [(1, vector(5)), (2, vector())],
    "tagged_docs": [
        (1, ["t", "u"], ["up", "up", None, "odd"], DAY),
        (2, ["t"], ["up", "down"], DAY),
        (3, [None, "t"], ["odd"], DAY),
        (4, ["T"], None, DAY),
    ],
    "review_lines": [
        *[make_review_line(1, "positive", 7, "Up up up. Up up zz")] * 2,
        make_review_line(2, "negative", 7, "yy"),
        make_review_line(3, "negative", 8, None),
        make_review_line(4, "unsorted", None, "down"),
    ],
    "documents": [(1, "b a " * 5), (2, "C c c c c c rare rare rare rare"), (3, None)],
    "vector_blocks": [
        (1, entries(("t", 0)), [vector(9)], DAY),
        *[
            (
                2,
                entries(("t", 1), ("t", 1), ("u", 0), (None, 1), ("v", 2)),
                [[1.0], vector(1)],
                tables.timestamp_for_day(1),
            )
        ]
        * 2,
        (3, entries(("t", 0), ("w", -1)), [vector(3)], tables.timestamp_for_day(1)),
    ],
    "training_samples": [
        (1, 0, 3, "a", "up", ["down", "odd", "down"]),
        (2, 0, 0, "x", "up", None),
    ],
}
SCORE_BY_MARGIN = {
    margin: pytest.approx(1 / (1 + math.exp(-margin))) for margin in range(-3, 4)
}
EXPECTED = {
    classification.predict_labels: [
        (1, tag, SCORE_BY_MARGIN[m], m > 0) for tag, m in zip("abcd", (2, 2, 0, -1))
    ],
    classification.classifier_auc: [(1, 2, 2, 2.5 / 4)],
    classification.worst_errors: [(1, "fn", 1, "c", 0), (1, "fp", 1, "b", 2)],
    classification.threshold_sweep: [
        *((1, threshold_pct, 2, 2, 0, 0, 0.5, 1, 0) for threshold_pct in range(1, 27)),
        *(
            (1, threshold_pct, 2, 1, 0, 1, 0.25, 0.5, 0)
            for threshold_pct in range(27, 50)
        ),
        *(
            (1, threshold_pct, 1, 1, 1, 1, 0.5, 0.5, 0.5)
            for threshold_pct in range(50, 89)
        ),
        *(
            (1, threshold_pct, 0, 0, 2, 2, 0.5, 0, 1)
            for threshold_pct in range(89, 100)
        ),
    ],
    vocabulary.min_count_sweep: [
        (1, 3, 6, 1, 2400),
        (2, 2, 5, 1, 1600),
        *((min_count, 0, 0, 4, 0) for min_count in (5, 10, 20, 50, 100)),
    ],
    vocabulary.vocab_coverage: [
        (7, 2, 1, 7, 5, 2, "yy", 5 / 7),
        (8, 1, 1, 0, 0, 0, None, None),
    ],
    vocabulary.build_vocab_capped: [
        ("a", 1, 5, 0.55),
        ("b", 2, 5, 0.8),
        ("c", 0, 6, 0.3),
    ],
    text.corpus_stats: [(3, 1, 1, 4, 7, 3, 1, 5)],
    text.tag_documents: [
        (1, "t", ["up", "up", "odd"], 2),
        (2, "t", ["up", "down"], 2),
        (4, "T", [], 1),
    ],
    storage.doc_vector_table: [
        (1, "t", 0, vector(9)),
        (2, "t", 1, vector(1)),
        (3, "t", 0, vector(3)),
    ],
    storage.merge_shared_tag_vectors: [("t", 2, vector(2), 1)],
    storage.export_model_state: [
        *(("doc", tag, None, values) for tag, values, _ in ROWS["saved_vectors"][:4]),
        ("output", "down", 1, vector(0, -1)),
        ("output", "up", 0, vector(0, 1)),
        ("word", "down", 1, vector(0, 4)),
        ("word", "up", 0, vector(2, 0)),
    ],
    steps.sum_pair_updates: [
        ("doc", "a", 3, pytest.approx(vector(0, 3 * 0.00625))),
        ("output", "down", 2, pytest.approx(vector(-4 * 0.00625))),
        ("output", "up", 1, pytest.approx(vector(2 * 0.00625))),
    ],
    training.mean_word_vectors: [("T", 0, None), ("t", 4, vector(1.5, 1))],
    exploration.similar_documents: [
        (1, 1, "a", 1),
        (1, 2, "b", 1),
        (1, 3, "c", 0),
        (1, 4, "d", -1),
    ],
    exploration.predicted_words: [
        *(
            (tag, rank, word, 0.5)
            for tag in "ab"
            for rank, word in ((1, "down"), (2, "up"))
        ),
        ("c", 1, "up", SCORE_BY_MARGIN[3]),
        ("c", 2, "down", SCORE_BY_MARGIN[-3]),
        ("d", 1, "down", 0.5),
        ("d", 2, "up", 0.5),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("worked"), ROWS)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, worked_dir, query):
    assert sorted(map(tuple, query(spark, worked_dir).collect())) == EXPECTED[query]


def test_auc_and_fnr_are_null_without_positives_and_error_ties_break_by_tag(
    spark, tmp_path
):
    data_dir = tables.write_tables(
        tmp_path, ROWS | {"tag_labels": [(tag, 0.0, DAY) for tag in "dba"]}
    )
    assert classification.classifier_auc(spark, data_dir).collect() == [(1, 0, 3, None)]
    metrics_df = classification.threshold_sweep(spark, data_dir).filter(
        "threshold_pct = 50"
    )
    assert metrics_df.collect() == [(1, 50, 0, 2, 0, 1, 2 / 3, 2 / 3, None)]
    misclassified_rows = classification.worst_errors(spark, data_dir).collect()
    assert sorted(misclassified_rows) == [(1, "fp", 1, "a", 2), (1, "fp", 2, "b", 2)]
