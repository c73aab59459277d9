from collections import Counter

import numpy as np
import pytest

from quillvec.operators import sampling
from quillvec.operators.noise import (
    NoiseTable,
    BoundaryIndex,
    generate_noise_bits,
    make_noise_sampler,
)
from quillvec.plans import steps
from quillvec.plans.inputs import load_token_corpus, load_pretrained_lexicon
from tests import brute_force, tables
from tests.comparison import assert_same_rows


def known_words_by_document(data_dir):
    weights = brute_force.WordModelWeights.supplied(data_dir)
    return {
        doc_id: weights.known(words)
        for doc_id, words in brute_force.words_by_document(data_dir).items()
    }


def test_noise_table_intervals_are_contiguous_and_weighted_by_count():
    table = NoiseTable(np.array([10**12, 81, 16, 1]), np.array([1, 3, 500, 20_000]))
    ranks = np.arange(20_504)
    starts, widths = table.intervals(ranks)
    np.testing.assert_array_equal(starts + widths, [*starts[1:], table.length])
    np.testing.assert_array_equal(table.words_at(starts), ranks)
    np.testing.assert_array_equal(table.words_at(starts + widths - 1), ranks)
    assert widths[1] / widths[4] == pytest.approx(27 / 8, rel=1e-3)


def test_only_eligible_word_is_sampled_even_when_rare():
    table = NoiseTable(np.array([10**12, 1]), np.array([3, 1]))
    sampler = make_noise_sampler(
        table,
        np.array([0, 1, 2, 1, 3, 2, 1, 0]),
        np.array([0, 4, 4, 8]),
        exclusive=True,
    )
    assert sampler.possible.tolist() == [True] * 4 + [False] * 4
    assert (
        sampler.draw(np.arange(4), generate_noise_bits(np.arange(4), 0, 8)) == 3
    ).all()


def test_single_word_vocabulary_has_no_negative_samples():
    sampler = make_noise_sampler(
        NoiseTable(np.array([5]), np.array([1])),
        np.array([0]),
        np.array([0, 1]),
        exclusive=False,
    )
    assert not sampler.possible.any()


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", [steps.sample_negatives, steps.sample_negatives_exclusive]
)
def test_negative_samples_follow_noise_distribution_over_eligible_words(
    spark, request, query, folder
):
    data_dir = request.getfixturevalue(folder)
    model = tables.read(data_dir, "word_model")
    index_by_word = {word["word"]: index for index, word in enumerate(model)}
    index_by_id = {word["word_id"]: index for index, word in enumerate(model)}
    weights = np.array([word["word_count"] for word in model]) ** 0.75
    rows = {
        (row["doc_id"], row["pos"]): row
        for row in query(spark, data_dir).toArrow().to_pylist()
    }

    observed = np.zeros(len(model))
    n_tokens_by_excluded_set = Counter()
    for doc_id, words in known_words_by_document(data_dir).items():
        doc_word_indices = frozenset(map(index_by_word.get, words))
        for pos, word in enumerate(words):
            row = rows.pop((doc_id, pos))
            excluded = (
                doc_word_indices
                if query is steps.sample_negatives_exclusive
                else frozenset([index_by_word[word]])
            )
            negatives = [index_by_id[word_id] for word_id in row["noise_ids"]]
            assert index_by_id[row["word_id"]] == index_by_word[word]
            assert len(negatives) == (
                8 if len(excluded) < len(model) else 0
            ) and excluded.isdisjoint(negatives)
            np.add.at(observed, negatives, 1)
            n_tokens_by_excluded_set[excluded] += bool(negatives)
    assert not rows

    expected = np.zeros(len(model))
    for excluded, n_tokens in (+n_tokens_by_excluded_set).items():
        eligible_weights = weights.copy()
        eligible_weights[list(excluded)] = 0
        expected += 8 * n_tokens * eligible_weights / eligible_weights.sum()
    assert (np.abs(observed - expected) <= 5 * np.sqrt(expected) + 5).all()


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_context_windows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = known_words_by_document(data_dir)
    rows = steps.context_pairs(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (key, *token) for key in docs for token in enumerate(docs[key])
    )
    for doc_id, pos, _, radius, context in rows:
        assert (
            context
            == docs[doc_id][max(0, pos - radius) : pos]
            + docs[doc_id][pos + 1 : pos + 1 + radius]
        )
    radius_counts = Counter(row.radius for row in rows)
    assert all(
        abs(radius_counts.pop(radius, 0) - len(rows) / 5)
        <= 5 * np.sqrt(0.16 * len(rows))
        for radius in range(1, 6)
    )
    assert not radius_counts


@pytest.mark.parametrize("exclusive", [False, True])
def test_sampling_is_independent_of_partitioning_and_size_limits(
    spark, awkward_dir, as_if_huge, exclusive
):
    def draw_samples(docs_df):
        return sampling.sample_noise_words(
            docs_df, load_pretrained_lexicon(spark, awkward_dir, "word_id"), exclusive
        ).toArrow()

    expected = draw_samples(load_token_corpus(spark, awkward_dir))
    with as_if_huge(broadcast_bytes=300):
        assert_same_rows(
            draw_samples(load_token_corpus(spark, awkward_dir).repartition(3)), expected
        )


@pytest.mark.parametrize(
    "seams", [[], [0, 0], [5000], [0, 17, 17, 18, 1024, 4999, 5000]]
)
def test_boundary_index_matches_binary_search(seams):
    seams = np.array(seams, np.int64)
    points = np.arange(5001).reshape(3, -1)
    np.testing.assert_array_equal(
        BoundaryIndex(seams, 5000).up_to(points),
        seams.searchsorted(points, side="right"),
    )
