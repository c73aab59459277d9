"""Test vocabulary, sampling and training operators against hand-computed results."""

import math

import pytest

from quillvec.operators import samples, sampling, vocabulary
from quillvec.operators.lexicon import WordModel, encode, build_lexicon
from quillvec.session import create_local_df
from quillvec.settings import ModelSettings
from quillvec.sources.tables import SCHEMAS
from quillvec.training.replay import replay_frozen, replay_sharded


@pytest.fixture
def model(spark):
    rows = [("up", 0, 81, [1, 1], [0, 1]), ("down", 1, 16, [1, 1], [0, -1])]
    return WordModel(
        create_local_df(spark, rows, SCHEMAS["word_model"]),
        ModelSettings(vector_size=2),
    )


def make_corpus_df(spark, *texts):
    rows = [(doc_id, "tag", text.split()) for doc_id, text in enumerate(texts)]
    return create_local_df(
        spark, rows, "doc_id bigint, tag string, tokens array<string>"
    )


def make_tag_vector_df(spark, vector):
    return create_local_df(spark, [("tag", vector)], "tag string, vector array<float>")


def test_encoding_drops_rare_words_but_preserves_documents(spark):
    corpus = make_corpus_df(spark, "aa bb aa", "bb cc aa", "dd", "")
    vocab_df = vocabulary.build_vocabulary(corpus, min_count=2)
    assert sorted(vocab_df.collect()) == [("aa", 0, 3), ("bb", 1, 2)]
    encoded_df = encode(corpus, ["doc_id"], build_lexicon(vocab_df), "word_id")
    assert [row.tokens for row in sorted(encoded_df.collect())] == [
        [0, 1, 0],
        [1, 0],
        [],
        [],
    ]


def test_window_size_one_pairs_adjacent_words_in_both_directions(spark):
    corpus = make_corpus_df(spark, "one two three four five six one seven eight")
    pairs = sampling.count_context_pairs(
        corpus, build_lexicon(vocabulary.count_words(corpus)), window_size=1
    ).collect()
    assert len(pairs) == 16
    assert {row.context_word for row in pairs if row.word == "one"} == {
        "two",
        "six",
        "seven",
    }


def test_noise_distribution_uses_three_quarter_power_of_counts(spark):
    counts_df = create_local_df(
        spark, [("c", 1), ("a", 81), ("b", 16)], "word string, word_count bigint"
    )
    rows = sorted(vocabulary.compute_noise_intervals(counts_df).collect())
    assert [(row.cum_lo, row.cum_hi) for row in rows] == [
        (0, 27 / 36),
        (27 / 36, 35 / 36),
        (35 / 36, 1),
    ]


def test_training_step_computes_gradients_from_pre_update_weights(spark, model):
    sample_df = create_local_df(
        spark,
        [(1, 0, 0, "tag", "up", ["unknown", "down"])],
        SCHEMAS["training_samples"],
    )
    vectors_df = make_tag_vector_df(spark, [1, 0])
    scores_df = samples.compute_pair_scores(
        sample_df, vectors_df, model.lexicon, start_rate=0.1
    )
    assert sorted(scores_df.collect()) == [
        (1, 0, "up", 1, 0.5, 0.05),
        (1, 2, "down", 0, 0.5, -0.05),
    ]
    assert replay_frozen(
        sample_df, vectors_df, model.lexicon, start_rate=0.1
    ).collect() == [("tag", 1, [1, 0.1])]
    weights_df = replay_sharded(sample_df, vectors_df, model, start_rate=0.1)
    assert sorted(weights_df.collect()) == [
        ("down", 1, [-0.05, -1]),
        ("up", 1, [0.05, 1]),
    ]
