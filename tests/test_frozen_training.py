from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillvec.functions.draws import random_bits, initial_vector_column
from quillvec.operators.lexicon import WordModel
from quillvec.operators.noise import (
    generate_noise_bits,
    make_noise_sampler,
    derive_token_keys,
)
from quillvec.operators.vocabulary import with_initial_weights
from quillvec.plans import steps, training
from quillvec.plans.inputs import (
    load_token_corpus,
    load_tagged_corpus,
    load_pretrained_model,
)
from quillvec.session import GATHERED_TOKENS
from quillvec.settings import FROZEN
from quillvec.training.frozen import embed_in_parts, embed_rows, embed_tags
from tests import brute_force
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("exclusive", [False, True])
def test_vectors_and_losses_match_per_token_sgd(spark, awkward_dir, exclusive):
    model = load_pretrained_model(spark, awkward_dir)
    docs_df = load_token_corpus(spark, awkward_dir)
    settings = replace(FROZEN, epochs=3, exclusive_noise=exclusive)
    word_to_rank = {
        word: rank for rank, word in enumerate(model.lexicon.head["word"].to_pylist())
    }
    weights = np.array(model.lexicon.head["output_weights"].to_pylist())
    vectors_by_doc_id = {
        row.doc_id: row.vector
        for row in embed_rows(docs_df, ["doc_id"], model, settings).collect()
    }
    result = embed_tags(docs_df, model, settings)

    losses = [[], [], []]
    seeded_df = docs_df.select(
        "*", random_bits(42, "noise", "doc_id"), initial_vector_column("doc", "doc_id")
    )
    for doc_id, tokens, seed, initial_vector in seeded_df.collect():
        words = np.array(
            [word_to_rank[token] for token in tokens or [] if token in word_to_rank],
            dtype=np.int64,
        )
        offsets = np.array([0, len(words)])
        vector = np.array(initial_vector)
        sampler = make_noise_sampler(model.noise, words, offsets, exclusive)
        for epoch in range(3):
            noise_samples = sampler.draw(
                np.arange(len(words)),
                generate_noise_bits(
                    derive_token_keys(np.array([seed]), offsets), epoch, 8
                ),
            )
            for word, noise_words, has_noise in zip(
                words, noise_samples, sampler.possible
            ):
                weight_rows = weights[[word, *noise_words] if has_noise else [word]]
                errors = (np.arange(len(weight_rows)) == 0) - brute_force.sigmoid(
                    weight_rows @ vector
                )
                losses[epoch].append(-np.log(1 - np.abs(errors)).sum())
                vector += errors @ weight_rows * 0.025 / np.sqrt(epoch + 1)
        np.testing.assert_allclose(vectors_by_doc_id[doc_id], vector, atol=1e-5)

    assert {
        row.tag: row.vector for row in result.vectors.collect()
    } == vectors_by_doc_id
    reported_losses = [row.mean_loss for row in sorted(result.progress.collect())]
    np.testing.assert_allclose(reported_losses, np.mean(losses, axis=1), rtol=1e-5)


def test_vectors_are_independent_of_other_tags_partitioning_and_size_limits(
    spark, awkward_dir, as_if_huge, configured
):
    docs_df = load_tagged_corpus(spark, awkward_dir)
    settings = replace(FROZEN, epochs=2)
    tag_filter = F.length("tag") != 2
    expected = (
        embed_tags(docs_df, load_pretrained_model(spark, awkward_dir), settings)
        .vectors.filter(tag_filter)
        .toArrow()
    )
    with as_if_huge(), configured({GATHERED_TOKENS.key: 30}):
        model = load_pretrained_model(spark, awkward_dir)
        assert_same_rows(
            embed_tags(
                docs_df.filter(tag_filter).repartition(5), model, settings
            ).vectors,
            expected,
            tolerance=0,
        )
        assert model.lexicon.tail is not None


@pytest.mark.parametrize("gathered_tokens", [1000, 10**6], ids=["streamed", "gathered"])
def test_tag_with_over_20k_tokens_matches_per_token_sgd(
    spark, medium_dir, configured, gathered_tokens
):
    model = load_pretrained_model(spark, medium_dir)
    docs_df = load_token_corpus(spark, medium_dir).withColumn("tag", F.lit("hot"))
    with configured(
        {
            GATHERED_TOKENS.key: gathered_tokens,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 300,
        }
    ):
        (row,) = embed_tags(docs_df, model, replace(FROZEN, epochs=2)).vectors.collect()

    word_to_rank = {
        word: rank for rank, word in enumerate(model.lexicon.head["word"].to_pylist())
    }
    weights = np.array(model.lexicon.head["output_weights"].to_pylist())
    seeds, texts = zip(
        *sorted(docs_df.select(random_bits(42, "noise", "doc_id"), "tokens").collect())
    )
    texts = [
        [word_to_rank[token] for token in text or [] if token in word_to_rank]
        for text in texts
    ]
    words = np.array([word for text in texts for word in text])
    offsets = np.cumsum([0, *map(len, texts)])
    vector = np.array(docs_df.select(initial_vector_column("doc", "tag")).first()[0])
    for epoch in range(2):
        noise_bits = generate_noise_bits(
            derive_token_keys(np.array(seeds), offsets), epoch, 8
        )
        for word, noise_words in zip(
            words,
            make_noise_sampler(model.noise, words, offsets, False).draw(
                np.arange(len(words)), noise_bits
            ),
        ):
            weight_rows = weights[[word, *noise_words]]
            vector += (
                ((np.arange(9) == 0) - brute_force.sigmoid(weight_rows @ vector))
                @ weight_rows
                * 0.025
                / np.sqrt(epoch + 1)
            )
    assert (row.n_docs, row.n_tokens, row.n_noise) == (
        len(texts),
        len(words),
        8 * len(words),
    ) and len(words) > 20_000
    np.testing.assert_allclose(row.vector, vector, atol=1e-4)


def test_reported_shards_match_partition_ids(spark, small_dir):
    result = embed_tags(
        load_tagged_corpus(spark, small_dir),
        load_pretrained_model(spark, small_dir),
        replace(FROZEN, shards=3),
    )
    assert set(result.tags.select("shard", F.spark_partition_id()).collect()) == {
        (0, 0),
        (1, 1),
        (2, 2),
    }


def test_hot_tag_can_be_trained_in_parts_and_averaged(spark, medium_dir):
    texts = brute_force.words_by_document(medium_dir)
    weights = brute_force.WordModelWeights.supplied(medium_dir)
    docs_df = load_token_corpus(spark, medium_dir).withColumn("tag", F.lit("hot"))
    (row,) = embed_in_parts(
        docs_df,
        load_pretrained_model(spark, medium_dir),
        2048,
        replace(FROZEN, epochs=2),
    ).collect()
    words = [word for text in texts.values() for word in weights.known(text)]
    assert (row.n_docs, row.n_tokens, row.n_noise) == (
        len(texts),
        len(words),
        8 * len(words),
    )
    assert weights.losses([row.vector], [words])[0] < 3.2


def test_embed_rows_preserves_conflicting_columns(spark, awkward_dir):
    input_df = load_token_corpus(spark, awkward_dir).selectExpr(
        "string(doc_id) AS seeds", "timestamp_seconds(9) AS start", "tokens"
    )
    embedded_df = embed_rows(
        input_df,
        ["seeds"],
        load_pretrained_model(spark, awkward_dir),
        replace(FROZEN, epochs=1),
    )
    assert_same_rows(embedded_df.drop("n_tokens", "vector"), input_df.drop("tokens"))


def test_rejects_untrained_model(spark, awkward_dir):
    untrained_model = WordModel(
        with_initial_weights(load_pretrained_model(spark, awkward_dir).words)
    )
    with pytest.raises(ValueError, match="untrained"):
        embed_tags(load_tagged_corpus(spark, awkward_dir), untrained_model)


def test_empty_tags_keep_initial_vector_and_full_vocabulary_tags_get_no_noise(
    spark, awkward_dir
):
    rows_by_tag = {
        row.tag: row
        for row in training.train_frozen_exclusive(spark, awkward_dir).collect()
    }
    initial_vectors = {
        row.tag: row.vector
        for row in steps.init_doc_vectors(spark, awkward_dir).collect()
    }
    assert rows_by_tag.keys() == initial_vectors.keys()
    assert (
        rows_by_tag["no words"].vector == initial_vectors["no words"]
        and rows_by_tag["glossary"].vector != initial_vectors["glossary"]
    )
    assert all(
        row.n_noise == (0 if tag == "glossary" else 8 * row.n_tokens)
        for tag, row in rows_by_tag.items()
    )


def sentences_by_key(data_dir):
    return {
        (line["line_id"], position): brute_force.cleaned(sentence).split()
        for line in brute_force.read_distinct_lines(data_dir)
        for position, sentence in enumerate(brute_force.sentences(line["text"]))
    }


def words_by_film(data_dir):
    film_words = {}
    for line in brute_force.read_distinct_lines(data_dir):
        if line["film_id"] is not None:
            film_words.setdefault(line["film_id"], []).extend(
                brute_force.document_tokens(line["text"])
            )
    return film_words


@pytest.mark.parametrize(
    ("query", "texts_of"),
    [
        (training.train_frozen, brute_force.words_by_tag),
        (training.train_frozen_exclusive, brute_force.words_by_tag),
        (training.embed_films, words_by_film),
    ],
)
def test_vectors_predict_their_own_words(spark, medium_dir, query, texts_of):
    rows = query(spark, medium_dir).collect()
    texts = texts_of(medium_dir)
    weights = brute_force.WordModelWeights.supplied(medium_dir)
    expected_token_counts = [
        (key, len(weights.known(words))) for key, words in texts.items()
    ]
    assert sorted((row[0], row.n_tokens) for row in rows) == sorted(
        expected_token_counts
    )
    weights.assert_learned(
        {row[0]: row.vector for row in rows}, texts, below=3.2, rise=0.1
    )


def test_embeds_every_sentence_with_an_in_vocabulary_word(spark, small_dir):
    texts = sentences_by_key(small_dir)
    weights = brute_force.WordModelWeights.supplied(small_dir)
    rows = training.embed_sentences(spark, small_dir).collect()
    expected = [
        (*key, len(weights.known(words)))
        for key, words in texts.items()
        if weights.known(words)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    weights.assert_learned(
        {row[:2]: row.vector for row in rows}, texts, below=3.3, rise=0.05
    )


def test_training_stats_count_every_document_once_per_epoch(spark, small_dir):
    rows = sorted(training.training_stats(spark, small_dir).collect())
    n_docs = sum(map(len, brute_force.group_documents_by_tag(small_dir).values()))
    filter_known_words = brute_force.WordModelWeights.supplied(small_dir).known
    n_tokens = sum(
        len(filter_known_words(words))
        for words in brute_force.words_by_tag(small_dir).values()
    )
    assert [row[:5] for row in rows] == [
        (epoch, 0.025 / np.sqrt(epoch + 1), 5, n_docs, n_tokens) for epoch in range(10)
    ]
    assert 0 < rows[-1].mean_loss < rows[0].mean_loss < 6.24


def test_training_stats_handle_empty_input(spark, empty_dir):
    assert [row[2:] for row in training.training_stats(spark, empty_dir).collect()] == [
        (0, 0, 0, None)
    ] * 10
