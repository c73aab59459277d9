"""Tests for adapting a pretrained word model's output weights and for embedding documents with context words."""

from dataclasses import replace

import numpy as np
import pytest

from quillvec import cli
from quillvec.functions.draws import (
    bits_to_index,
    random_bits,
    initial_vector_column,
    random_bits_at,
)
from quillvec.operators.noise import (
    generate_noise_bits,
    make_noise_sampler,
    derive_token_keys,
)
from quillvec.plans import steps, training
from quillvec.plans.inputs import load_tagged_corpus, load_pretrained_model
from quillvec.session import GATHERED_TOKENS
from quillvec.settings import FROZEN_WITH_CONTEXT
from quillvec.sources.model_store import read_doc_vectors
from quillvec.sources.tables import table_path
from quillvec.training.frozen import embed_in_parts, embed_tags
from tests import brute_force, tables
from tests.comparison import assert_same_rows
from tests.test_joint_training import group_by_matrix


def compute_exclusive_noise_losses(weights, vectors, documents):
    """Return each vector's mean loss on its documents, excluding each document's words from the noise distribution."""
    index_by_word = {word: index for index, word in enumerate(weights.counts)}
    matrix = np.array([weights.outputs[word] for word in index_by_word])
    losses = []
    for vector, docs in zip(vectors, documents, strict=True):
        margins, token_losses = matrix @ vector, []
        for word_indices in (
            [index_by_word[word] for word in weights.known(doc["words"])]
            for doc in docs
        ):
            noise_weights = np.array(list(weights.counts.values())) ** 0.75
            noise_weights[word_indices] = 0
            noise_loss = (
                8
                * np.logaddexp(0, margins)
                @ noise_weights
                / max(noise_weights.sum(), 1)
            )
            token_losses += list(np.logaddexp(0, -margins[word_indices]) + noise_loss)
        losses.append(np.mean(token_losses))
    return losses


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_adapting_output_weights_reduces_loss_and_keeps_word_vectors_frozen(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    state = group_by_matrix(training.adapt_output_weights(spark, data_dir))
    pretrained = brute_force.WordModelWeights.supplied(data_dir)
    texts = brute_force.words_by_tag(data_dir)
    docs_by_tag = brute_force.group_documents_by_tag(data_dir)
    counts = brute_force.word_counts(texts.values())
    for original in tables.read(data_dir, "word_model"):
        word, output = (
            state[matrix][original["word"]] for matrix in ("word", "output")
        )
        assert word.vector == original[
            "word_vector"
        ] and word.n_tokens == output.n_tokens == counts.get(word.name, 0)
        assert output.vector != original["output_weights"] or not output.n_tokens
    n_in_vocab = {tag: len(pretrained.known(words)) for tag, words in texts.items()}
    assert {tag: row.n_tokens for tag, row in state["doc"].items()} == n_in_vocab

    adapted = brute_force.WordModelWeights(
        pretrained.counts, {word: row.vector for word, row in state["output"].items()}
    )
    vectors, docs = zip(
        *(
            (state["doc"][tag].vector, docs_by_tag[tag])
            for tag in texts
            if n_in_vocab[tag]
        )
    )
    loss = np.median(compute_exclusive_noise_losses(adapted, vectors, docs))
    assert loss < min(
        3, np.median(compute_exclusive_noise_losses(pretrained, vectors, docs))
    )
    assert (
        np.median(
            compute_exclusive_noise_losses(
                adapted, np.random.default_rng(0).permutation(vectors), docs
            )
        )
        > loss + 0.1
    )


def test_cli_embed_with_context_uses_adapted_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    pretrained_path = table_path(awkward_dir, "word_model")
    docs_path = table_path(awkward_dir, "tagged_docs")
    cli.main(
        [
            "adapt-output",
            pretrained_path,
            docs_path,
            f"{tmp_path}/model",
            "--rate",
            "0.02",
            "--epochs",
            "1",
            "--shards",
            "2",
        ]
    )
    cli.main(
        ["embed-with-context", f"{tmp_path}/model", docs_path, f"{tmp_path}/vectors"]
    )
    initial_vectors = {
        row.tag: row.vector
        for row in steps.init_doc_vectors(spark, awkward_dir).collect()
    }
    for saved_df in read_doc_vectors(spark, f"{tmp_path}/model"), spark.read.parquet(
        f"{tmp_path}/vectors"
    ):
        rows = saved_df.collect()
        assert sorted(row.tag for row in rows) == sorted(initial_vectors)
        assert all(
            (row.vector == initial_vectors[row.tag]) == (row.n_tokens == 0)
            for row in rows
        )


def test_embedding_with_context_matches_reference_loop_regardless_of_size_limits(
    spark, awkward_dir, as_if_huge, configured
):
    corpus = load_tagged_corpus(spark, awkward_dir)
    model = load_pretrained_model(spark, awkward_dir)
    settings = replace(FROZEN_WITH_CONTEXT, epochs=2)
    lexicon_head = model.lexicon.head
    rank_by_word = {
        word: rank for rank, word in enumerate(lexicon_head["word"].to_pylist())
    }
    word_vectors, outputs = (
        np.array(lexicon_head[name].to_pylist())
        for name in ("word_vector", "output_weights")
    )
    docs = sorted(
        corpus.select(random_bits(42, "noise", "doc_id"), "tag", "tokens").collect()
    )
    vectors = {
        tag: np.array(initial)
        for tag, initial in corpus.select(
            "tag", initial_vector_column("doc", "tag")
        ).collect()
    }
    for epoch in range(2):
        for seed, tag, tokens in docs:
            words = np.array(
                [
                    rank_by_word[token]
                    for token in tokens or []
                    if token in rank_by_word
                ],
                np.int64,
            )
            offsets = np.array([0, len(words)])
            keys = derive_token_keys(np.array([seed]), offsets)
            sampler = make_noise_sampler(model.noise, words, offsets, exclusive=True)
            negatives = sampler.draw(
                np.arange(len(words)), generate_noise_bits(keys, epoch, 8)
            )
            for pos, radius in enumerate(
                bits_to_index(random_bits_at(keys, epoch), 5) + 1
            ):
                context = [
                    *words[max(0, pos - radius) : pos],
                    *words[pos + 1 : pos + 1 + radius],
                ]
                predictor = vectors[tag] + (
                    word_vectors[context].mean(axis=0) if context else 0
                )
                output_rows = outputs[
                    (
                        [words[pos], *negatives[pos]]
                        if sampler.possible[pos]
                        else [words[pos]]
                    )
                ]
                errors = (np.arange(len(output_rows)) == 0) - brute_force.sigmoid(
                    output_rows @ predictor
                )
                vectors[tag] += errors @ output_rows * 0.025 / np.sqrt(epoch + 1)

    actual = embed_in_parts(corpus, model, 10**6, settings).toArrow()
    expected = [vectors[tag] for tag in actual["tag"].to_pylist()]
    np.testing.assert_allclose(actual["vector"].to_pylist(), expected, atol=1e-5)
    with as_if_huge(), configured({GATHERED_TOKENS.key: 30}):
        assert_same_rows(
            embed_tags(
                corpus, load_pretrained_model(spark, awkward_dir), settings
            ).vectors,
            actual,
            1e-6,
        )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_doc_vector_plus_context_has_lower_loss_than_either_alone(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = sorted(training.embed_with_context(spark, data_dir).collect())
    weights = brute_force.WordModelWeights.supplied(data_dir)
    texts = {
        tag: weights.known(words)
        for tag, words in brute_force.words_by_tag(data_dir).items()
    }
    docs_by_tag = brute_force.group_documents_by_tag(data_dir)
    assert [row[:3] for row in rows] == sorted(
        (tag, len(docs_by_tag[tag]), len(words)) for tag, words in texts.items()
    )

    word_vectors = {
        row["word"]: row["word_vector"] for row in tables.read(data_dir, "word_model")
    }
    vectors, words = zip(
        *((row.vector, texts[row.tag]) for row in rows if row.n_tokens)
    )
    means = np.array(
        [
            np.mean([word_vectors[word] for word in tag_words], axis=0)
            for tag_words in words
        ]
    )
    inputs = (
        means + vectors,
        vectors,
        means,
        means + np.random.default_rng(0).permutation(vectors),
    )
    combined_loss, doc_loss, context_loss, shuffled_loss = (
        np.median(weights.losses(predictors, words)) for predictors in inputs
    )
    assert combined_loss < min(3, doc_loss, context_loss, shuffled_loss - 0.1)


def test_empty_corpus_yields_no_vectors_and_leaves_model_unchanged(spark, empty_dir):
    assert training.embed_with_context(spark, empty_dir).collect() == []
    state = group_by_matrix(training.adapt_output_weights(spark, empty_dir))
    pretrained_outputs = {
        row["word"]: row["output_weights"]
        for row in tables.read(empty_dir, "word_model")
    }
    assert (
        not state["doc"]
        and {word: row.vector for word, row in state["output"].items()}
        == pretrained_outputs
    )
