from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quillvec.functions.draws import bits_to_index, random_bits_at
from quillvec.operators.noise import generate_noise_bits, derive_token_keys
from quillvec.plans import training
from quillvec.settings import JOINT, TrainingSettings
from quillvec.training import epochs
from quillvec.training.documents import CachedShards
from quillvec.training.shard import RUN_TOKENS, RUNS, MiniBatch
from tests import brute_force, tables
from tests.comparison import assert_same_rows

SHORT_RUN_SETTINGS = replace(JOINT, epochs=2, shards=3)


def group_by_matrix(df):
    matrices = {"doc": {}, "word": {}, "output": {}}
    for row in df.collect():
        assert row.name not in matrices[row.matrix] and brute_force.is_valid_vector(
            row.vector
        )
        matrices[row.matrix][row.name] = row
    return matrices


def assert_same_result(actual, expected, tolerance):
    assert_same_rows(actual.vectors, expected.vectors, tolerance)
    assert_same_rows(actual.model.words, expected.model.words, tolerance)


def test_small_update_matches_finite_difference_gradient():
    rng = np.random.default_rng(1)
    before = [rng.normal(size=(3, 4)), rng.normal(size=(5, 4))]
    batch = MiniBatch(
        np.arange(3),
        np.arange(5),
        rng.integers(16, size=12),
        rng.integers(16, size=(12, 2)),
    )
    positive_weights, negative_weights = (
        np.bincount(cells.ravel(), minlength=16)[:15].reshape(3, 5) * 0.01
        for cells in batch[2:]
    )

    def loss(inputs, outputs):
        return (
            positive_weights * np.logaddexp(0, -inputs @ outputs.T)
            + negative_weights * np.logaddexp(0, inputs @ outputs.T)
        ).sum()

    after = [matrix.copy() for matrix in before]
    losses = np.zeros(3)
    batch.train(*after, 0.01, losses, first_doc=0)
    assert losses.sum() * 0.01 == pytest.approx(loss(*before))
    for i, matrix in enumerate(before):
        for cell in np.ndindex(matrix.shape):
            perturbed = [weights.copy() for weights in before]
            perturbed[i][cell] += 1e-7
            assert after[i][cell] - matrix[cell] == pytest.approx(
                (loss(*before) - loss(*perturbed)) / 1e-7, abs=1e-6
            )


def test_overshooting_batch_updates_sequentially_at_full_learning_rate():
    inputs = np.array([[30.0, 0], [0, 30.0]])
    outputs = np.zeros((1, 2))
    MiniBatch(np.arange(2), np.arange(1), np.array([0, 0, 1]), np.full(3, 2)).train(
        inputs, outputs, 0.025, np.zeros(2), 0
    )
    # The first and third pairs each update the output by 0.025 * 0.5 * 30. The second has a near-zero gradient.
    np.testing.assert_allclose(outputs, [[0.375, 0.375]], atol=1e-4)


def train_shard_reference(docs, model, word_vectors, outputs, rate, learn_docs=True):
    """Run one pair-by-pair training pass, applying updates after each batch, and return the vectors by tag."""
    rank_by_word = {
        word: rank for rank, word in enumerate(model.lexicon.head["word"].to_pylist())
    }
    vectors = {doc.tag: np.array(doc.start) for doc in docs}
    tokens = []
    for doc in docs:
        words = [
            rank_by_word[token] for token in doc.tokens or [] if token in rank_by_word
        ]
        keys = derive_token_keys(np.array([doc.seed]), np.array([0, len(words)]))
        for pos, radius in enumerate(bits_to_index(random_bits_at(keys, 0), 5) + 1):
            context = (
                words[max(0, pos - radius) : pos] + words[pos + 1 : pos + 1 + radius]
            )
            negatives = model.noise.words_at(
                bits_to_index(
                    generate_noise_bits(keys[pos : pos + 1], 0, 8), model.noise.length
                )
            )[0]
            tokens.append(
                (
                    words[pos],
                    [vectors[doc.tag]] * learn_docs
                    + [word_vectors[word] for word in context],
                    negatives,
                )
            )

    run_length = -(-len(tokens) // (RUNS * RUN_TOKENS)) * RUN_TOKENS
    for start in range(0, run_length, RUN_TOKENS):
        updates = []
        for offset in range(start, start + RUN_TOKENS):
            for word, predictors, _ in tokens[offset::run_length]:
                for vector, (label, target) in product(
                    predictors, zip([1] + [0] * 8, [word, *tokens[offset][2]])
                ):
                    error = (
                        label - brute_force.sigmoid(vector @ outputs[target])
                    ) * rate
                    updates += [
                        (vector, error * outputs[target]),
                        (outputs[target], error * vector),
                    ]
        for row, delta in updates:
            row += delta
    return vectors


@pytest.mark.parametrize("unite_in_place", [True, False])
def test_joined_rows_are_colocated_without_reshuffling_cached_shards(
    spark, configured, unite_in_place
):
    df = spark.range(200).selectExpr("int(id % 10) AS shard", "id")
    with configured({"spark.sql.unionOutputPartitioning": unite_in_place}):
        cached_shards = CachedShards(df, 5)
        combined_df = cached_shards.joined_by(df.selectExpr("shard", "id AS visitor"))
        combined_df = combined_df.mapInArrow(
            lambda batches: batches, combined_df.schema
        )
        plan = combined_df._jdf.queryExecution().executedPlan().toString()
        counts = sorted(
            combined_df.groupBy("shard", F.spark_partition_id()).count().collect()
        )
        cached_shards.release()
    assert counts == [(shard, shard % 5, 40) for shard in range(10)]
    assert ("Exchange" not in plan.partition("Union")[0]) == unite_in_place


@pytest.mark.parametrize(
    ("query", "texts_of", "bound"),
    [
        (training.train_joint, brute_force.words_by_tag, 3.2),
        (training.train_docs_and_output, brute_force.words_by_tag, 3.6),
        (training.embed_corpus_pretrained, brute_force.words_by_document, 3.4),
    ],
)
def test_training_from_scratch_learns(spark, medium_dir, query, texts_of, bound):
    texts = {str(key): words for key, words in texts_of(medium_dir).items()}
    counts = brute_force.word_counts(texts.values(), 5)
    state = group_by_matrix(query(spark, medium_dir))
    assert {name: row.n_tokens for name, row in state["output"].items()} == counts
    assert state["word"].keys() == (
        set() if query is training.train_docs_and_output else counts.keys()
    )

    weights = brute_force.WordModelWeights(
        counts, {name: row.vector for name, row in state["output"].items()}
    )
    n_in_vocab = {name: len(weights.known(words)) for name, words in texts.items()}
    assert {name: row.n_tokens for name, row in state["doc"].items()} == n_in_vocab
    weights.assert_learned(
        {name: row.vector for name, row in state["doc"].items()},
        texts,
        bound,
        rise=0.01,
    )
    assert all(
        np.abs(row.vector).max() <= 0.005
        for row in state["doc"].values()
        if row.n_tokens == 0
    )


def test_word_vectors_predict_adjacent_words(spark, medium_dir):
    rows = training.train_word_vectors(spark, medium_dir).collect()
    texts = brute_force.words_by_document(medium_dir).values()
    weights = brute_force.WordModelWeights.of(rows)
    assert weights.counts == brute_force.word_counts(texts, 5)
    neighbours = {row.word: [] for row in rows}
    for left, right in (
        pair for words in texts for pair in pairwise(weights.known(words))
    ):
        neighbours[left].append(right)
        neighbours[right].append(left)

    def mean_loss(vectors):
        contexts = list(neighbours.values())
        return np.average(
            weights.losses(vectors, contexts), weights=list(map(len, contexts))
        )

    vectors = np.array([row.word_vector for row in rows])
    assert mean_loss(vectors) < min(
        3.4, mean_loss(np.random.default_rng(0).permutation(vectors))
    )


def test_fine_tuning_updates_only_word_vectors_seen_in_context(spark, small_dir):
    texts = brute_force.words_by_tag(small_dir)
    state = group_by_matrix(training.fine_tune_word_model(spark, small_dir))
    counts = brute_force.word_counts(texts.values())
    weights = brute_force.WordModelWeights.supplied(small_dir)
    docs = (
        weights.known(doc["words"])
        for docs in brute_force.group_documents_by_tag(small_dir).values()
        for doc in docs
    )
    words_with_context = {word for words in docs if len(words) > 1 for word in words}
    for original in tables.read(small_dir, "word_model"):
        updated = state["word"][original["word"]]
        assert updated.n_tokens == counts.get(updated.name, 0)
        assert (updated.vector != original["word_vector"]) == (
            updated.name in words_with_context
        )
    weights.outputs = {name: row.vector for name, row in state["output"].items()}
    weights.assert_learned(
        {name: row.vector for name, row in state["doc"].items()},
        texts,
        below=3.3,
        rise=0.05,
    )


def test_joint_training_stats_report_corpus_counts_and_decreasing_loss(
    spark, small_dir
):
    rows = sorted(training.joint_training_stats(spark, small_dir).collect())
    n_docs = sum(map(len, brute_force.group_documents_by_tag(small_dir).values()))
    n_tokens = sum(
        brute_force.word_counts(
            brute_force.words_by_tag(small_dir).values(), 5
        ).values()
    )
    assert [row[:5] for row in rows] == [
        (k, 0.025 / np.sqrt(k + 1), 5, n_docs, n_tokens) for k in range(4)
    ]
    assert all(
        earlier > later
        for earlier, later in pairwise(
            [9 * np.log(2), *(row.mean_loss for row in rows)]
        )
    )


@pytest.mark.parametrize("wrong", [{"epochs": 0}, {"rate": -0.1}, {"shards": 0}])
def test_rejects_non_positive_settings(wrong):
    with pytest.raises(ValueError, match="must be positive"):
        TrainingSettings(**wrong)


def test_resumed_run_matches_uninterrupted_run(spark, small_dir):
    rows = training.resume_training(spark, small_dir).collect()
    assert {row.epochs_after_restart for row in rows} == {2}
    assert all(row.vector == row.straight_vector for row in rows)
