"""Tests that long chunks trained without word vectors run in vectorized lanes and still update every pair."""

import numpy as np
import pyarrow as pa
import pytest

from quillvec.functions.batches import (
    from_matrix,
    from_ragged,
    lengths_to_offsets,
    parent_indices,
)
from quillvec.operators.noise import NoiseTable, generate_noise_bits, make_noise_sampler
from quillvec.settings import DOCS_AND_OUTPUT, ModelSettings
from quillvec.training import lanes, shard
from quillvec.training.epochs import ShardChunk
from quillvec.training.lanes import assign_tokens_to_lanes, train_lanes
from quillvec.training.shard import MiniBatch, NegativeSamplingPass
from tests import brute_force

N_WORDS, SIZE = 40, 10
NOISE_TABLE = NoiseTable(np.array([5]), np.array([N_WORDS]))


def train_chunk(lengths):
    """Train a chunk with one tag per document; return its tokens, the weights before and after, and the pass metrics."""
    rng = np.random.default_rng(0)
    ids = np.arange(len(lengths))
    documents = from_ragged(
        rng.integers(N_WORDS, size=sum(lengths)), lengths_to_offsets(lengths)
    )
    tokens = ShardChunk(
        pa.record_batch({"tag": ids, "seed": ids, "tokens": documents})
    ).tokens
    before = [
        rng.normal(0, 0.2, (n_rows, SIZE)).astype("f")
        for n_rows in (N_WORDS + len(ids), N_WORDS)
    ]
    after = [matrix.copy() for matrix in before]
    entries = pa.record_batch(
        {"rank": np.arange(N_WORDS), "output_weights": from_matrix(before[1])}
    )
    shard_pass = NegativeSamplingPass(
        NOISE_TABLE, ModelSettings(SIZE), DOCS_AND_OUTPUT, True, 0
    )
    return (
        tokens,
        before,
        after,
        shard_pass.run(tokens, entries, *after, np.zeros(N_WORDS, bool)),
    )


@pytest.mark.parametrize(
    "lengths", [[], [0, 0], [5000], [3, 0, 700, 5000, 41] * 9, [7] * 3000]
)
def test_each_token_is_assigned_once_and_tags_are_unique_per_step(lengths):
    offsets = lengths_to_offsets(lengths)
    lane_blocks, remaining_tokens = assign_tokens_to_lanes(offsets)
    steps = [step for block in lane_blocks for step in block]
    np.testing.assert_array_equal(
        np.sort(np.concatenate([*steps, remaining_tokens])), np.arange(offsets[-1])
    )
    tag_by_token = parent_indices(offsets)
    assert all(len(set(tag_by_token[step])) == len(step) for step in steps)


def test_lane_training_matches_reference_loop(monkeypatch):
    monkeypatch.setattr(shard, "LANE_CHUNK_TOKENS", 0)
    # The first document contains the entire vocabulary, so it has no negative samples.
    tokens, before, after, (losses, n_noise) = train_chunk([400, 0] + [8] * 200)
    sampler = make_noise_sampler(NOISE_TABLE, tokens.words, tokens.doc_offsets, True)
    samples = sampler.draw(np.arange(2000), generate_noise_bits(tokens.keys, 0, 8))
    tag_by_token = parent_indices(tokens.tag_offsets)
    (inputs, outputs), expected_losses = (
        matrix.astype(float) for matrix in before
    ), np.zeros(202)
    for step in range(400):
        updates = []
        for token in range(step, 2000, 400):
            vector = inputs[N_WORDS + tag_by_token[token]]
            negatives = samples[token] if sampler.possible[token] else []
            for label, word in zip([1] + [0] * 8, [tokens.words[token], *negatives]):
                error = label - brute_force.sigmoid(vector @ outputs[word])
                expected_losses[tag_by_token[token]] -= np.log(1 - abs(error))
                updates += [
                    (vector, 0.025 * error * outputs[word]),
                    (outputs[word], 0.025 * error * vector),
                ]
        for row, delta in updates:
            row += delta
    np.testing.assert_allclose(
        np.vstack(after), np.vstack([inputs, outputs]), atol=1e-5
    )
    np.testing.assert_allclose(losses, expected_losses, rtol=1e-5)
    assert n_noise.tolist() == [0, 0] + [64] * 200


def test_long_chunk_uses_mini_batches_only_for_long_tags(monkeypatch):
    calls, original_train = [], MiniBatch.train
    monkeypatch.setattr(
        MiniBatch, "train", lambda *args: calls.append(1) or original_train(*args)
    )
    _, _, after, (losses, n_noise) = train_chunk(
        [lanes.MAX_TAG_TOKENS + 1] + [20] * 7000
    )
    assert 0 < len(calls) < 600
    assert (
        (losses > 0).all()
        and n_noise.tolist() == [0] + [160] * 7000
        and np.abs(np.vstack(after)).max() < 5
    )


def test_lanes_update_sequentially_when_shared_output_would_overshoot():
    inputs = np.array([[30.0, 0], [30.0, 0]])
    outputs = np.zeros((1, 2))
    targets = np.zeros((1, 2, 1), np.int64)
    margins = train_lanes(
        inputs, outputs, np.array([[0, 1]]), targets, np.full(targets.shape, 0.025), 4
    )
    # The first lane updates the output by 0.025 * 0.5 * 30. The second then has a near-zero gradient.
    np.testing.assert_allclose(outputs, [[0.375, 0]], atol=1e-4)
    np.testing.assert_allclose(margins.ravel(), [0, 11.25])
