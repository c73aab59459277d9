"""Test that joint training computes document losses for many mini-batches at once instead of per step."""

import numpy as np
import pyarrow as pa

from quillvec.functions.batches import from_matrix
from quillvec.operators.noise import NoiseTable
from quillvec.settings import JOINT, ModelSettings
from quillvec.training import shard
from quillvec.training.epochs import ShardChunk, TaskLocalWeights
from quillvec.training.shard import MiniBatch, NegativeSamplingPass

N_WORDS, SIZE, N_DOCS = 300, 50, 200


def compute_chunk_losses():
    rng = np.random.default_rng(0)
    doc_ids = np.arange(N_DOCS)
    vectors, weights = (
        from_matrix(rng.normal(0, std, (N_WORDS, SIZE)).astype("f"))
        for std in (0.01, 1)
    )
    word_entries = pa.record_batch(
        {"rank": np.arange(N_WORDS), "word_vector": vectors, "output_weights": weights}
    )
    tokens = from_matrix(rng.integers(N_WORDS, size=(N_DOCS, 31)))
    shard_pass = NegativeSamplingPass(
        NoiseTable(np.array([5]), np.array([N_WORDS])),
        ModelSettings(SIZE),
        JOINT,
        True,
        0,
    )
    chunk = ShardChunk(
        pa.record_batch({"tag": doc_ids, "seed": doc_ids, "tokens": tokens})
    )
    return TaskLocalWeights(word_entries, SIZE).train(chunk, shard_pass)[0]


def test_loss_is_computed_only_for_document_pairs(monkeypatch):
    input_sizes = []
    original_log1p_exp = shard.log1p_exp
    monkeypatch.setattr(shard, "halving_allowance", lambda _: 20)
    monkeypatch.setattr(
        shard,
        "log1p_exp",
        lambda values: input_sizes.append(values.size) or original_log1p_exp(values),
    )
    compute_chunk_losses()
    assert len(input_sizes) == 2 and sum(input_sizes) == N_DOCS * 31 * 9


def test_batched_losses_match_per_step_losses_with_halving(monkeypatch):
    expected = np.zeros(N_WORDS + N_DOCS)
    original_train = MiniBatch.train

    def train_with_step_losses(batch, inputs, outputs, learning_rate, _, *args):
        return original_train(batch, inputs, outputs, learning_rate, expected, *args)

    monkeypatch.setattr(shard, "halving_allowance", lambda _: 20)
    monkeypatch.setattr(MiniBatch, "train", train_with_step_losses)
    np.testing.assert_allclose(compute_chunk_losses(), expected[N_WORDS:], rtol=1e-5)
