"""Tests for long shards, where growing weights make more batches prone to overshoot but training must not slow down."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from quillvec.functions.batches import lengths_to_offsets
from quillvec.operators.noise import NoiseTable
from quillvec.training import shard
from quillvec.training.shard import MiniBatch, distinct
from tests import brute_force

N_WORDS = 300
SIZE = 50
N_DOCS = 1200
DOC_TOKENS = 32
NOISE_TABLE = NoiseTable(np.array([5]), np.array([N_WORDS]))


def test_sequential_input_updates_apply_each_pair_once_at_full_learning_rate():
    inputs = np.zeros((2, 2))
    outputs = np.array([[10.0, 0], [10, 1], [10, 2], [9, 0]])
    vector = np.zeros(2)
    expected_outputs = outputs.copy()
    loss = 0
    for targets, labels in ([0, 2], [1, 0]), ([1, 3], [1, 0]):
        errors = np.array(labels) - brute_force.sigmoid(outputs[targets] @ vector)
        expected_outputs[targets] += 0.025 * np.outer(errors, vector)
        vector = vector + 0.025 * errors @ outputs[targets]
        loss = loss - np.log(1 - np.abs(errors)).sum()

    # The first input has two positive pairs and would overshoot. The second has one pair and updates in a single step.
    batch = MiniBatch(
        np.arange(2), np.arange(4), np.array([0, 1, 4]), np.array([2, 3, 8])
    )
    losses = np.zeros(2)
    assert batch.train(inputs, outputs, 0.025, losses, 0, allowance=0) == 0
    np.testing.assert_allclose(inputs, [vector, [0.125, 0]], atol=1e-12)
    np.testing.assert_allclose(outputs, expected_outputs, atol=1e-12)
    np.testing.assert_allclose(losses, [loss, np.log(2)])


def test_distinct_deduplicates_ids_within_each_list():
    id_lists = [
        np.random.default_rng(size).integers(9, size=size) * 2**27
        for size in (0, 40, 1, 0, 40, 0)
    ]
    unique_ids, offsets, inverse = distinct(
        np.concatenate(id_lists), lengths_to_offsets(list(map(len, id_lists)))
    )
    expected_ids, expected_inverses = zip(
        *(np.unique(ids, return_inverse=True) for ids in id_lists)
    )
    np.testing.assert_array_equal(unique_ids, np.concatenate(expected_ids))
    np.testing.assert_array_equal(
        offsets, lengths_to_offsets(list(map(len, expected_ids)))
    )
    np.testing.assert_array_equal(inverse, np.concatenate(expected_inverses))
