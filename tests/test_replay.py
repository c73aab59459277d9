from collections import Counter
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest

from quillvec.plans import steps
from tests import brute_force, tables


def load_usable_samples(data_dir, *sort_keys):
    weights = brute_force.WordModelWeights.supplied(data_dir)
    vectors = brute_force.read_valid_vectors(data_dir)
    samples = sorted(
        tables.read(data_dir, "training_samples"), key=itemgetter(*sort_keys)
    )
    return [
        sample | {"words": [sample["word"], *weights.known(sample["noise_words"])]}
        for sample in samples
        if sample["word"] in weights.counts and sample["tag"] in vectors
    ]


def gradients(sample, output_rows, vector):
    return (
        ((np.arange(len(output_rows)) == 0) - brute_force.sigmoid(output_rows @ vector))
        * 0.025
        / np.sqrt(sample["epoch"] + 1)
    )


def expected_vectors(data_dir):
    outputs = brute_force.WordModelWeights.supplied(data_dir).outputs
    vectors = brute_force.read_valid_vectors(data_dir)
    n_steps = Counter()
    for sample in load_usable_samples(data_dir, "epoch", "sample_id"):
        output_rows = np.array([outputs[word] for word in sample["words"]])
        vectors[sample["tag"]] += (
            gradients(sample, output_rows, vectors[sample["tag"]]) @ output_rows
        )
        n_steps[sample["tag"]] += 1
    return {tag: (count, vectors[tag]) for tag, count in n_steps.items()}


def expected_weights(data_dir):
    global_weights = brute_force.WordModelWeights.supplied(data_dir).outputs
    initial_vectors = brute_force.read_valid_vectors(data_dir)
    vectors, n_pairs = {}, Counter()
    for _, epoch_samples in groupby(
        load_usable_samples(data_dir, "epoch", "shard_id", "sample_id"),
        itemgetter("epoch"),
    ):
        shard_deltas = []
        for shard, samples in groupby(epoch_samples, itemgetter("shard_id")):
            local_weights = dict(global_weights)
            for sample in samples:
                vector = vectors.get(
                    (shard, sample["tag"]), initial_vectors[sample["tag"]]
                )
                output_rows = np.array(
                    [local_weights[word] for word in sample["words"]]
                )
                errors = gradients(sample, output_rows, vector)
                vectors[shard, sample["tag"]] = vector + errors @ output_rows
                for word, error in zip(sample["words"], errors):
                    local_weights[word] = local_weights[word] + error * vector
                n_pairs.update(sample["words"])
            shard_deltas.append(
                {word: local_weights[word] - global_weights[word] for word in n_pairs}
            )
        for word in n_pairs:
            global_weights[word] = global_weights[word] + sum(
                delta.get(word, 0) for delta in shard_deltas
            ) / len(shard_deltas)
    return {word: (n_pairs[word], row) for word, row in global_weights.items()}


def assert_matches(result_df, expected):
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (name, count) for name, (count, _) in expected.items()
    )
    np.testing.assert_allclose(
        [row[2] for row in rows], [expected[row[0]][1] for row in rows], atol=1e-12
    )


CASES = [
    (steps.train_frozen_from_samples, expected_vectors),
    (steps.train_sharded_from_samples, expected_weights),
]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "expected"), CASES)
def test_replay_matches_reference_loop(spark, request, query, expected, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(query(spark, data_dir), expected(data_dir))


@pytest.mark.parametrize(("query", "expected"), CASES)
def test_replay_matches_reference_across_batches_and_above_size_limits(
    spark, awkward_dir, as_if_huge, query, expected
):
    with as_if_huge():
        assert_matches(query(spark, awkward_dir), expected(awkward_dir))
