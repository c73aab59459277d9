"""Scores, gradients and updates for training samples with pre-sampled noise words.

A sample has a ``tag``, a target ``word`` and ``noise_words``. It is skipped unless its word is in the
vocabulary and its tag has a vector. Each remaining sample yields a positive pair (label 1) for the
target word and a negative pair (label 0) for each in-vocabulary noise word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import (
    index_of,
    from_matrix,
    lengths_to_offsets,
    parent_indices,
    element_positions,
    to_matrix,
    to_numpy,
    to_ragged,
)
from quillvec.functions.matrices import grouped_sums, logistic, paired_dots
from quillvec.operators.side_table import SideTable
from quillvec.operators.skew import join_salted
from quillvec.operators.vector_sums import merge_partial_sums, compute_partial_sums
from quillvec.settings import INITIAL_LEARNING_RATE


class SamplePairs(NamedTuple):
    """Training pairs for a batch of samples. Sample i's pairs are in the slice ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    entry: np.ndarray
    slot: np.ndarray
    label: np.ndarray
    rate: np.ndarray


def with_targets(samples_df: DataFrame) -> DataFrame:
    """Replace ``word`` and ``noise_words`` with a single ``targets`` array whose first element is the word."""
    noise_words = F.coalesce("noise_words", F.array().cast("array<string>"))
    return samples_df.withColumn(
        "targets", F.concat(F.array("word"), noise_words)
    ).drop("word", "noise_words")


def extract_pairs(
    batch: pa.RecordBatch, entries: pa.RecordBatch, start_rate: float
) -> SamplePairs:
    """Extract the pairs of the batch's valid samples, with each word's index in ``entries``. Runs on executors."""
    targets, offsets = to_ragged(batch["targets"])
    entry_indices = index_of(targets, entries["word"])
    sample_indices = parent_indices(offsets)
    slots = element_positions(offsets)
    is_valid = (entry_indices >= 0) & (entry_indices[offsets[sample_indices]] >= 0)
    learning_rates = start_rate / np.sqrt(
        to_numpy(batch["epoch"].take(sample_indices[is_valid])) + 1.0
    )
    return SamplePairs(
        lengths_to_offsets(is_valid)[offsets],
        entry_indices[is_valid],
        slots[is_valid],
        (slots[is_valid] == 0).astype(np.float64),
        learning_rates,
    )


class _ScoredPairs(NamedTuple):
    samples: pa.RecordBatch
    entries: pa.RecordBatch
    pairs: SamplePairs
    score: np.ndarray
    gradient: np.ndarray


def _map_scored_pairs(
    samples_df: DataFrame,
    vectors_df: DataFrame,
    lexicon: SideTable,
    start_rate: float,
    output_fn: Callable[[Iterable[_ScoredPairs]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Score all pairs against the stored vectors and weights, and pass the results to ``output_fn``.

    A document vector is shuffled once per sample; broadcast output weights are not shuffled.
    """
    targets_df = with_targets(
        samples_df.select("sample_id", "epoch", "tag", "word", "noise_words")
    )
    joined_df = join_salted(
        targets_df, vectors_df.select("tag", "vector"), "tag", ["sample_id"]
    )
    input_df, get_entries = lexicon.select("word", "output_weights").look_up(
        joined_df, ["sample_id"], "targets", "word"
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_ScoredPairs]:
        for batch in batches:
            entries = get_entries(batch)
            pairs = extract_pairs(batch, entries, start_rate)
            inputs = to_matrix(batch["vector"])
            weights = to_matrix(entries["output_weights"])
            score = logistic(
                paired_dots(inputs, parent_indices(pairs.offsets), weights, pairs.entry)
            )
            yield _ScoredPairs(
                batch, entries, pairs, score, (pairs.label - score) * pairs.rate
            )

    return input_df.mapInArrow(
        lambda batches: output_fn(score_batches(batches)), schema
    )


def compute_pair_scores(
    samples_df: DataFrame,
    vectors_df: DataFrame,
    lexicon: SideTable,
    start_rate: float = INITIAL_LEARNING_RATE,
) -> DataFrame:
    """Return one row per pair with its ``slot`` in the sample, logistic ``score`` and ``gradient``."""

    def emit_scores(scored_batches: Iterable[_ScoredPairs]) -> Iterator[pa.RecordBatch]:
        for batch, entries, pairs, score, gradient in scored_batches:
            yield pa.record_batch(
                {
                    "sample_id": batch["sample_id"].take(parent_indices(pairs.offsets)),
                    "slot": pairs.slot.astype(np.int32),
                    "word": entries["word"].take(pairs.entry),
                    "label": pairs.label,
                    "score": score,
                    "gradient": gradient,
                }
            )

    schema = "sample_id bigint, slot int, word string, label double, score double, gradient double"
    return _map_scored_pairs(
        samples_df, vectors_df, lexicon, start_rate, emit_scores, schema
    )


def compute_batch_updates(
    samples_df: DataFrame,
    vectors_df: DataFrame,
    lexicon: SideTable,
    start_rate: float = INITIAL_LEARNING_RATE,
) -> DataFrame:
    """Compute one full-batch gradient step: the summed ``delta`` per tag (matrix ``doc``) and word (``output``)."""
    keys = ["matrix", "name"]

    def compute_deltas(
        scored_batches: Iterable[_ScoredPairs],
    ) -> Iterator[pa.RecordBatch]:
        for batch, entries, pairs, _, gradient in scored_batches:
            sample_indices = parent_indices(pairs.offsets)
            # Each side of a pair is updated by the other side's vector, scaled by the gradient.
            for matrix, names, indices, other_vectors, other_indices in (
                (
                    "doc",
                    batch["tag"],
                    sample_indices,
                    entries["output_weights"],
                    pairs.entry,
                ),
                (
                    "output",
                    entries["word"],
                    pairs.entry,
                    batch["vector"],
                    sample_indices,
                ),
            ):
                unique_indices, group_ids, n_pairs = np.unique(
                    indices, return_inverse=True, return_counts=True
                )
                deltas = grouped_sums(
                    group_ids,
                    len(unique_indices),
                    to_matrix(other_vectors),
                    other_indices,
                    gradient,
                )
                columns = [
                    pa.repeat(matrix, len(unique_indices)),
                    names.take(unique_indices),
                    n_pairs,
                    from_matrix(deltas),
                ]
                yield pa.record_batch(columns, names=[*keys, "n_pairs", "delta"])

    def emit_partial_sums(
        scored_batches: Iterable[_ScoredPairs],
    ) -> Iterator[pa.RecordBatch]:
        return compute_partial_sums(compute_deltas(scored_batches), keys)

    schema = "matrix string, name string, n_pairs bigint, delta array<double>"
    return merge_partial_sums(
        _map_scored_pairs(
            samples_df, vectors_df, lexicon, start_rate, emit_partial_sums, schema
        ),
        keys,
    )
