"""Deterministic replay of given training samples, using sequential SGD in double precision.

Each step depends on the previous one, so splitting a tag's or a shard's samples across tasks would change
the result. Spark sorts the samples and streams them through the task, which never holds them all in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quillvec.functions.batches import (
    from_matrix,
    group_batches_by_key,
    lengths_to_offsets,
    parent_indices,
    null_padded_batch,
    element_positions,
    to_matrix,
    to_numpy,
)
from quillvec.operators.arrow_stages import extended_schema
from quillvec.operators.lexicon import WordModel, build_lexicon
from quillvec.operators.samples import SamplePairs, extract_pairs, with_targets
from quillvec.operators.side_table import SideTable
from quillvec.operators.vector_sums import sum_by_key
from quillvec.session import (
    checkpoint,
    create_local_df,
    new_shared_path,
    choose_task_count,
)
from quillvec.settings import INITIAL_LEARNING_RATE


def _compute_gradient(
    pairs: SamplePairs,
    pair_indices: slice | np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
) -> np.ndarray:
    return (
        pairs.label[pair_indices]
        - 0.5
        - 0.5 * np.tanh(0.5 * np.vecdot(weights, vectors))
    ) * pairs.rate[pair_indices]


def _iter_batch_rows(
    batch: pa.RecordBatch, pairs: SamplePairs
) -> Iterator[tuple[str, np.ndarray | None, int, slice]]:
    """Yield each row's tag, vector, sample count and pair slice. Sample rows have no vector and a count of 0."""
    vectors = iter(to_matrix(batch["vector"].drop_null(), np.float64))
    columns = (
        column.to_pylist()
        for column in (batch["tag"], batch["vector"].is_valid(), batch["n_samples"])
    )
    for tag, has_vector, n_samples, (start, end) in zip(
        *columns, pairwise(pairs.offsets.tolist())
    ):
        yield tag, next(vectors).copy() if has_vector else None, n_samples or 0, slice(
            start, end
        )


def _train_tags_in_lockstep(
    tags: pa.RecordBatch, batch: pa.RecordBatch, pairs: SamplePairs, weights: np.ndarray
) -> pa.RecordBatch:
    """Return ``tags`` trained on their samples in ``batch``, vectorizing the i-th step across all tags."""
    vectors = to_matrix(tags["vector"]).copy()
    pair_counts = np.diff(pairs.offsets)
    row_tags = to_numpy(
        pc.index_in(batch["tag"], tags["tag"], skip_nulls=True).fill_null(-1)
    )
    sample_rows = np.flatnonzero((row_tags >= 0) & (pair_counts > 0))
    n_steps = np.bincount(row_tags[sample_rows], minlength=len(tags))
    step_indices = element_positions(lengths_to_offsets(n_steps))
    sample_rows = sample_rows[np.argsort(step_indices, kind="stable")]
    offsets = lengths_to_offsets(pair_counts[sample_rows])
    sample_tags = row_tags[sample_rows]
    pair_indices = pairs.offsets[sample_rows][
        parent_indices(offsets)
    ] + element_positions(offsets)
    pair_tags = sample_tags[parent_indices(offsets)]
    for start, end in pairwise(lengths_to_offsets(np.bincount(step_indices)).tolist()):
        step_slice = slice(offsets[start], offsets[end])
        updates = weights[pairs.entry[pair_indices[step_slice]]].astype(np.float64)
        updates *= _compute_gradient(
            pairs, pair_indices[step_slice], updates, vectors[pair_tags[step_slice]]
        )[:, None]
        vectors[sample_tags[start:end]] += np.add.reduceat(
            updates, offsets[start:end] - step_slice.start
        )
    columns = [tags["tag"], to_numpy(tags["n_steps"]) + n_steps, from_matrix(vectors)]
    return pa.record_batch(columns, schema=tags.schema)


def replay_frozen(
    samples: DataFrame,
    vectors: DataFrame,
    lexicon: SideTable,
    start_rate: float = INITIAL_LEARNING_RATE,
) -> DataFrame:
    """Train each tag's vector on its samples, ordered by epoch and ``sample_id``. Return ``n_steps`` and ``vector``."""
    steps_df = with_targets(
        samples.select("sample_id", "epoch", "tag", "word", "noise_words")
    )
    steps_df, get_entries = lexicon.select("word", "output_weights").look_up(
        steps_df, ["sample_id"], "targets", "word"
    )
    # Shuffle each vector only once, as a separate row whose null epoch sorts before the tag's samples.
    input_df = steps_df.unionByName(
        vectors.select("tag", "vector"), allowMissingColumns=True
    )
    input_df = input_df.repartition(
        choose_task_count(samples), "tag"
    ).sortWithinPartitions("tag", "epoch", "sample_id")
    schema = extended_schema(samples, ["tag"], "n_steps bigint, vector array<double>")
    arrow_schema = to_arrow_schema(schema)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            entries = get_entries(batch)
            vector_rows = batch.filter(batch["vector"].is_valid())
            new_tags = pa.record_batch(
                [
                    vector_rows["tag"],
                    np.zeros(len(vector_rows), int),
                    vector_rows["vector"],
                ],
                schema=arrow_schema,
            )
            tags = pa.concat_batches([*pending, new_tags])
            weights = to_matrix(entries["output_weights"])
            tags = _train_tags_in_lockstep(
                tags, batch, extract_pairs(batch, entries, start_rate), weights
            )
            pending = [tags[-1:]]
            yield tags[:-1]
        yield from pending

    return input_df.mapInArrow(train_partition, schema).where("n_steps > 0")


class _ShardState:
    """Task-local training state of one shard during an epoch."""

    def __init__(self) -> None:
        self._vectors: dict[str, np.ndarray] = {}
        self._samples_left: dict[str, int] = {}
        self._weight_changes: dict[int, np.ndarray] = {}

    def take(
        self, batch: pa.RecordBatch, pairs: SamplePairs, entries: pa.RecordBatch
    ) -> Iterator[dict]:
        """Train on the next batch. Yield the columns of the finished vectors, then those of the weight deltas."""
        used_entries, word_indices = np.unique(pairs.entry, return_inverse=True)
        ranks = to_numpy(entries["rank"])[used_entries].tolist()
        shared_weights = to_matrix(entries["output_weights"].take(used_entries))
        initial_weights = np.reshape(
            [
                row + self._weight_changes.get(rank, 0)
                for rank, row in zip(ranks, shared_weights)
            ],
            shared_weights.shape,
        )
        local_weights = initial_weights.copy()
        is_trained = np.zeros(len(word_indices), bool)
        finished_vectors = {}
        columns = np.arange(shared_weights.shape[1])

        for tag, initial_vector, n_samples, pair_slice in _iter_batch_rows(
            batch, pairs
        ):
            if initial_vector is not None:
                self._vectors[tag], self._samples_left[tag] = initial_vector, n_samples
            elif tag in self._vectors:
                self._samples_left[tag] -= 1
                if pair_slice.stop > pair_slice.start:
                    vector = self._vectors[tag]
                    weights = local_weights[word_indices[pair_slice]]
                    gradient = _compute_gradient(pairs, pair_slice, weights, vector)
                    flat_indices = (
                        word_indices[pair_slice, None] * len(columns) + columns
                    )
                    np.add.at(
                        local_weights.ravel(),
                        flat_indices.ravel(),
                        (gradient[:, None] * vector).ravel(),
                    )
                    vector += gradient @ weights
                    is_trained[pair_slice] = True
            if self._samples_left.get(tag) == 0:
                finished_vectors[tag] = self._vectors.pop(tag)
                del self._samples_left[tag]

        self._weight_changes.update(
            zip(ranks, map(np.subtract, local_weights, shared_weights))
        )
        n_pairs = np.bincount(word_indices[is_trained], minlength=len(ranks))
        yield {"tag": list(finished_vectors), "vector": list(finished_vectors.values())}
        yield {
            "rank": ranks,
            "n_pairs": n_pairs,
            "output_weights": from_matrix(local_weights - initial_weights),
        }


def _replay_epoch(
    samples: DataFrame, vectors: DataFrame, lexicon: SideTable, start_rate: float
) -> DataFrame:
    """Run one epoch on every shard. Return each shard's vectors and its weight deltas by ``rank``."""
    steps_df, get_entries = lexicon.look_up(samples, ["sample_id"], "targets", "word")
    # A task holds a vector only from just before its first sample until after its last.
    tag_stats = samples.groupBy("shard_id", "tag")
    tag_stats = tag_stats.agg(
        F.min("sample_id").alias("sample_id"), F.count("*").alias("n_samples")
    )
    input_df = steps_df.unionByName(
        vectors.join(tag_stats, ["shard_id", "tag"], "left"), allowMissingColumns=True
    )
    input_df = input_df.repartition(
        choose_task_count(samples), "shard_id"
    ).sortWithinPartitions("shard_id", "sample_id", "epoch")
    extra_fields = "vector array<double>, rank bigint, n_pairs bigint, output_weights array<double>"
    schema = extended_schema(samples, ["shard_id", "tag"], extra_fields)
    schema_without_shard = to_arrow_schema(schema).remove(0)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in group_batches_by_key(batches, "shard_id"):
            state = _ShardState()
            for batch in shard_batches:
                entries = get_entries(batch)
                for columns in state.take(
                    batch, extract_pairs(batch, entries, start_rate), entries
                ):
                    output = null_padded_batch(schema_without_shard, **columns)
                    yield output.add_column(
                        0, "shard_id", pa.repeat(batch["shard_id"][0], len(output))
                    )

    return input_df.mapInArrow(train_partition, schema)


def replay_sharded(
    samples: DataFrame,
    vectors: DataFrame,
    model: WordModel,
    start_rate: float = INITIAL_LEARNING_RATE,
) -> DataFrame:
    """Train the output weights on each shard's samples, and average the shards' deltas after each epoch.

    Each shard keeps its own vector per tag across epochs. Returns ``n_pairs`` and ``output_weights`` for every word.
    """
    lexicon = build_lexicon(
        model.words.select(
            "word", "word_count", F.col("output_weights").cast("array<double>")
        )
    )
    samples = with_targets(
        samples.select("sample_id", "shard_id", "epoch", "tag", "word", "noise_words")
    )
    # Partition by epoch so that partition pruning limits each epoch's scan to its own samples.
    samples_path = new_shared_path(samples.sparkSession, "samples")
    samples.write.partitionBy("epoch").parquet(samples_path)
    samples = samples.sparkSession.read.schema(samples.schema).parquet(samples_path)
    initial_vectors = vectors.select("tag", F.col("vector").cast("array<double>"))
    shard_vectors = (
        samples.select("shard_id", "tag").distinct().join(initial_vectors, "tag")
    )
    pair_counts = create_local_df(
        samples.sparkSession, [], "rank bigint, n_pairs bigint"
    )

    for epoch in sorted(
        row.epoch for row in samples.select("epoch").distinct().collect()
    ):
        trained_df = checkpoint(
            _replay_epoch(
                samples.where(F.col("epoch") == epoch),
                shard_vectors,
                lexicon,
                start_rate,
            )
        )
        shard_vectors = trained_df.where(F.col("rank").isNull()).select(
            "shard_id", "tag", "vector"
        )
        deltas = trained_df.where(F.col("n_pairs") > 0)
        n_shards = deltas.select("shard_id").distinct().count()
        delta_sums = sum_by_key(deltas.select("rank", "output_weights"), ["rank"])
        lexicon = lexicon.plus_mean(delta_sums, max(n_shards, 1))
        pair_counts = pair_counts.union(deltas.select("rank", "n_pairs"))

    pair_totals = pair_counts.groupBy("rank").agg(F.sum("n_pairs").alias("n_pairs"))
    words = lexicon.to_frame().join(pair_totals, "rank", "left").fillna(0, "n_pairs")
    return words.select("word", "n_pairs", "output_weights")
