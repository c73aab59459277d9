"""Run one epoch over many shards: each shard trains a local copy of the weights, and the deltas are summed.

The encoded documents are checkpointed once and stay in their partitions. Only data that changes between epochs
is sent to them: the broadcast weights, the tag states, and the weights of rare words if the model is too large to
broadcast. An epoch returns states and weight deltas, but never tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillvec.functions.batches import (
    from_matrix,
    group_batches_by_key,
    lengths_to_offsets,
    null_padded_batch,
    to_matrix,
    to_numpy,
)
from quillvec.functions.lists import total
from quillvec.operators.arrow_stages import extended_schema
from quillvec.operators.side_table import BatchGroups, SideTable, shard_count_column
from quillvec.operators.vector_sums import merge_partial_sums
from quillvec.session import BROADCAST_BYTES, JVM_TOKENS, checkpoint, get_max_tasks
from quillvec.training import jvm
from quillvec.training.documents import (
    DOCUMENT_OVERHEAD,
    TRAINED_SCHEMA,
    CachedShards,
    TokenBatch,
    repartition_by_shard,
)
from quillvec.training.shard import (
    RUN_TOKENS,
    RUNS,
    NegativeSamplingPass,
    ShardPass,
    CopyOnAccessRows,
)

# Approximate tokens per training chunk. Not configurable, because it determines the order of a shard's steps.
CHUNK_TOKENS = 2**18
TAG_COLUMNS = ["shard", "key", "tag"]
# Once every core has this many shards, additional shards increase the task count.
_SHARDS_PER_TASK = 8
# Number of words in each batch of weight deltas that a task emits.
CHANGES_PER_BATCH = 2048
# Nulls sort first, so fetched weights come first in their shard and a state row precedes its tag's documents.
_TRAINING_ORDER = [*TAG_COLUMNS, "seed"]


class ShardChunk:
    """Consecutive rows of a shard within a task. The first tag may continue from the previous chunk."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        is_doc = to_numpy(rows["seed"].is_valid())
        tag_fields = pa.table(rows.select(["tag"])).flatten().columns
        tag_changed = np.any(
            [
                to_numpy(pc.not_equal(field[1:], field[:-1]).fill_null(False))
                for field in tag_fields
            ],
            axis=0,
        )
        tag_starts = np.flatnonzero(np.append(True, tag_changed))
        docs = rows.filter(is_doc)
        tag_doc_offsets = lengths_to_offsets(is_doc)[np.append(tag_starts, len(rows))]
        self.tags = rows.take(tag_starts)
        self.n_docs = np.diff(tag_doc_offsets)
        self.tokens = TokenBatch.of(docs["seed"], docs["tokens"], tag_doc_offsets)

    @classmethod
    def all_of(cls, shard: Iterable[pa.RecordBatch]) -> Iterator[ShardChunk]:
        """Split a shard into chunks. Boundaries depend only on its documents, not on batching or state rows."""

        def assign_chunk_ids() -> Iterator[pa.RecordBatch]:
            running_total = 0
            for batch in shard:
                lengths = to_numpy(
                    pc.list_value_length(batch["tokens"]).fill_null(-DOCUMENT_OVERHEAD)
                )
                offsets = running_total + lengths_to_offsets(
                    lengths + DOCUMENT_OVERHEAD
                )
                running_total = offsets[-1]
                yield batch.append_column(
                    "chunk", pa.array(offsets[:-1] // CHUNK_TOKENS)
                )

        return (
            cls(pa.concat_batches(list(batches)))
            for batches in group_batches_by_key(assign_chunk_ids(), "chunk")
        )


class TaskLocalWeights:
    """A task's working copy of the weights, which its shards train sequentially, and their accumulated deltas.

    Only the rows that a shard uses are copied, compared and summed, so a small shard costs little time and memory.
    """

    def __init__(self, entries: pa.RecordBatch, vector_size: int) -> None:
        self._entries = entries
        shape = (len(entries), vector_size)
        shared_weights = {
            name: to_matrix(entries[name]).reshape(shape) for name in _matrices(entries)
        }
        zeros = np.broadcast_to(np.float32(0), shape)
        self._inputs = CopyOnAccessRows(
            shared_weights.get("word_vector", zeros),
            CHUNK_TOKENS // DOCUMENT_OVERHEAD + 1,
        )
        self._outputs = CopyOnAccessRows(shared_weights["output_weights"])
        self._sums = {name: CopyOnAccessRows(zeros) for name in shared_weights}
        self._n_shards = {
            name: np.zeros(len(entries), np.int64) for name in shared_weights
        }

    def tag_vectors(self, chunk: ShardChunk) -> np.ndarray:
        """Return a view of the input rows that :meth:`train` uses for the chunk's tag vectors."""
        return self._inputs.values[len(self._entries) :][: len(chunk.tags)]

    def train(
        self, chunk: ShardChunk, shard_pass: ShardPass
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one training pass over a chunk; see :meth:`ShardPass.train`."""
        return shard_pass.train(
            chunk.tokens, self._entries, self._inputs, self._outputs
        )

    def finish_shard(self) -> None:
        """Accumulate the shard's deltas and reset the working copy to the shared weights."""
        local_weights = {"word_vector": self._inputs, "output_weights": self._outputs}
        for name, sums in self._sums.items():
            for rows, delta in local_weights[name].give_back():
                sums.values[sums.places(rows)] += delta
                self._n_shards[name][rows] += delta.any(axis=1)

    def changes(self, packed: bool) -> Iterator[dict[str, np.ndarray | pa.Array]]:
        """Yield batches of updated ``rank`` values with each matrix's summed delta and contributing shard count."""
        updated_rows = np.flatnonzero(sum(self._n_shards.values()))
        for start in range(0, len(updated_rows), CHANGES_PER_BATCH):
            rows = updated_rows[start : start + CHANGES_PER_BATCH]
            sums = {
                name: from_matrix(delta.read(rows), packed)
                for name, delta in self._sums.items()
            }
            counts = {
                shard_count_column(name): count[rows]
                for name, count in self._n_shards.items()
            }
            yield {"rank": self._entries["rank"].take(rows), **sums, **counts}


ShardTrainer = Callable[
    [Iterable[ShardChunk], TaskLocalWeights, ShardPass], Iterable[pa.RecordBatch]
]


def _matrices(entries: pa.RecordBatch) -> list[str]:
    return [name for name in entries.schema.names if name != "rank"]


def _train_in_jvm(
    rows: DataFrame,
    weights: SideTable,
    shard_pass: NegativeSamplingPass,
    schema: StructType,
) -> DataFrame:
    order_options = dict(
        chunk_tokens=CHUNK_TOKENS,
        document_overhead=DOCUMENT_OVERHEAD,
        runs=RUNS,
        run_tokens=RUN_TOKENS,
    )
    train_options = dict(
        learn_hidden=True, learn_docs=shard_pass.learn_docs, epoch=shard_pass.epoch
    )
    return jvm.train(
        rows,
        weights,
        shard_pass.table,
        shard_pass.model_settings,
        shard_pass.settings,
        TAG_COLUMNS,
        schema,
        **order_options,
        **train_options,
    )


def release_weights(weights: SideTable) -> None:
    """Free the executors' copies of the weights broadcast by :meth:`ShardedCorpus.train`."""
    weights.release()
    jvm.release(weights)


class ShardedCorpus:
    """Encoded ``docs``, checkpointed once in training order. Use as a context manager to free the cache on exit."""

    def __init__(self, docs: DataFrame, n_shards: int) -> None:
        self._spark = docs.sparkSession
        # Each task pre-aggregates the deltas of its shards, so fewer tasks mean less data to merge.
        target_tasks = max(
            self._spark.sparkContext.defaultParallelism, n_shards // _SHARDS_PER_TASK
        )
        self.n_tasks = min(n_shards, target_tasks, get_max_tasks(self._spark))
        partitioned_docs = repartition_by_shard(
            docs.select(*_TRAINING_ORDER, "tokens"), self.n_tasks
        )
        self.docs = checkpoint(partitioned_docs.sortWithinPartitions(_TRAINING_ORDER))
        self._is_large = self.docs.agg(total(F.size("tokens"))).first()[
            0
        ] >= JVM_TOKENS.get(self._spark)
        self._resident: CachedShards | None = None

    def __enter__(self) -> ShardedCorpus:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Free the cached documents."""
        if self._resident is not None:
            self._resident.release()

    def train(
        self,
        weights: SideTable,
        vector_size: int,
        shard_pass: ShardPass,
        train_shard: ShardTrainer,
        states: DataFrame | None = None,
    ) -> DataFrame:
        """Run one epoch. Each task emits the states from ``train_shard``, then its shards' deltas by ``rank``.

        Negative sampling on a large corpus runs in the JVM instead, which emits tag states if tags are being trained.

        :param states: state rows, each passed to ``train_shard`` before the documents of its tag.
        """
        # Serialize deltas as packed binary, unless they must be joined to the table's tail and added there.
        packed = weights.tail is None
        vector_type = "binary" if packed else "array<float>"
        delta_fields = (
            f"{name} {vector_type}, {shard_count_column(name)} bigint"
            for name in _matrices(weights.head)
        )
        schema = extended_schema(
            self.docs,
            TAG_COLUMNS,
            ", ".join([TRAINED_SCHEMA, "rank bigint", *delta_fields]),
        )
        rows = self._with_visitors(weights, shard_pass, states)
        arrow_schema = to_arrow_schema(schema)
        if self._is_large and isinstance(shard_pass, NegativeSamplingPass):
            return _train_in_jvm(rows, weights, shard_pass, schema)

        def train_partition(shards: BatchGroups) -> Iterator[pa.RecordBatch]:
            for entries, shard_group in groupby(shards, lambda shard: shard[1]):
                local_weights = TaskLocalWeights(entries, vector_size)
                for shard, _ in shard_group:
                    for trained in train_shard(
                        ShardChunk.all_of(shard), local_weights, shard_pass
                    ):
                        yield null_padded_batch(
                            arrow_schema,
                            **dict(zip(trained.schema.names, trained.columns)),
                        )
                    local_weights.finish_shard()
                yield from (
                    null_padded_batch(arrow_schema, **delta_columns)
                    for delta_columns in local_weights.changes(packed)
                )

        return weights.map_groups(rows, "shard", train_partition, schema)

    def changes(self, trained: DataFrame, weights: SideTable) -> DataFrame:
        """Extract the deltas from the result of :meth:`train`, in the format :meth:`SideTable.plus_mean` expects."""
        deltas = trained.where("rank IS NOT NULL").select(
            trained.columns[trained.columns.index("rank") :]
        )
        # Sum the per-task deltas with a shuffle, unless their total size is so small that it would only add latency.
        skip_shuffle = (
            weights.tail is None
            and self.n_tasks * weights.head.nbytes
            <= BROADCAST_BYTES.get(self._spark) // 4
        )
        return deltas if skip_shuffle else merge_partial_sums(deltas, ["rank"])

    def _with_visitors(
        self, weights: SideTable, shard_pass: ShardPass, states: DataFrame | None
    ) -> DataFrame:
        def get_required_ranks(shard: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (
                ranks
                for chunk in ShardChunk.all_of(shard)
                for ranks in shard_pass.needed(chunk.tokens)
            )

        fetched_weights = (
            None
            if weights.tail is None
            else weights.fetch(self.docs, "shard", get_required_ranks)
        )
        side_inputs = [df for df in (states, fetched_weights) if df is not None]
        if not side_inputs:
            return self.docs
        if self._resident is None:
            self._resident = CachedShards(self.docs, self.n_tasks)
        side_rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), side_inputs
        )
        return self._resident.joined_by(side_rows).sortWithinPartitions(_TRAINING_ORDER)
