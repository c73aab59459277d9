"""Document encoding, sharding and result types for training.

An encoded document has a ``tag``, the tag's random ``key``, a per-document random ``seed`` and its ``tokens``
as vocabulary ranks. Each tag has one vector, initialised from the key and trained on its documents in seed order.
The number of document vectors grows with the corpus, so they stay in the tasks that hold their documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import element_positions, to_numpy, to_ragged
from quillvec.functions.draws import bits_to_index, random_bits, random_bits_at
from quillvec.functions.lists import length, total
from quillvec.operators.lexicon import WordModel, encode
from quillvec.operators.noise import derive_token_keys
from quillvec.settings import TrainingSettings

# Fixed cost per document, in tokens, so that large numbers of empty documents still count towards the load.
DOCUMENT_OVERHEAD = 8
COUNT_COLUMNS = ["n_docs", "n_tokens", "n_noise"]
TRAINED_SCHEMA = "n_docs bigint, n_tokens bigint, n_noise bigint, vector array<float>, losses array<double>"
# With this many candidate keys per task, each task almost certainly has one that hashes to it. Any without stay idle.
_PARTITION_KEYS_PER_TASK = 32
# Initial number of hash buckets per shard. Shards are rebalanced by reassigning buckets.
_BUCKETS_PER_SHARD = 64


def with_tags(corpus: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``tag`` and ``tokens``, using ``doc_id`` as the tag if there is no ``tag`` column."""
    return corpus.select(
        "doc_id",
        F.col("tag" if "tag" in corpus.columns else "doc_id").alias("tag"),
        "tokens",
    )


def encode_documents(docs: DataFrame, model: WordModel, seed: int) -> DataFrame:
    """Encode the output of :func:`with_tags`, preserving any additional columns."""
    random_columns = {
        "key": random_bits(seed, "doc", "tag"),
        "seed": random_bits(seed, "noise", "doc_id"),
    }
    return (
        encode(docs, ["doc_id"], model.lexicon)
        .withColumns(random_columns)
        .drop("doc_id")
    )


def with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Add a ``shard`` column computed as ``key`` modulo ``n_shards``."""
    return df.withColumn("shard", F.pmod("key", n_shards).cast("int"))


def assign_balanced_shards(
    docs: DataFrame, seed: int, n_shards: int, tolerance: int
) -> Column:
    """Map ``key`` to a shard like :func:`with_shard`, but rebalance so that large tags do not cause stragglers.

    Keys are grouped into a fixed number of buckets, and only the bucket sizes are collected. While a shard exceeds
    the mean load by more than ``tolerance`` tokens, its smallest bucket is moved to the least loaded shard.

    :param docs: the output of :func:`with_tags`.
    """
    n_buckets = n_shards * _BUCKETS_PER_SHARD
    by_bucket = docs.groupBy(F.pmod(random_bits(seed, "doc", "tag"), n_buckets))
    bucket_sizes = by_bucket.agg(F.sum(length("tokens") + DOCUMENT_OVERHEAD)).collect()
    bucket_to_shard = np.arange(n_buckets, dtype=np.int32) % n_shards
    loads = np.zeros(n_shards, np.int64)
    for bucket, size in bucket_sizes:
        loads[bucket_to_shard[bucket]] += size
    if loads.max() <= (max_load := loads.mean() + tolerance):
        return F.pmod("key", n_shards).cast("int")
    for size, bucket in sorted((size, bucket) for bucket, size in bucket_sizes):
        source_shard = bucket_to_shard[bucket]
        target_shard = loads.argmin()
        if loads[source_shard] > max(max_load, loads[target_shard] + size):
            loads[[source_shard, target_shard]] += -size, size
            bucket_to_shard[bucket] = target_shard
    return F.get(F.lit(bucket_to_shard), F.pmod("key", n_buckets).cast("int"))


def repartition_by_shard(df: DataFrame, n_tasks: int) -> DataFrame:
    """Distribute whole shards evenly across tasks, which hash partitioning on ``shard`` would not guarantee."""
    return df.repartitionById(n_tasks, "shard")


class CachedShards:
    """Documents cached by shard, so that other rows can be co-partitioned with them without reshuffling the documents.

    Spark preserves partitioning across a union only for hash-partitioned inputs. Each shard's ``address`` is therefore
    a partition key that hashes to the partition :func:`repartition_by_shard` would choose.
    """

    def __init__(self, docs: DataFrame, n_tasks: int) -> None:
        by_task = docs.sparkSession.range(_PARTITION_KEYS_PER_TASK * n_tasks).groupBy(
            F.pmod(F.hash("id"), n_tasks)
        )
        partition_keys = np.array(
            [key for _, key in sorted(by_task.min("id").collect())], np.int64
        )
        self._n_tasks = n_tasks
        self._address = F.get(
            F.lit(partition_keys), F.pmod("shard", len(partition_keys))
        )
        self._docs = self._dealt(docs).persist()
        # Spark only knows a cached DataFrame's partitioning once the cache is materialised.
        self._docs.count()

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.withColumn("address", self._address).repartition(
            self._n_tasks, "address"
        )

    def joined_by(self, other: DataFrame) -> DataFrame:
        """Union the documents with ``other``, keeping each shard in one partition. Only ``other`` is shuffled."""
        combined = self._docs.unionByName(self._dealt(other), allowMissingColumns=True)
        # Declare the required partitioning. Spark skips this shuffle because both sides are already co-partitioned.
        return combined.repartition(self._n_tasks, "address").drop("address")

    def release(self) -> None:
        """Unpersist the cached documents."""
        self._docs.unpersist()


class TokenBatch(NamedTuple):
    """The flattened tokens of a batch of documents within a task, with document and tag offsets.

    A token stored as the bitwise complement of its rank is not ``predicted``; it is only used as context.
    """

    words: np.ndarray
    predicted: np.ndarray
    keys: np.ndarray
    doc_offsets: np.ndarray
    tag_offsets: np.ndarray

    @classmethod
    def of(
        cls,
        seeds: pa.Array,
        documents: pa.Array,
        tag_doc_offsets: np.ndarray | list[int],
    ) -> TokenBatch:
        """:param tag_doc_offsets: the index of each tag's first document, followed by the last tag's end index."""
        flat_tokens, doc_offsets = to_ragged(documents)
        ranks = to_numpy(flat_tokens).astype(np.int64)
        keys = derive_token_keys(to_numpy(seeds), doc_offsets)
        return cls(
            np.maximum(ranks, ~ranks),
            ranks >= 0,
            keys,
            doc_offsets,
            doc_offsets[tag_doc_offsets],
        )

    def windows(
        self, positions: np.ndarray, epoch: int, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context positions, and a mask of those within its document and this epoch's radius."""
        distances = np.delete(np.arange(-window_size, window_size + 1), window_size)
        radius = self._radius(positions, epoch, window_size)
        unclipped = positions[..., None] + distances
        next_doc = self.doc_offsets.searchsorted(positions, "right")[..., None]
        context_positions = unclipped.clip(
            self.doc_offsets[next_doc - 1], self.doc_offsets[next_doc] - 1
        )
        return context_positions, (unclipped == context_positions) & (
            np.abs(distances) <= radius[..., None]
        )

    def reaches(self, epoch: int, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of context tokens before and after each token; see :meth:`windows`."""
        radius = self._radius(slice(None), epoch, window_size)
        n_preceding = element_positions(self.doc_offsets)
        lengths = np.diff(self.doc_offsets)
        return np.minimum(radius, n_preceding), np.minimum(
            radius, (lengths - 1).repeat(lengths) - n_preceding
        )

    def _radius(
        self, positions: np.ndarray | slice, epoch: int, window_size: int
    ) -> np.ndarray:
        return (
            bits_to_index(random_bits_at(self.keys[positions], epoch), window_size) + 1
        )


@dataclass(frozen=True)
class TrainingResult:
    """The output of a training run: the resulting model and the trained ``tags``, each with ``shard`` and ``losses``.

    The tags are checkpointed, so reusing the result never reruns training.
    """

    model: WordModel
    tags: DataFrame
    settings: TrainingSettings

    @property
    def vectors(self) -> DataFrame:
        """One row per tag: ``n_docs``, in-vocabulary ``n_tokens``, ``n_noise`` (noise words per epoch), ``vector``."""
        return self.tags.select("tag", *COUNT_COLUMNS, "vector")

    @property
    def progress(self) -> DataFrame:
        """One row per epoch: the learning rate, shard, document and token counts, and mean document loss per token.

        Metrics come from the trained rows rather than accumulators, so retried tasks are not double-counted.
        """
        epoch_losses = self.tags.select(
            "shard", "n_docs", "n_tokens", F.posexplode("losses").alias("epoch", "loss")
        )
        epochs = self.tags.sparkSession.range(self.settings.epochs, numPartitions=1)
        epoch_losses = epoch_losses.unionByName(
            epochs.select(F.col("id").cast("int").alias("epoch")),
            allowMissingColumns=True,
        )
        return epoch_losses.groupBy("epoch").agg(
            (self.settings.rate / F.sqrt(F.col("epoch") + 1)).alias("rate"),
            F.count_distinct("shard").cast("int").alias("n_passes"),
            total("n_docs").alias("n_docs"),
            total("n_tokens").alias("n_tokens"),
            F.try_divide(F.sum("loss"), F.sum("n_tokens")).alias("mean_loss"),
        )
