"""Train document vectors against a frozen word model.

With the weights frozen, tags are independent. All epochs therefore run in one pass over the data, with no
barrier and nothing to merge between them. A tag of ordinary size is aggregated into one row. The documents
of a larger tag are streamed through training once per epoch, with the same result.
A large corpus runs the same steps in the JVM, which only affects floating-point rounding.

With ``with_context``, a word is predicted by the tag's vector plus the mean word vector of its neighbours
(distributed memory; Le and Mikolov, 2014). The vector then learns only what the context does not explain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillvec.functions.batches import (
    chunk_ranges,
    from_matrix,
    group_batches_by_key,
    lengths_to_offsets,
    parent_indices,
    element_positions,
    to_matrix,
    to_ragged,
    with_columns,
)
from quillvec.functions.draws import random_bits, initial_vectors
from quillvec.functions.lists import length, total
from quillvec.functions.matrices import log1p_exp, row_ranges
from quillvec.operators.arrow_stages import extended_schema
from quillvec.operators.lexicon import WordModel, encode, estimate_tail_lookups
from quillvec.operators.noise import NoiseTable, generate_noise_bits, make_noise_sampler
from quillvec.operators.side_table import BatchGroups, SideTable, find_rank_indices
from quillvec.operators.skew import join_aggregates
from quillvec.session import (
    GATHERED_TOKENS,
    JVM_TOKENS,
    checkpoint,
    get_max_tasks,
    estimate_source_bytes,
    choose_task_count,
)
from quillvec.settings import FROZEN, ModelSettings, TrainingSettings
from quillvec.training import jvm
from quillvec.training.documents import (
    COUNT_COLUMNS,
    TRAINED_SCHEMA,
    TokenBatch,
    TrainingResult,
    encode_documents,
    with_shard,
    with_tags,
)
from quillvec.training.parts import heavy_tags, train_in_parts

# Number of tags trained in lockstep, and the approximate number of their tokens to sample noise for at a time.
_TAGS_PER_BATCH = 192
_TOKENS_PER_DRAW = 2048
# Streamed tags are hash-partitioned across this many tasks per tag, so that collisions are rare.
_TASKS_PER_STREAMED_TAG = 4
# Tags above this weight are always streamed and use fused steps. Not configurable, because it affects rounding.
FUSED_TAG_WEIGHT = 2**17
# Weights are fetched for this many fused steps at a time.
_FUSED_STEPS = 64
# Shards with more than roughly this many tokens each are split across additional tasks.
_TOKENS_PER_TASK = 2**18
# Sentinel epoch for a row that holds a whole tag and is used in every epoch.
_ALL_EPOCHS = -1
# Approximate size of a token in a stored corpus.
_BYTES_PER_TOKEN = 5


@dataclass(frozen=True)
class FrozenPass:
    """Per-task training logic for rows that hold a ``key`` and the ``seeds`` and ``tokens`` of its documents.

    :param with_losses: whether to compute each epoch's loss. If false, a tag's ``losses`` are empty.
    """

    table: NoiseTable
    shape: ModelSettings
    settings: TrainingSettings
    keep: list[str]
    with_losses: bool = True

    def cohorts(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, TagBatch]]:
        documents, tag_doc_offsets = to_ragged(batch["tokens"])
        longest_first = batch.take(
            np.argsort(-np.diff(to_ragged(documents)[1][tag_doc_offsets]))
        )
        for start in range(0, len(batch), _TAGS_PER_BATCH):
            tags = longest_first[start : start + _TAGS_PER_BATCH]
            tokens = TokenBatch.of(tags["seeds"].flatten(), *to_ragged(tags["tokens"]))
            yield tags, TagBatch(tokens, range(self.settings.epochs), self)

    def stretch(self, docs: pa.RecordBatch) -> TagBatch:
        """Build a single-tag :class:`TagBatch` from rows that share a tag and an ``epoch``."""
        tokens = TokenBatch.of(
            docs["seeds"].flatten(), docs["tokens"].flatten(), [0, -1]
        )
        return TagBatch(
            tokens, [docs["epoch"][0].as_py()], self, docs["fused"][0].as_py()
        )

    def needed_by_tags(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return chain.from_iterable(
            tag_batch.needed() for _, tag_batch in self.cohorts(batch)
        )

    def needed_by_shard(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        for rows in chain.from_iterable(group_batches_by_key(batches, "epoch")):
            has_whole_tags = rows["epoch"][0].as_py() == _ALL_EPOCHS
            yield from (
                self.needed_by_tags(rows)
                if has_whole_tags
                else self.stretch(rows).needed()
            )

    def train_tags(
        self, batches: Iterable[pa.RecordBatch], entries: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Train rows that each hold a whole tag."""
        for tags, tag_batch in chain.from_iterable(map(self.cohorts, batches)):
            vectors, losses = tag_batch.train(
                initial_vectors(tags["key"], self.shape.vector_size), entries
            )
            yield self._trained(
                tags,
                [np.diff(to_ragged(tags["seeds"])[1]), *tag_batch.counts()],
                vectors,
                losses,
            )

    def train_streamed(
        self, batches: Iterable[pa.RecordBatch], entries: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Train a single streamed tag, which has one row per document per epoch."""
        vector, losses, counts = None, 0, 0
        for docs in chain.from_iterable(group_batches_by_key(batches, "epoch")):
            tag_batch = self.stretch(docs)
            start_vector = (
                initial_vectors(docs["key"][:1], self.shape.vector_size)
                if vector is None
                else vector
            )
            vector, batch_losses = tag_batch.train(start_vector, entries)
            losses = losses + batch_losses
            counts = counts + np.array([[len(docs)], *tag_batch.counts()])
        return self._trained(docs[:1], counts // self.settings.epochs, vector, losses)

    def train_shards(self, shards: BatchGroups) -> Iterator[pa.RecordBatch]:
        for batches, entries in shards:
            for group in group_batches_by_key(batches, "streamed"):
                first_batch = next(group)
                group_batches = chain([first_batch], group)
                if first_batch["streamed"][0].as_py():
                    yield from (
                        self.train_streamed(tag, entries)
                        for tag in group_batches_by_key(group_batches, "key")
                    )
                else:
                    yield from self.train_tags(group_batches, entries)

    def _trained(
        self,
        tags: pa.RecordBatch,
        counts: Iterable[np.ndarray],
        vectors: np.ndarray,
        losses: np.ndarray,
    ) -> pa.RecordBatch:
        count_columns = dict(zip(COUNT_COLUMNS, counts))
        return with_columns(
            tags,
            self.keep,
            **count_columns,
            vector=from_matrix(vectors),
            losses=from_matrix(losses),
        )


class TagBatch:
    """A batch of tags, sorted longest first, that are trained in lockstep with one token per tag per step.

    Each tag still gets plain token-by-token gradient descent, but a step is vectorized across all tags
    instead of requiring a Python call for each.
    """

    def __init__(
        self,
        tokens: TokenBatch,
        epochs: Sequence[int],
        frozen_pass: FrozenPass,
        fused: bool = False,
    ) -> None:
        self.tokens = tokens
        self.epochs = epochs
        self.n_noise = frozen_pass.shape.n_noise
        self.settings = frozen_pass.settings
        self.window_size = frozen_pass.shape.window_size
        self._step_alone = _step_fused if fused else _step_alone
        self._with_losses = frozen_pass.with_losses
        self.noise = make_noise_sampler(
            frozen_pass.table,
            tokens.words,
            tokens.doc_offsets,
            frozen_pass.settings.exclusive_noise,
        )
        self._step_offsets = lengths_to_offsets(
            np.bincount(element_positions(tokens.tag_offsets))
        )
        self._in_step_order = tokens.tag_offsets[
            element_positions(self._step_offsets)
        ] + parent_indices(self._step_offsets)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each tag's token count and noise word count for one epoch."""
        offsets = self.tokens.tag_offsets
        return (
            np.diff(offsets),
            np.diff(lengths_to_offsets(self.noise.possible)[offsets]) * self.n_noise,
        )

    def needed(self) -> Iterator[np.ndarray]:
        """Yield the ranks of the words whose weights are read during training."""
        return (targets for _, _, targets, _ in self._steps())

    def _steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of steps as (epoch, token indices, each token's word followed by its noise, step offsets)."""
        for epoch in self.epochs:
            for _, token_range, step_offsets in chunk_ranges(
                self._step_offsets, _TOKENS_PER_DRAW
            ):
                tokens = self._in_step_order[token_range]
                noise = self.noise.draw(
                    tokens,
                    generate_noise_bits(self.tokens.keys[tokens], epoch, self.n_noise),
                )
                targets = np.empty((len(tokens), 1 + self.n_noise), np.int64)
                targets[:, 0], targets[:, 1:] = self.tokens.words[tokens], noise
                yield epoch, tokens, targets, step_offsets

    def _half_contexts(
        self, tokens: np.ndarray, epoch: int, entries: pa.RecordBatch
    ) -> np.ndarray:
        """Return half the mean word vector of each token's neighbours, or zeros if it has none."""
        neighbours, in_window = self.tokens.windows(tokens, epoch, self.window_size)
        coefficients = (
            in_window / (2 * in_window.sum(axis=1, keepdims=True).clip(min=1))
        ).astype(np.float32)
        word_indices = find_rank_indices(self.tokens.words[neighbours], entries)
        return np.vecmat(
            coefficients, to_matrix(entries["word_vector"]).take(word_indices, axis=0)
        )

    def train(
        self, vectors: np.ndarray, entries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all steps and return each tag's trained vector and its total loss per epoch."""
        weights = to_matrix(entries["output_weights"])
        # label - sigmoid(x) equals (sign - tanh(x / 2)) / 2, which is cheaper to compute on halved vectors.
        half_vectors = vectors / 2
        signs = np.array([1] + [-1] * self.n_noise, np.float32)
        losses = np.zeros(
            (len(half_vectors), self.settings.epochs if self._with_losses else 0)
        )
        tag_indices = parent_indices(self.tokens.tag_offsets)
        tiled_signs = np.tile(signs, (len(half_vectors), 1))
        # Reuse one weight buffer for every step so that it stays in the CPU cache.
        weight_buffer = np.empty(
            (*tiled_signs.shape, half_vectors.shape[1]), weights.dtype
        )

        for epoch, tokens, targets, step_offsets in self._steps():
            targets = find_rank_indices(targets, entries)
            target_mask = np.ones(targets.shape, np.float32)
            target_mask[~self.noise.possible[tokens], 1:] = 0
            rates = target_mask * np.float32(self.settings.rate_in(epoch) / 4)
            half_margins = np.empty_like(rates)
            contexts = (
                self._half_contexts(tokens, epoch, entries)
                if self.settings.with_context
                else None
            )
            if contexts is None:
                step_offsets = step_offsets[
                    : np.count_nonzero(np.diff(step_offsets) > 1) + 1
                ]
            for start, end in pairwise(step_offsets.tolist()):
                active_tags = slice(end - start)
                rows = weights.take(
                    targets[start:end], 0, weight_buffer[active_tags], "clip"
                )
                active_vectors = half_vectors[active_tags]
                inputs = (
                    active_vectors
                    if contexts is None
                    else active_vectors + contexts[start:end]
                )
                margins = np.matvec(rows, inputs, out=half_margins[start:end])
                active_vectors += np.vecmat(
                    (tiled_signs[active_tags] - np.tanh(margins)) * rates[start:end],
                    rows,
                )
            remaining = slice(step_offsets[-1], None)
            self._step_alone(
                half_vectors[0],
                weights,
                targets[remaining],
                signs,
                rates[remaining],
                half_margins[remaining],
            )
            if self._with_losses:
                token_losses = np.vecdot(
                    log1p_exp(-2 * signs * half_margins), target_mask
                )
                losses[:, epoch] += np.bincount(
                    tag_indices[tokens], token_losses, len(losses)
                )
        return 2 * half_vectors, losses


def _step_alone(
    half: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    signs: np.ndarray,
    rates: np.ndarray,
    out: np.ndarray,
) -> None:
    """Run the steps of :meth:`TagBatch.train` once a single tag is left, writing the halved margins to ``out``.

    Call overhead dominates here, so weights are fetched for many steps at once and the inner loop reuses its buffers.
    """
    errors = np.empty(len(signs), half.dtype)
    update = np.empty_like(half)
    tanh = np.tanh
    subtract = np.subtract
    multiply = np.multiply
    add = np.add
    weighted_sum = errors.dot
    for block in row_ranges(len(targets), len(signs) * len(half)):
        block_weights = weights.take(targets[block], axis=0).astype(
            half.dtype, copy=False
        )
        for rows, rate, margins in zip(block_weights, rates[block], out[block]):
            multiply(
                subtract(signs, tanh(rows.dot(half, margins), errors), errors),
                rate,
                errors,
            )
            add(half, weighted_sum(rows, update), half)


def _step_fused(
    half: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    signs: np.ndarray,
    rates: np.ndarray,
    out: np.ndarray,
) -> None:
    """Run the steps of :func:`_step_alone` with three calls each instead of six, which only affects rounding.

    The next vector is one weighted sum of the scaled weights times their tanh, the update at zero margins, and the
    current vector. All ``rates`` must be equal, except for those of missing noise words, which are 0.
    """
    coefficients = np.ones(len(signs) + 2, half.dtype)
    tanh = np.tanh
    scores = coefficients[:-2]
    weighted_sum = coefficients.dot
    weights = weights.astype(half.dtype, copy=False)
    weight_buffer = np.empty((_FUSED_STEPS, len(signs), len(half)), half.dtype)
    terms = np.empty((_FUSED_STEPS + 1, len(coefficients), len(half)), half.dtype)
    margins = np.empty(weight_buffer.shape[:2], half.dtype)
    # Creating a view costs a sizeable fraction of a call, so build the views once and reuse them for every block.
    step_views = list(
        zip(
            (rows.dot for rows in weight_buffer),
            terms[:, -1],
            margins,
            terms,
            terms[1:, -1],
        )
    )
    for start in range(0, len(targets), _FUSED_STEPS):
        block = slice(start, start + _FUSED_STEPS)
        n = min(_FUSED_STEPS, len(targets) - start)
        weights.take(targets[block], 0, weight_buffer[:n], "clip")
        np.multiply(weight_buffer[:n], -rates[start, 0], terms[:n, :-2])[
            rates[block] == 0
        ] = 0
        terms[:n, -2], terms[0, -1] = -signs @ terms[:n, :-2], half
        for dot, vector, step_margins, step_terms, next_vector in step_views[:n]:
            tanh(dot(vector, step_margins), scores)
            weighted_sum(step_terms, next_vector)
        half[:], out[block] = terms[n, -1], margins[:n]


def _select_weights(model: WordModel, settings: TrainingSettings) -> SideTable:
    matrices = (
        ["word_vector", "output_weights"]
        if settings.with_context
        else ["output_weights"]
    )
    return model.lexicon.select(*matrices)


def _estimate_weight_lookups(
    tokens: Column, model: WordModel, settings: TrainingSettings
) -> Column:
    return estimate_tail_lookups(
        tokens, model.lexicon, model.noise, model.settings.n_noise * settings.epochs
    )


def _should_use_jvm(
    n_tokens: int, weights: SideTable, settings: TrainingSettings
) -> bool:
    return n_tokens >= JVM_TOKENS.get(weights.spark) and not settings.with_context


def _train_in_jvm(
    rows: DataFrame, weights: SideTable, frozen_pass: FrozenPass, schema: StructType
) -> DataFrame:
    train_options = {"learn_hidden": False, "with_losses": frozen_pass.with_losses}
    return jvm.train(
        rows,
        weights,
        frozen_pass.table,
        frozen_pass.shape,
        frozen_pass.settings,
        frozen_pass.keep,
        schema,
        **train_options,
    )


def embed_tags(
    corpus: DataFrame, model: WordModel, settings: TrainingSettings = FROZEN
) -> TrainingResult:
    """Learn one vector per tag. It depends only on the tag's own documents, regardless of partitioning or sharding.

    A tag's steps are sequential, so a single task trains it; see :func:`embed_in_parts` for very large tags.
    Streamed tags take longest. They count towards their shard, but get dedicated tasks that are scheduled first.
    Tags are independent, so when there are only a few large shards, their tags are distributed across all cores.
    """
    model.require_trained()
    weights = _select_weights(model, settings)
    docs = with_tags(corpus)
    streamed_tags = checkpoint(
        heavy_tags(
            docs, min(GATHERED_TOKENS.get(corpus.sparkSession), FUSED_TAG_WEIGHT)
        )
    )
    n_tokens = docs.agg(total(length("tokens"))).first()[0]
    docs = encode_documents(
        join_aggregates(docs, streamed_tags, "tag", ["doc_id"]), model, settings.seed
    )
    docs, n_groups = weights.size_groups(
        docs, _estimate_weight_lookups(F.col("tokens"), model, settings)
    )
    n_shards = settings.shards or max(n_groups, choose_task_count(corpus))
    n_streamed_tasks = min(
        streamed_tags.count() * _TASKS_PER_STREAMED_TAG,
        get_max_tasks(corpus.sparkSession),
    )
    n_buckets = max(
        n_shards,
        (
            min(n_tokens // _TOKENS_PER_TASK, get_max_tasks(corpus.sparkSession))
            if settings.shards
            else 0
        ),
    )
    n_tasks = n_streamed_tasks + min(n_buckets, get_max_tasks(corpus.sparkSession))
    sort_columns = ["group", "streamed", "key", "epoch", "place", "shard", "fused"]

    streamed = F.isnotnull("weight")
    fused = F.col("weight") > FUSED_TAG_WEIGHT
    epochs = F.when(
        streamed, F.sequence(F.lit(0), F.lit(settings.epochs - 1))
    ).otherwise(F.array(F.lit(_ALL_EPOCHS)))
    docs = docs.withColumns(
        {"streamed": streamed, "fused": fused, "place": F.when(streamed, F.col("seed"))}
    )
    group = (
        F.when(streamed, F.pmod("key", max(1, n_streamed_tasks)))
        .otherwise(n_streamed_tasks + F.pmod("key", n_buckets))
        .cast("int")
    )
    docs = with_shard(docs.withColumn("epoch", F.explode(epochs)), n_shards).withColumn(
        "group", group
    )
    docs = docs.repartitionById(n_tasks, "group")
    rows = docs.groupBy(*sort_columns, "tag").agg(
        F.sort_array(F.collect_list(F.struct("seed", "tokens"))).alias("documents")
    )
    rows = rows.selectExpr(
        *sort_columns, "tag", "documents.seed AS seeds", "documents.tokens"
    ).sortWithinPartitions(*sort_columns)

    frozen_pass = FrozenPass(model.noise, model.settings, settings, ["shard", "tag"])
    schema = extended_schema(rows, frozen_pass.keep, TRAINED_SCHEMA)
    if weights.tail is not None:
        rows = rows.unionByName(
            weights.fetch(rows, "group", frozen_pass.needed_by_shard),
            allowMissingColumns=True,
        )
        rows = rows.repartitionById(n_tasks, "group").sortWithinPartitions(
            *sort_columns
        )
    if _should_use_jvm(n_tokens, weights, settings):
        return TrainingResult(
            model,
            checkpoint(_train_in_jvm(rows, weights, frozen_pass, schema)),
            settings,
        )
    return TrainingResult(
        model,
        checkpoint(weights.map_groups(rows, "group", frozen_pass.train_shards, schema)),
        settings,
    )


def embed_in_parts(
    corpus: DataFrame,
    model: WordModel,
    part_tokens: int,
    settings: TrainingSettings = FROZEN,
) -> DataFrame:
    """Embed very large tags by training parts of about ``part_tokens`` in parallel and averaging their vectors."""
    return train_in_parts(embed_tags, corpus, model, settings, part_tokens).vectors


def embed_rows(
    rows: DataFrame,
    row_key: Sequence[str],
    model: WordModel,
    settings: TrainingSettings = FROZEN,
    keep_empty: bool = True,
) -> DataFrame:
    """Replace each row's ``tokens`` with an in-vocabulary count, ``n_tokens``, and a ``vector`` trained only on them.

    :param row_key: non-null columns that seed a row's initial vector and noise sampling.
    :param keep_empty: whether to keep rows with no in-vocabulary words. They retain their initial vector.
    """
    docs = encode(rows, row_key, model.lexicon).repartition(choose_task_count(rows))
    if not keep_empty:
        docs = docs.filter(F.size("tokens") > 0)
    tags = docs.select(
        F.struct(*rows.drop("tokens").columns).alias("row"),
        F.array(random_bits(settings.seed, "noise", *row_key)).alias("seeds"),
        F.array("tokens").alias("tokens"),
        random_bits(settings.seed, "doc", *row_key).alias("key"),
    )
    frozen_pass = FrozenPass(
        model.noise, model.settings, settings, ["row"], with_losses=False
    )
    estimated_lookups = _estimate_weight_lookups(F.get("tokens", 0), model, settings)
    weights = _select_weights(model, settings)
    schema = extended_schema(tags, frozen_pass.keep, TRAINED_SCHEMA)
    if _should_use_jvm(
        0 if rows.isStreaming else estimate_source_bytes(rows) // _BYTES_PER_TOKEN,
        weights,
        settings,
    ):
        trained = _train_in_jvm(
            weights.with_fetched(
                tags, estimated_lookups, frozen_pass.needed_by_tags, ["key"]
            ),
            weights,
            frozen_pass,
            schema,
        )
    else:
        trained = weights.fetch_for_rows(
            tags,
            estimated_lookups,
            frozen_pass.needed_by_tags,
            frozen_pass.train_tags,
            schema,
            ["key"],
        )
    return trained.select("row.*", "n_tokens", "vector")
