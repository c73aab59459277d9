"""Task-local joint training of one shard on a chunk of its documents.

Tokens are processed in mini-batches, so each step is three matrix products over the distinct
inputs and words of the batch (following Ji et al., 2016). A batch takes a short run of tokens from each
of several positions in the chunk, which keeps the update to any one document vector small.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat, starmap
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from quillvec.functions.batches import lengths_to_offsets, parent_indices
from quillvec.functions.draws import bits_to_index
from quillvec.functions.matrices import log1p_exp, row_ranges
from quillvec.operators.lexicon import WordModel
from quillvec.operators.noise import (
    NoiseTable,
    ExcludeDocumentSampler,
    generate_noise_bits,
)
from quillvec.operators.side_table import find_rank_indices
from quillvec.settings import ModelSettings, TrainingSettings
from quillvec.training.documents import TokenBatch
from quillvec.training.lanes import assign_tokens_to_lanes, train_lanes

# A batch has RUNS runs of RUN_TOKENS tokens. Noise is sampled for _BATCHES_PER_DRAW batches at a time.
RUNS = 8
RUN_TOKENS = 8
_BATCHES_PER_DRAW = 64
# Above this bound on a row's curvature, a batched update would overshoot where sequential updates saturate.
_MAX_CURVATURE = 2
# Halving preserves pair order, but each half costs as much as a full batch. After this many halvings in a
# chunk, inputs that would overshoot fall back to strided block updates.
MAX_HALVINGS = 256
# That cost is negligible for chunks of up to this many tokens, so they always preserve pair order.
_SHORT_CHUNK_TOKENS = 2**15
# Longer chunks are trained in lanes if only document vectors are learned and noise is exclusive.
LANE_CHUNK_TOKENS = 2**17
# Preallocated because NumPy would otherwise create these scalar arrays on every call.
_HALF = np.array(0.5, np.float32)
_ONE = np.array(1, np.float32)


def distinct(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate each list in a flattened array. Return sorted unique ids, their offsets and per-list inverse indices."""
    list_indices = parent_indices(offsets)
    id_bits = int(ids.max(initial=0)).bit_length()
    index_bits = len(ids).bit_length()
    packed = np.sort(
        (list_indices << id_bits | ids) << index_bits | np.arange(len(ids))
    )
    keys = packed >> index_bits
    is_new = np.diff(keys, prepend=-1) > 0
    cumulative_counts = lengths_to_offsets(is_new)
    inverse = np.empty(len(ids), np.int64)
    unique_offsets = cumulative_counts[offsets]
    inverse[packed & (2**index_bits - 1)] = cumulative_counts[1:] - (
        unique_offsets + 1
    ).take(list_indices)
    return keys.compress(is_new) & (2**id_bits - 1), unique_offsets, inverse


def pieces(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the slices of ``values`` between consecutive offsets."""
    return (values[segment] for segment in starmap(slice, pairwise(offsets.tolist())))


def iter_batch_positions(n_tokens: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token positions and non-padding mask for each group of batches, with one batch per row."""
    n_batches = -(-n_tokens // (RUNS * RUN_TOKENS))
    first_batch = (
        np.arange(RUNS)[:, None] * n_batches * RUN_TOKENS + np.arange(RUN_TOKENS)
    ).ravel()
    for start in range(0, n_batches, _BATCHES_PER_DRAW):
        positions = (
            np.arange(start, min(start + _BATCHES_PER_DRAW, n_batches))[:, None]
            * RUN_TOKENS
            + first_batch
        )
        yield np.minimum(positions, n_tokens - 1), positions < n_tokens


class MarginRecords(NamedTuple):
    """Selected ``links`` of a batch in ascending order, their ``cells``, and a buffer for their pre-update ``margins``."""

    links: np.ndarray
    cells: np.ndarray
    margins: np.ndarray

    def between(self, start: int, end: int) -> MarginRecords:
        """Return the records for the sub-batch of links in ``[start, end)``."""
        selection = slice(*self.links.searchsorted((start, end)))
        return MarginRecords(
            self.links[selection] - start,
            self.cells[selection],
            self.margins[selection],
        )


class MiniBatch(NamedTuple):
    """Training pairs, stored as flat indices (cells) into the matrix of input ``rows`` by output ``columns``.

    Link i has the positive pair ``seen[i]`` and the negative pairs ``noise[i]``. The index one past the last
    cell is a sentinel for a missing pair. Document rows come after word rows.
    """

    rows: np.ndarray
    columns: np.ndarray
    seen: np.ndarray
    noise: np.ndarray

    def train(
        self,
        inputs: np.ndarray,
        outputs: np.ndarray,
        rate: float,
        losses: np.ndarray | None,
        first_doc: int,
        allowance: float = math.inf,
        margin_records: MarginRecords | None = None,
    ) -> int:
        """Apply a logistic SGD step to every pair in place, accumulating ``losses``, if given, from ``first_doc`` on.

        All gradients use the pre-update values. If that would overshoot, as with a very frequent word, the
        links are split into two halves that are trained sequentially. Returns the number of halvings.

        :param allowance: the halving budget. An input's links are contiguous, so separating them takes many halvings.
            Once it is exhausted, inputs that would overshoot fall back to :func:`_train_strided_blocks`.
        :param margin_records: populated for callers that compute the losses of many batches at once.
        """
        rows, columns, cells, noise_cells = self
        batch_inputs = inputs.take(rows, 0)
        batch_outputs = outputs.take(columns, 0)
        margins = _compute_margins(batch_inputs, batch_outputs, allowance < math.inf)
        pos_rates = _accumulate_rates(cells, rate, margins)
        half_neg_rates = _accumulate_rates(noise_cells.ravel(), rate / 2, margins)
        flat_grads = np.empty(margins.size + 1, margins.dtype)
        flat_grads[-1], grads = 0, flat_grads[:-1].reshape(margins.shape)
        # 2 * sigmoid(x) = 1 + tanh(x / 2). Positive cells are sparse, so they are processed by index.
        np.tanh(np.multiply(margins, _HALF, grads), grads)
        grads += _ONE
        link_rates = pos_rates.take(cells, mode="clip")
        pos_grads = flat_grads[cells]
        pos_grads *= _HALF
        pos_grads *= link_rates
        np.subtract(link_rates, pos_grads, pos_grads)
        grads *= half_neg_rates
        neg_grads = flat_grads[cells]

        # Approximate a pair's second derivative by half the magnitude of its gradient.
        flat_grads[cells], limit, squared_norms = (
            pos_grads + neg_grads,
            2 * _MAX_CURVATURE,
            np.vecdot(batch_outputs, batch_outputs),
        )
        input_curvature = grads.dot(squared_norms)
        output_curvature = np.vecdot(batch_inputs, batch_inputs).dot(grads)
        should_halve = (peak_curvature := _largest(input_curvature)) > limit
        if use_blocks := should_halve and allowance <= 0:
            (unstable_rows,) = (input_curvature > limit).nonzero()
            half_pos_rates = pos_rates.take(unstable_rows, 0) * _HALF
            half_rates = half_neg_rates.take(unstable_rows, 0)
            grads_at_zero = half_rates - half_pos_rates
            half_rates += half_pos_rates
            # Blocks cannot separate duplicates of a pair. Halving does so quickly if they exceed the run length.
            duplicate_threshold = (RUN_TOKENS + 0.5) * rate / 2
            should_halve = (
                _largest(half_rates) > duplicate_threshold
                and _largest(
                    grads.take(unstable_rows, 0)
                    * squared_norms
                    * (half_rates > duplicate_threshold)
                )
                > limit
            )
        if len(cells) > 1 and (should_halve or _largest(output_curvature) > limit):
            n_halvings = 1
            for start, end in pairwise([0, (len(cells) + 1) // 2, len(cells)]):
                sub_batch = MiniBatch(
                    rows, columns, cells[start:end], noise_cells[start:end]
                )
                sub_records = margin_records and margin_records.between(start, end)
                n_halvings += sub_batch.train(
                    inputs,
                    outputs,
                    rate,
                    losses,
                    first_doc,
                    allowance - n_halvings,
                    sub_records,
                )
            return n_halvings

        flat_grads[cells] = neg_grads - pos_grads
        new_inputs = grads @ batch_outputs
        np.subtract(batch_inputs, new_inputs, new_inputs)
        if use_blocks:
            # The pairs of a link are always updated together, so a block need not be smaller than one link.
            max_links = (
                2
                * np.add.reduce(half_rates, 1).max()
                / rate
                / (1 + noise_cells.size // len(cells))
            )
            n_blocks = math.ceil(min(peak_curvature / limit, max_links))
            unstable_inputs = batch_inputs.take(unstable_rows, 0)
            margins[unstable_rows], block_grads, input_snapshots = (
                _train_strided_blocks(
                    unstable_inputs, batch_outputs, grads_at_zero, half_rates, n_blocks
                )
            )
            new_inputs[unstable_rows], grads[unstable_rows] = unstable_inputs, 0
            grads = np.concatenate([grads, block_grads])
            batch_inputs = np.concatenate([batch_inputs, input_snapshots])
        # With a single input, as in a large tag, only ``dot`` dispatches to BLAS.
        batch_outputs -= (
            grads.T @ batch_inputs if len(grads) > 1 else grads.T.dot(batch_inputs)
        )
        inputs[rows], outputs[columns] = new_inputs, batch_outputs
        if margin_records:
            margins.take(margin_records.cells, None, margin_records.margins, "clip")
        if losses is not None and (first_doc_row := rows.searchsorted(first_doc)) < len(
            rows
        ):
            margins = margins[first_doc_row:]
            pos_rates = pos_rates[first_doc_row:]
            all_negative_loss = np.vecdot(
                pos_rates + 2 * half_neg_rates[first_doc_row:], log1p_exp(margins)
            )
            losses[rows[first_doc_row:]] += (
                all_negative_loss - np.vecdot(pos_rates, margins)
            ) / rate
        return 0


def _largest(values: np.ndarray) -> float:
    """Return the maximum, or 0 if empty. Three times as fast as ``max`` on short arrays."""
    return values.item(values.argmax()) if values.size else 0


def _compute_margins(
    inputs: np.ndarray, outputs: np.ndarray, allow_reorder: bool
) -> np.ndarray:
    """Return ``inputs @ outputs.T``.

    ``allow_reorder`` permits a different summation order, so BLAS need not repack many outputs for a few inputs.
    """
    if allow_reorder and len(inputs) * RUN_TOKENS < len(outputs):
        return (outputs @ inputs.T.copy()).T.copy()
    return inputs @ outputs.T


def _accumulate_rates(cells: np.ndarray, rate: float, like: np.ndarray) -> np.ndarray:
    """Return a matrix shaped as ``like``, with ``rate`` added once per occurrence of each cell."""
    totals = np.zeros(like.size + 1, like.dtype)
    np.add.at(totals, cells, like.dtype.type(rate))
    return totals[:-1].reshape(like.shape)


def _train_strided_blocks(
    inputs: np.ndarray,
    outputs: np.ndarray,
    grads_at_zero: np.ndarray,
    half_rates: np.ndarray,
    n_blocks: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Update all inputs in place against each strided block of outputs, ``outputs[i::n_blocks]``, in sequence.

    Each output is in exactly one block, so its update can be deferred to the end. Returns the margins and, for that
    update, two rows per block and input: the loss gradient with respect to the margins, and a snapshot of the input.

    :param grads_at_zero: that gradient at a margin of 0, per input and output.
    :param half_rates: half the summed learning rates of the pairs, per input and output.
    """
    n_blocks = min(n_blocks, len(outputs))
    margins = np.empty_like(half_rates)
    grads = np.zeros((n_blocks, *half_rates.shape), inputs.dtype)
    input_snapshots = np.empty((n_blocks, *inputs.shape), inputs.dtype)
    for block in range(n_blocks):
        block_outputs = outputs[block::n_blocks]
        margins[:, block::n_blocks] = grad = inputs @ block_outputs.T
        # sigmoid(x) - label equals 1 / 2 - label + tanh(x / 2) / 2.
        np.tanh(np.multiply(grad, _HALF, grad), grad)
        grad *= half_rates[:, block::n_blocks]
        grad += grads_at_zero[:, block::n_blocks]
        grads[block, :, block::n_blocks], input_snapshots[block] = grad, inputs
        inputs -= grad @ block_outputs
    return (
        margins,
        grads.reshape(-1, len(outputs)),
        input_snapshots.reshape(-1, inputs.shape[1]),
    )


def halving_allowance(tokens: TokenBatch) -> float:
    """Return the number of halvings allowed before a chunk falls back to strided block updates."""
    return MAX_HALVINGS if len(tokens.words) > _SHORT_CHUNK_TOKENS else math.inf


def train_batches(
    batches: Iterable[MiniBatch],
    inputs: np.ndarray,
    outputs: np.ndarray,
    rate: float,
    first_doc: int,
    allowance: float,
) -> np.ndarray:
    """Train on a chunk's batches in place. Return the total loss of each input from ``first_doc`` on."""
    losses = np.zeros(len(inputs))
    for batch in batches:
        allowance -= batch.train(inputs, outputs, rate, losses, first_doc, allowance)
    return losses[first_doc:]


class CopyOnAccessRows:
    """Shard-local copies of the accessed rows of a ``shared`` matrix, packed at the start of ``values``.

    The rest of ``values`` is never written and so uses no memory, except for the last ``n_extra_rows`` rows. Those
    are indexed after the shared rows and are not copies.
    """

    def __init__(self, shared: np.ndarray, n_extra_rows: int = 0) -> None:
        self.shared = shared
        self.values = np.zeros(
            (len(shared) + n_extra_rows, shared.shape[1]), np.float32
        )
        self._places = np.arange(len(self.values))
        self._n_held = 0
        self._places[: len(shared)] = -1

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Return the indices of ``rows`` in ``values``, copying each row on first access."""
        new_rows = np.unique(rows[self._places.take(rows) < 0])
        start, self._n_held = self._n_held, self._n_held + len(new_rows)
        self.values[start : self._n_held], self._places[new_rows] = self.shared[
            new_rows
        ], np.arange(start, self._n_held)
        return self._places.take(rows)

    def read(self, rows: np.ndarray) -> np.ndarray:
        """Return the current values of ``rows`` without adding them to the local copies."""
        result = self.shared[rows]
        local_indices = self._places.take(rows)
        result[local_indices >= 0] = self.values[local_indices[local_indices >= 0]]
        return result

    def give_back(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of copied row indices and their deltas from the shared matrix, then release all copies."""
        copied_rows = np.flatnonzero(self._places[: len(self.shared)] >= 0)
        for row_range in row_ranges(len(copied_rows), self.shared.shape[1]):
            rows = copied_rows[row_range]
            yield rows, self.values.take(self._places[rows], axis=0) - self.shared[rows]
        self._places[copied_rows], self._n_held = -1, 0


class _InPlaceRows(NamedTuple):
    """A substitute for :class:`CopyOnAccessRows` when the whole matrix may be modified in place."""

    values: np.ndarray
    used: np.ndarray

    def places(self, rows: np.ndarray) -> np.ndarray:
        self.used[rows[rows < len(self.used)]] = True
        return rows


class ShardPass(Protocol):
    """Interface for one epoch of training on a shard."""

    epoch: int

    def needed(self, tokens: TokenBatch) -> Iterator[np.ndarray]:
        """Yield the ranks of the lexicon rows that :meth:`train` uses for these tokens."""

    def train(
        self,
        tokens: TokenBatch,
        entries: pa.RecordBatch,
        inputs: CopyOnAccessRows,
        outputs: CopyOnAccessRows,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train in place. Return each tag's total loss and noise word count.

        :param entries: the lexicon rows whose weights are in ``outputs``.
        :param inputs: those words' vectors, followed by the tags' vectors.
        """


@dataclass(frozen=True)
class NegativeSamplingPass:
    """A :class:`ShardPass` that trains with negative sampling.

    Each token is classified against its noise words using its document's vector, if ``learn_docs`` is set,
    and using the vectors of its context words, if ``settings.learn_words`` is set.

    :param keep_order: preserve pair order by never using lanes or strided blocks; affordable for a bounded-size pass.
    """

    table: NoiseTable
    model_settings: ModelSettings
    settings: TrainingSettings
    learn_docs: bool
    epoch: int
    keep_order: bool = False

    @classmethod
    def of(
        cls,
        model: WordModel,
        settings: TrainingSettings,
        epoch: int,
        learn_docs: bool = True,
    ) -> NegativeSamplingPass:
        return cls(model.noise, model.settings, settings, learn_docs, epoch)

    def needed(self, tokens: TokenBatch) -> Iterator[np.ndarray]:
        yield tokens.words
        samples = _ChunkSamples(self, tokens)
        yield from (
            samples.noise(positions)[0]
            for positions, _ in iter_batch_positions(len(tokens.words))
        )

    def train(
        self,
        tokens: TokenBatch,
        entries: pa.RecordBatch,
        inputs: CopyOnAccessRows,
        outputs: CopyOnAccessRows,
    ) -> tuple[np.ndarray, np.ndarray]:
        rate = self.settings.rate_in(self.epoch)
        allowance = math.inf if self.keep_order else halving_allowance(tokens)
        samples = _ChunkSamples(self, tokens)
        n_words = len(entries)
        n_tags = len(tokens.tag_offsets) - 1
        losses = np.zeros(n_tags)
        noise_counts = np.zeros(n_tags, np.int64)
        words = find_rank_indices(tokens.words, entries)

        def accumulate_metrics(
            tags: np.ndarray, has_noise: np.ndarray, margins: np.ndarray | None
        ) -> None:
            np.add.at(noise_counts, tags[has_noise], self.model_settings.n_noise)
            if margins is not None:
                np.add.at(losses, tags, _compute_token_losses(margins, has_noise))

        lane_positions, batch_positions = self._order(tokens)
        for positions in lane_positions:
            (noise, has_noise), tags = (
                samples.noise(positions),
                samples.tag_of[positions],
            )
            targets = outputs.places(
                np.dstack([words[positions], find_rank_indices(noise, entries)])
            )
            rates = np.full(targets.shape, rate, np.float32)
            rates[~has_noise, 1:] = 0
            margins = train_lanes(
                inputs.values,
                outputs.values,
                n_words + tags,
                targets,
                rates,
                2 * _MAX_CURVATURE,
            )
            accumulate_metrics(
                tags.ravel(), has_noise.ravel(), margins.reshape(tags.size, -1)
            )
        for positions, is_valid in iter_batch_positions(len(batch_positions)):
            links = samples.links(entries, words, batch_positions[positions], is_valid)
            for batch, margin_records in links.batches(inputs, outputs):
                allowance -= batch.train(
                    inputs.values,
                    outputs.values,
                    rate,
                    None,
                    n_words,
                    allowance,
                    margin_records,
                )
            accumulate_metrics(
                links.tags, links.has_noise, links.readings and links.readings.margins
            )
        return losses, noise_counts

    def _order(self, tokens: TokenBatch) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the token positions to train in lanes, if any, and in batches; see :func:`assign_tokens_to_lanes`."""
        supports_lanes = (
            self.learn_docs
            and self.settings.exclusive_noise
            and not self.settings.learn_words
        )
        if (
            supports_lanes
            and len(tokens.words) > LANE_CHUNK_TOKENS
            and tokens.predicted.all()
            and not self.keep_order
        ):
            return assign_tokens_to_lanes(tokens.tag_offsets)
        return [], np.arange(len(tokens.words))

    def run(
        self,
        tokens: TokenBatch,
        entries: pa.RecordBatch,
        inputs: np.ndarray,
        outputs: np.ndarray,
        used: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run :meth:`train` on whole matrices, setting ``used`` for every entry whose weights may have changed."""
        return self.train(
            tokens, entries, _InPlaceRows(inputs, used), _InPlaceRows(outputs, used)
        )


class _ConcatenatedBatches(NamedTuple):
    """Several batches concatenated into one, with the ``offsets`` of their rows, columns, links and predicted tokens."""

    batch: MiniBatch
    offsets: np.ndarray
    readings: MarginRecords | None
    tags: np.ndarray
    has_noise: np.ndarray

    def batches(
        self, inputs: CopyOnAccessRows, outputs: CopyOnAccessRows
    ) -> Iterator[tuple[MiniBatch, MarginRecords | None]]:
        """Yield each batch, reindexed into ``inputs`` and ``outputs``, with the margin records of its documents."""
        (rows, columns, seen, noise), (
            row_offsets,
            column_offsets,
            link_offsets,
            token_offsets,
        ) = (self.batch, self.offsets)
        local_indices = pieces(inputs.places(rows), row_offsets), pieces(
            outputs.places(columns), column_offsets
        )
        batches = map(
            MiniBatch,
            *local_indices,
            pieces(seen, link_offsets),
            pieces(noise, link_offsets),
        )
        if self.readings is None:
            return zip(batches, repeat(None))
        return zip(
            batches,
            map(
                MarginRecords,
                *(pieces(field, token_offsets) for field in self.readings),
            ),
        )


def _compute_token_losses(margins: np.ndarray, has_noise: np.ndarray) -> np.ndarray:
    """Return each token's loss. A row of ``margins`` holds the target word's margin, then those of the noise words."""
    signed_margins = margins.T.copy()
    signed_margins[0] *= -1
    losses = log1p_exp(signed_margins)
    return losses[0] + losses[1:].sum(axis=0, dtype=np.float64) * has_noise


class _ChunkSamples:
    """The context windows, noise words and resulting links for one pass over a chunk. Independent of the weights."""

    def __init__(self, shard_pass: NegativeSamplingPass, tokens: TokenBatch) -> None:
        self._pass = shard_pass
        self._tokens = tokens
        self.tag_of = parent_indices(tokens.tag_offsets)
        settings = shard_pass.settings
        table = shard_pass.table
        window_size = shard_pass.model_settings.window_size
        self._exclusive = settings.exclusive_noise and ExcludeDocumentSampler(
            table, tokens.words, tokens.doc_offsets
        )
        self._reaches = settings.learn_words and tokens.reaches(
            shard_pass.epoch, window_size
        )

    def noise(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the noise sets for a group of batches, and a mask of the tokens that have noise words.

        Token i of a batch uses noise set i modulo the number of sets, so the runs of a batch share
        their sets and no set repeats within a run. Exclusive noise requires one set per token.
        """
        table = self._pass.table
        seed_positions = positions if self._exclusive else positions[:, :RUN_TOKENS]
        bits = generate_noise_bits(
            self._tokens.keys[seed_positions],
            self._pass.epoch,
            self._pass.model_settings.n_noise,
        )
        if self._exclusive:
            return (
                self._exclusive.draw(positions, bits),
                self._exclusive.possible[positions],
            )
        return table.words_at(bits_to_index(bits, table.length)), np.ones(
            positions.shape, bool
        )

    def links(
        self,
        entries: pa.RecordBatch,
        words: np.ndarray,
        positions: np.ndarray,
        is_valid: np.ndarray,
    ) -> _ConcatenatedBatches:
        """Build one group of batches from :func:`iter_batch_positions`. ``words`` maps the chunk's tokens to ``entries``."""
        is_valid, (noise_sets, has_noise) = is_valid & self._tokens.predicted[
            positions
        ], self.noise(positions)
        (n_batches, n_tokens), (_, n_sets, n_noise) = positions.shape, noise_sets.shape
        tags = self.tag_of[positions[is_valid]]
        token_offsets = lengths_to_offsets(is_valid.sum(axis=1))
        link_input, link_token, token_link_offsets = self._inputs(
            words, positions.ravel(), is_valid.ravel()
        )
        link_offsets = token_link_offsets[::n_tokens]
        last_links = token_link_offsets[1:][is_valid.ravel()] - 1
        if self._pass.learn_docs:
            link_input[last_links] = len(entries) + tags

        targets = np.hstack(
            [
                words[positions],
                find_rank_indices(noise_sets.reshape(n_batches, -1), entries),
            ]
        )
        rows, row_offsets, row_indices = distinct(link_input, link_offsets)
        columns, column_offsets, column_indices = distinct(
            targets.ravel(), np.arange(n_batches + 1) * targets.shape[1]
        )
        column_indices = column_indices.reshape(targets.shape)
        widths = np.diff(column_offsets)
        row_indices *= widths.repeat(np.diff(link_offsets))
        positive_cells = row_indices + column_indices[:, :n_tokens].take(link_token)
        noise_cells = (
            np.tile(column_indices[:, n_tokens:], n_tokens // n_sets)
            .reshape(-1, n_noise)
            .take(link_token, axis=0)
        )
        noise_cells += row_indices[:, None]
        if not has_noise.all():
            links_without_noise = np.flatnonzero(~has_noise.take(link_token))
            noise_cells[links_without_noise] = (np.diff(row_offsets) * widths)[
                link_token[links_without_noise] // n_tokens, None
            ]

        margin_records = None
        if self._pass.learn_docs:
            cells = np.column_stack(
                [positive_cells.take(last_links), noise_cells.take(last_links, axis=0)]
            )
            batch_link_indices = last_links - link_offsets[:-1].repeat(
                np.diff(token_offsets)
            )
            margin_records = MarginRecords(
                batch_link_indices, cells, np.empty(cells.shape, np.float32)
            )
        offsets = np.array([row_offsets, column_offsets, link_offsets, token_offsets])
        return _ConcatenatedBatches(
            MiniBatch(rows, columns, positive_cells, noise_cells),
            offsets,
            margin_records,
            tags,
            has_noise[is_valid],
        )

    def _inputs(
        self, words: np.ndarray, positions: np.ndarray, is_valid: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each link's input and token, and the offsets of each token's links.

        A link pairs a token with one input that predicts it: each context word, then a slot reserved for its document.
        """
        if not self._reaches:
            offsets = lengths_to_offsets(is_valid & self._pass.learn_docs)
            return np.empty(offsets[-1], np.int64), parent_indices(offsets), offsets
        n_left, n_right = (
            window_sizes.take(positions) for window_sizes in self._reaches
        )
        offsets = lengths_to_offsets(
            (n_left + n_right + self._pass.learn_docs) * is_valid
        )
        link_token = parent_indices(offsets)
        context_positions = np.arange(offsets[-1]) + (
            positions - n_left - offsets[:-1]
        ).take(link_token)
        context_positions += context_positions >= positions.take(link_token)
        return words.take(context_positions, mode="clip"), link_token, offsets
