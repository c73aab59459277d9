"""Vectorized training of many document vectors against trainable output weights within a task.

With noise sampled per token, the tokens of a batch share few outputs, so dense matrix products over the batch
mostly compute unused pairs. Instead, the tokens are split into lanes, and each step takes one token from every lane.
No tag is longer than a lane, so its vector gets plain token-by-token gradient descent, with no need to split
batches or serialize updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from quillvec.functions.batches import lengths_to_offsets

MAX_LANES = 64
# Longer tags are excluded from lanes, because they would reduce the lane count too much.
MAX_TAG_TOKENS = 2**12
_STEPS_PER_DRAW = 32


def assign_tokens_to_lanes(
    tag_offsets: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the token indices assigned to lanes, in blocks with one row per step, and the unassigned indices."""
    lengths = np.diff(tag_offsets)
    in_lane = (lengths <= MAX_TAG_TOKENS).repeat(lengths)
    tokens = np.flatnonzero(in_lane)
    n_lanes = min(
        MAX_LANES, len(tokens) // lengths[lengths <= MAX_TAG_TOKENS].max(initial=1)
    )
    n_steps = len(tokens) // max(1, n_lanes)
    in_lane[tokens[n_lanes * n_steps :]] = False
    steps = tokens[: n_lanes * n_steps].reshape(n_lanes, n_steps).T.copy()
    step_blocks = [
        steps[start : start + _STEPS_PER_DRAW]
        for start in range(0, n_steps, _STEPS_PER_DRAW)
    ]
    return step_blocks, np.flatnonzero(~in_lane)


def _find_shared_outputs(
    targets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per step, the outputs used by multiple pairs, those pairs, and their flat (shared output, lane) indices."""
    n_steps, n_lanes, n_targets = targets.shape
    index_bits = (n_lanes * n_targets).bit_length()
    sorted_keys = np.sort(
        targets.reshape(n_steps, -1) << index_bits | np.arange(n_lanes * n_targets)
    )
    words = sorted_keys >> index_bits
    is_repeat = np.zeros((n_steps, sorted_keys.shape[1] + 1), bool)
    is_repeat[:, 1:-1] = words[:, 1:] == words[:, :-1]
    duplicate_indices = np.flatnonzero(is_repeat[:, :-1] | is_repeat[:, 1:])
    is_first = ~is_repeat[:, :-1].take(duplicate_indices)
    pairs = sorted_keys.take(duplicate_indices) & (2**index_bits - 1)
    shared = words.take(duplicate_indices[is_first])
    n_shared_before = lengths_to_offsets(is_first)
    offsets = duplicate_indices.searchsorted(
        np.arange(n_steps + 1) * sorted_keys.shape[1]
    )
    flat_indices = (
        n_shared_before[1:] - 1 - n_shared_before[offsets[:-1]].repeat(np.diff(offsets))
    ) * n_lanes + pairs // n_targets
    for (start, end), (shared_start, shared_end) in zip(
        pairwise(offsets.tolist()), pairwise(n_shared_before[offsets].tolist())
    ):
        yield shared[shared_start:shared_end], pairs[start:end], flat_indices[start:end]


def train_lanes(
    inputs: np.ndarray,
    outputs: np.ndarray,
    rows: np.ndarray,
    targets: np.ndarray,
    rates: np.ndarray,
    max_margin_change: float,
) -> np.ndarray:
    """Apply an in-place logistic gradient update for every input-output pair and return the pre-update margins.

    All pairs in a step read the values from before that step.

    :param rows: the input row for each step and lane. Rows must be distinct within a step.
    :param targets: for each step and lane, the output with label 1 followed by those with label 0.
    :param rates: the learning rate of each pair.
    :param max_margin_change: limit on the estimated margin change of a shared output. A step that exceeds it splits
        its lanes into two halves and trains them sequentially.
    """
    _, n_lanes, n_targets = targets.shape
    margins = np.empty(targets.shape, inputs.dtype)
    signs = np.full(targets.shape[1:], -1, inputs.dtype)
    signs[:, 0] = 1
    # Stack each lane's outputs and input, so that one small matrix product computes all their new values.
    update_matrices = np.tile(
        np.eye(n_targets + 1, dtype=inputs.dtype), (n_lanes, 1, 1)
    )
    old, new = np.empty((2, n_targets + 1, n_lanes, inputs.shape[1]), inputs.dtype)
    step_outputs = old[:-1]
    step_inputs = old[-1]
    old_by_lane = old.swapaxes(0, 1)
    new_by_lane = new.swapaxes(0, 1)
    # View each row as a single void scalar, so that writing it back is one copy.
    all_outputs, new_outputs = (
        matrix.view(f"V{outputs[0].nbytes}") for matrix in (outputs, new[:-1])
    )
    steps = zip(
        rows,
        targets.swapaxes(1, 2).copy(),
        rates / 2,
        margins,
        _find_shared_outputs(targets),
    )
    for step, (
        step_rows,
        step_targets,
        half_rates,
        step_margins,
        (shared, pairs, flat_indices),
    ) in enumerate(steps):
        inputs.take(step_rows, 0, step_inputs, "clip")
        outputs.take(step_targets, 0, step_outputs, "clip")
        # label - sigmoid(x) equals (sign - tanh(x / 2)) / 2.
        errors = (
            signs
            - np.tanh(0.5 * np.matvec(old_by_lane[:, :-1], step_inputs, step_margins))
        ) * half_rates
        shared_errors = np.zeros((len(shared), n_lanes), inputs.dtype)
        np.add.at(shared_errors.ravel(), flat_indices, errors.take(pairs))
        if n_lanes > 1 and np.count_nonzero(
            np.abs(shared_errors).dot(np.vecdot(step_inputs, step_inputs))
            > max_margin_change
        ):
            for half in (
                np.s_[step : step + 1, : n_lanes // 2],
                np.s_[step : step + 1, n_lanes // 2 :],
            ):
                margins[half] = train_lanes(
                    inputs,
                    outputs,
                    rows[half],
                    targets[half],
                    rates[half],
                    max_margin_change,
                )
            continue
        update_matrices[:, -1, :-1] = update_matrices[:, :-1, -1] = errors
        np.matmul(update_matrices, old_by_lane, new_by_lane)
        new_shared = outputs.take(shared, 0) + shared_errors @ step_inputs
        all_outputs.put(step_targets, new_outputs)
        inputs[step_rows], outputs[shared] = new[-1], new_shared
    return margins
