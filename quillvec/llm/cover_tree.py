"""In-memory cover trees of unit vectors (Beygelzimer et al., 2006) and dual-tree traversal (Curtin et al., 2013).

Each node covers a contiguous range of the tree's points and is centred on the first of them. Its children cover
that range with balls of half the level's radius, and the first child has the same centre as its parent.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

import numpy as np

from quillvec.functions.batches import (
    chunk_ranges,
    lengths_to_offsets,
    parent_indices,
    element_positions,
)
from quillvec.functions.matrices import paired_dots
from quillvec.llm.arrays import run_offsets

# Margin applied to every bound. The rounding error of distances derived from dot products is far smaller.
DISTANCE_TOLERANCE = 1e-6
_ROWS_PER_PRODUCT = 128
# Node pairs with at least this many child pairs are compared with a dedicated matrix multiplication.
_WIDE_PAIR_THRESHOLD = 512
_PAIRS_PER_STEP = 2**16

NodePairs = tuple[np.ndarray, np.ndarray]


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``. Points with no such centre become new centres."""
    assignments = np.full(len(points), -1)
    pending = np.arange(len(points))
    while len(pending):
        candidates = points[pending]
        uncovered = np.ones(len(pending), bool)
        for row, within_radius in enumerate(
            candidates[:_ROWS_PER_PRODUCT] @ candidates.T >= 1 - radius**2 / 2
        ):
            if uncovered[row]:
                within_radius[row] = True
                covered = np.flatnonzero(within_radius & uncovered)
                assignments[pending[covered]], uncovered[covered] = pending[row], False
        pending = pending[uncovered]
    return assignments


class CoverTree(NamedTuple):
    """Array-backed cover tree: ``points`` in tree order, plus each node's point range, radius and child range.

    Node 0 is the root. A leaf holds a single point and is its own only child.
    """

    points: np.ndarray
    first: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree from one or more points. Return it with the input index of each point in tree order."""
        order = np.arange(len(points))
        ranges = [(0, len(points))]
        nodes = []
        for node, (first, end) in enumerate(ranges):
            if end - first == 1:
                nodes.append((0.0, node, 1))
                continue
            members = points[order[first:end]]
            radius = chord_distance((members @ members[0]).min())
            if radius < DISTANCE_TOLERANCE:
                assignments = np.arange(len(members))
            else:
                # Skip levels at which the node would be its own only child.
                assignments = greedy_net(
                    members,
                    2.0 ** np.ceil(np.log2(radius - DISTANCE_TOLERANCE / 2)) / 2,
                )
            child_order = np.argsort(assignments, kind="stable")
            order[first:end] = order[first:end][child_order]
            child_offsets = (first + run_offsets(assignments[child_order])).tolist()
            nodes.append((radius, len(ranges), len(child_offsets) - 1))
            ranges += zip(child_offsets, child_offsets[1:])
        return (
            cls(
                points[order], *map(np.array, zip(*ranges)), *map(np.array, zip(*nodes))
            ),
            order,
        )

    def to_bytes(self) -> bytes:
        stream = BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        stream = BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def children(self, node: int) -> np.ndarray:
        return self.first_child[node] + np.arange(self.n_children[node])


def _wide_child_pairs(
    left: CoverTree, a: int, right: CoverTree, b: int, max_distance: float
) -> Iterator[NodePairs]:
    """Yield the child pairs of nodes ``a`` and ``b`` whose balls are within ``max_distance`` of each other."""
    rows = left.children(a)
    columns = right.children(b)
    s = left.radius[rows] + max_distance / 2
    t = right.radius[columns] + max_distance / 2
    # |x - y| <= s + t means x.y + s t + s^2 / 2 + t^2 / 2 >= 1. Three extra columns make this a single matmul.
    left_matrix = np.column_stack(
        [left.points[left.first[rows]], s, s**2 / 2, np.ones(len(s))]
    )
    right_matrix = np.column_stack(
        [right.points[right.first[columns]], t, np.ones(len(t)), t**2 / 2]
    ).T
    for start in range(0, len(rows), _ROWS_PER_PRODUCT):
        row, column = np.divmod(
            np.flatnonzero(
                left_matrix[start : start + _ROWS_PER_PRODUCT] @ right_matrix >= 1
            ),
            len(columns),
        )
        yield rows[start + row], columns[column]


def _child_pairs(
    left: CoverTree, a: np.ndarray, right: CoverTree, b: np.ndarray, max_distance: float
) -> Iterator[NodePairs]:
    pair_counts = left.n_children[a] * right.n_children[b]
    is_wide = pair_counts >= _WIDE_PAIR_THRESHOLD
    for left_node, right_node in zip(a[is_wide], b[is_wide]):
        yield from _wide_child_pairs(left, left_node, right, right_node, max_distance)
    a, b = a[~is_wide], b[~is_wide]
    for chunk, _, offsets in chunk_ranges(
        lengths_to_offsets(pair_counts[~is_wide]), _PAIRS_PER_STEP
    ):
        left_nodes = a[chunk][parent_indices(offsets)]
        right_nodes = b[chunk][parent_indices(offsets)]
        row, column = np.divmod(
            element_positions(offsets), right.n_children[right_nodes]
        )
        yield left.first_child[left_nodes] + row, right.first_child[
            right_nodes
        ] + column


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[NodePairs]:
    """Yield node pairs whose point pairs all meet ``min_cosine``, covering each such point pair exactly once.

    A node pair is pruned if its balls are too far apart, accepted if they lie entirely within the distance
    threshold of each other, and otherwise expanded into its child pairs.
    """
    max_distance = chord_distance(min_cosine)

    def visit(a: np.ndarray, b: np.ndarray) -> Iterator[NodePairs]:
        cosines = paired_dots(left.points, left.first[a], right.points, right.first[b])
        distances = chord_distance(cosines)
        radii = left.radius[a] + right.radius[b]
        both_leaves = (left.first_child[a] == a) & (right.first_child[b] == b)
        linked = np.where(
            both_leaves,
            cosines >= min_cosine,
            distances + radii <= max_distance - DISTANCE_TOLERANCE,
        )
        if linked.any():
            yield a[linked], b[linked]
        undecided = (
            ~both_leaves
            & ~linked
            & (distances - radii <= max_distance + DISTANCE_TOLERANCE)
        )
        if undecided.any():
            for children in _child_pairs(
                left,
                a[undecided],
                right,
                b[undecided],
                max_distance + DISTANCE_TOLERANCE,
            ):
                yield from visit(*children)

    return visit(np.zeros(1, int), np.zeros(1, int))
