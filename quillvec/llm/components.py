"""Distributed connected components over a DataFrame of edges.

Each iteration contracts the edges within a partition and then applies pointer jumping (repointing each edge
to its grandparent), until each component is a star rooted at its smallest node (after Kiveris et al., 2014).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import to_numpy
from quillvec.operators.skew import join_aggregates
from quillvec.session import checkpoint

LINKS_SCHEMA = "node bigint, parent bigint"
# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_PER_CONTRACTION = 100


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, computed in memory. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _contract_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        endpoints = np.concatenate(
            [to_numpy(column) for column in pa.concat_batches(batch_group).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        parents = nodes[
            local_connected_components(len(nodes), *np.split(node_indices, 2))
        ]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )


def _dealt(links: DataFrame) -> DataFrame:
    """Deduplicate the edges, which also hash-partitions them by both endpoints."""
    return links.select("node", "parent").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``parent``, the smallest node in its component.

    High-degree nodes do not cause skew, regardless of their id. A node's edges are never shuffled to a single
    partition: its minimum parent is aggregated and then joined back with a broadcast or salted join.

    :param links: edges with non-null endpoints ``node`` and ``parent``, in any order.
    """
    while True:
        links = checkpoint(_dealt(links).mapInArrow(_contract_links, LINKS_SCHEMA))
        # Converged once the graph is a forest of stars: each node has one parent or is a parent, never both.
        parents_by_node = links.union(links.select("parent", "parent")).groupBy("node")
        if (
            parents_by_node.agg((F.min("parent") < F.max("parent")).alias("torn"))
            .filter("torn")
            .count()
            == 0
        ):
            return links.distinct()
        min_parents = links.groupBy("node").agg(F.min("parent").alias("lowest"))
        joined = join_aggregates(links, min_parents, "node", ["parent"], "inner")
        joined = join_aggregates(
            joined, min_parents.toDF("parent", "grandparent"), "parent", ["node"]
        )
        # Keep each node's edge to its minimum parent and reattach its other edges to that parent.
        links = joined.selectExpr(
            "if(parent = lowest, node, lowest) AS node",
            "coalesce(grandparent, parent) AS parent",
        )
