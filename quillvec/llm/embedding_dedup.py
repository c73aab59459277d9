"""Exact grouping of near-duplicate embeddings by cosine similarity, using dual-tree traversal of cover trees.

All tasks share a top-level Voronoi partitioning: each vector belongs to the cell of its nearest centre. Cells are
split into blocks of bounded size, with one cover tree per block. Two blocks are compared only if each comes within
the distance threshold of the other's cell. Vectors within half the threshold of a centre form the cell's core. They
are all linked to each other, so they are counted rather than compared and large duplicate groups take linear time.

Pruning efficiency depends on the data. No exact index helps with uniformly distributed high-dimensional vectors,
for which the traversal degrades to tiled matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import to_matrix, to_numpy, with_columns
from quillvec.functions.matrices import row_ranges
from quillvec.llm.components import connected_components, local_connected_components
from quillvec.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    greedy_net,
    find_linked_node_pairs,
)
from quillvec.llm.search import is_finite
from quillvec.operators.skew import join_aggregates
from quillvec.session import checkpoint, get_max_tasks

# Maximum number of values across all centres, which bounds the data sent to every task.
_MAX_CENTRE_VALUES = 2**21
# The block size may be reduced as far as this to increase parallelism.
_SMALL_BLOCK_SIZE = 256
_CELL_KEY = ["size", "centre"]
_BLOCKS_SCHEMA = "size int, centre int, block bigint, reached array<int>, numbers array<bigint>, ids array<bigint>, tree binary"

Centres = dict[int, np.ndarray]


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors, np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    for batch in batches:
        dims = to_numpy(batch["size"])
        yield from (
            (dim, batch.filter(dims == dim)) for dim in np.unique(dims).tolist()
        )


def _centres_for_dimension(centres: Centres, dim: int) -> np.ndarray:
    return centres.get(dim, np.eye(1, dim))


def _choose_centres(
    vectors: DataFrame, max_distance: float, block_size: int
) -> Centres:
    """Select centres with a greedy net over about one sampled vector per block. This affects only performance."""
    count, max_dim = vectors.agg(F.count("*"), F.max("size")).first()
    sample_size = min(
        math.ceil(count / block_size), _MAX_CENTRE_VALUES // (max_dim or 1)
    )
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .select("size", "embedding")
        .toArrow()
    )
    candidates = {
        dim: _unit_vectors(rows["embedding"])
        for dim, rows in _group_by_dimension([sample])
    }
    return {
        dim: points[np.unique(greedy_net(points, max_distance / 2))]
        for dim, points in candidates.items()
    }


def _assign_cells(
    vectors: DataFrame, centres: Centres, max_distance: float
) -> DataFrame:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, batch in _group_by_dimension(batches):
            dim_centres = _centres_for_dimension(centres, dim)
            for rows in row_ranges(len(batch), len(dim_centres)):
                cosines = _unit_vectors(batch["embedding"][rows]) @ dim_centres.T
                centre = cosines.argmax(axis=1).astype(np.int32)
                is_core = (
                    chord_distance(cosines.max(axis=1))
                    <= max_distance / 2 - DISTANCE_TOLERANCE
                )
                yield with_columns(
                    batch[rows], batch.schema.names, centre=centre, core=is_core
                )

    return vectors.mapInArrow(
        assign, f"{vectors.schema.toNullable().toDDL()}, centre int, core boolean"
    )


def _build_block(rows: pa.Table, centres: Centres, max_distance: float) -> pa.Table:
    """Build a block's tree and list the cells whose boundary with its cell is within ``max_distance`` of any vector."""
    tree, order = CoverTree.build(_unit_vectors(rows["embedding"]))
    dim_centres = _centres_for_dimension(centres, rows["size"][0].as_py())
    centre_index = rows["centre"][0].as_py()
    min_margins = np.full(len(dim_centres), np.inf)
    for chunk in row_ranges(len(rows), len(dim_centres)):
        cosines = tree.points[chunk] @ dim_centres.T
        min_margins = np.minimum(
            min_margins, (cosines[:, centre_index, None] - cosines).min(axis=0)
        )
    reachable_cells = np.flatnonzero(
        min_margins
        <= max_distance * chord_distance(dim_centres @ dim_centres[centre_index])
        + DISTANCE_TOLERANCE
    ).astype(np.int32)
    block_columns = {
        "reached": [reachable_cells],
        "numbers": [to_numpy(rows["number"])[order]],
        "ids": [to_numpy(rows["vec_id"])[order]],
        "tree": [tree.to_bytes()],
    }
    return pa.table(
        {name: rows[name][:1] for name in [*_CELL_KEY, "block"]} | block_columns
    )


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """Return each pair of blocks with mutually reachable cells once, as ``left`` and ``right`` keys."""
    reachable_cells = blocks.select(
        "key", *_CELL_KEY, "block", F.explode("reached").alias("other")
    )
    a = reachable_cells.alias("a")
    b = reachable_cells.alias("b")
    mutually_reachable = F.expr(
        "a.size = b.size AND a.centre = b.other AND a.other = b.centre"
    )
    # Core blocks have negative ids, so side "a" of a pair within one cell is always a non-core block.
    pairs = a.filter("centre > other OR (centre = other AND block >= 0)").join(
        b, mutually_reachable
    )
    pairs = pairs.filter("a.centre != b.centre OR a.block >= b.block")
    # Pairs are partitioned by their right block for traversal, so swap half of them to reduce skew.
    should_swap = F.xxhash64("a.key", "b.key") < 0
    keys = F.when(should_swap, F.array("b.key", "a.key")).otherwise(
        F.array("a.key", "b.key")
    )
    return pairs.select(keys[0].alias("left"), keys[1].alias("right"))


def _traverse_block_pair(pair: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    """Return the link count and local component root of each vector with links between the two blocks."""
    sides = [pair[name][0] for name in ("left_block", "right_block")]
    left, right = (CoverTree.from_bytes(side["tree"].as_py()) for side in sides)
    row_numbers, ids = (
        np.concatenate([to_numpy(side[name].values) for side in sides])
        for name in ("numbers", "ids")
    )
    n_left = len(left.points)
    roots = np.arange(len(ids))
    # A node's points are contiguous, so a difference array and a prefix sum update the whole range.
    link_deltas, chain_deltas = np.zeros((2, len(ids) + 1), np.int64)
    for a, b in find_linked_node_pairs(left, right, min_cosine):
        ranges = (left.first[a], left.end[a]), (
            right.first[b] + n_left,
            right.end[b] + n_left,
        )
        for (first, end), (other_first, other_end) in (ranges, ranges[::-1]):
            np.add.at(link_deltas, first, other_end - other_first)
            np.subtract.at(link_deltas, end, other_end - other_first)
            np.add.at(chain_deltas, first, 1)
            np.subtract.at(chain_deltas, end - 1, 1)
        roots = local_connected_components(
            len(ids), roots[ranges[0][0]], roots[ranges[1][0]]
        )[roots]
    connected_to_next = np.flatnonzero(np.cumsum(chain_deltas))
    roots = local_connected_components(
        len(ids), roots[connected_to_next], roots[connected_to_next + 1]
    )[roots]

    n_links = np.cumsum(link_deltas[:-1])
    if pair["left"][0] == pair["right"][0]:
        n_links = np.append(n_links[:n_left] - 1, np.zeros(n_left, np.int64))
    result = pa.record_batch(
        {"number": row_numbers, "n_links": n_links, "node": ids, "parent": ids[roots]}
    )
    return result.filter(n_links > 0)


def _find_links(vectors: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Return partial ``n_links`` counts by row ``number``, each with an edge from ``node`` to a connected ``parent``."""
    max_distance = float(chord_distance(min_cosine))
    n_tasks = get_max_tasks(vectors.sparkSession)
    block_size = min(block_size, max(_SMALL_BLOCK_SIZE, vectors.count() // n_tasks))
    centres = _choose_centres(vectors, max_distance, block_size)
    vectors = checkpoint(
        _assign_cells(vectors, centres, max_distance).withColumn(
            "zone", F.struct(*_CELL_KEY, "core")
        )
    )
    zone_stats = vectors.groupBy("zone").agg(
        F.count("*").alias("n_vectors"), F.min("vec_id").alias("smallest")
    )
    vectors = join_aggregates(vectors, zone_stats, "zone", ["number"], "inner")
    core_links = vectors.filter("core").select(
        "number", F.col("n_vectors") - 1, "vec_id", "smallest"
    )

    block_id = F.pmod(F.xxhash64("number"), F.ceil(F.col("n_vectors") / block_size))
    block_id = F.when(F.col("core"), -1 - block_id).otherwise(block_id).alias("block")
    partitioned = vectors.select(
        *_CELL_KEY, block_id, "number", "vec_id", "embedding"
    ).repartition(n_tasks, *_CELL_KEY, "block")
    blocks = partitioned.groupBy(*_CELL_KEY, "block").applyInArrow(
        lambda rows: _build_block(rows, centres, max_distance), _BLOCKS_SCHEMA
    )
    blocks = checkpoint(blocks.withColumn("key", F.monotonically_increasing_id()))

    pairs = _block_pairs(blocks)
    for side in ("left", "right"):
        trees = blocks.select(
            F.col("key").alias(side),
            F.struct("numbers", "ids", "tree").alias(f"{side}_block"),
        )
        pairs = pairs.repartition(n_tasks, side).join(trees.hint("merge"), side)

    def traverse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _traverse_block_pair(batch[row : row + 1], min_cosine)
            for batch in batches
            for row in range(len(batch))
        )

    return pairs.mapInArrow(
        traverse, "number bigint, n_links bigint, node bigint, parent bigint"
    ).union(core_links)


def embedding_groups(
    embeddings: DataFrame, min_cosine: float = 0.95, block_size: int = 4096
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if and only if the double-precision cosine similarity of their ``embedding`` is at least
    ``min_cosine``. Each component is identified by its smallest id, which is the one kept. Other columns are ignored.

    Vectors that are null, zero or contain a null or non-finite value have no links, and vectors of different
    dimensions are never linked. A row with a null id has no links and is kept, with a null component.
    Duplicate rows are linked like any other equal vectors, and rows with the same id share a component.
    Empty input returns an empty result.

    :param block_size: approximate maximum number of vectors per tree. Does not affect the result.
    """
    if not -1 < min_cosine < 1 - DISTANCE_TOLERANCE:
        raise ValueError(f"min_cosine must lie between -1 and 1, not {min_cosine}")
    rows = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    rows = checkpoint(rows.withColumn("number", F.monotonically_increasing_id()))
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite("embedding")
        & F.exists("embedding", lambda value: value != 0)
    )
    links = checkpoint(
        _find_links(
            rows.filter(is_valid).withColumn("size", F.size("embedding")),
            min_cosine,
            block_size,
        )
    )

    link_counts = links.groupBy("number").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links).toDF("vec_id", "root")
    component_id = F.coalesce("root", "vec_id")
    return join_aggregates(
        rows.drop("embedding").join(link_counts, "number", "left"),
        roots,
        "vec_id",
        ["number"],
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
