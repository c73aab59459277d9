"""Approximate nearest neighbours of every vector, using an inverted file (IVF) index (Jégou et al., 2011).

Vectors are partitioned into cells around sampled centres, and each is compared only with the vectors in
its nearest few cells. The number of cells to probe depends on the data, so it is calibrated: a sample of
vectors is searched exactly, and enough cells are probed to reach the target recall on that sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import (
    index_of,
    from_ragged,
    lengths_to_offsets,
    to_numpy,
    unit_rows,
)
from quillvec.functions.draws import random_fraction
from quillvec.functions.matrices import row_ranges
from quillvec.operators.arrow_stages import extended_schema, map_cogroups
from quillvec.operators.clustering import (
    centre_distances,
    nearest_centre,
    refine_centres,
    sample_vectors,
)
from quillvec.operators.ordering import top_k_per_group
from quillvec.operators.similarity import find_top_k_matches, find_nearest_to_probes
from quillvec.session import checkpoint, create_local_df
from quillvec.settings import SEED

# The index has sqrt(n) cells for n vectors. Their centres are fitted on this many sampled vectors per cell.
_SAMPLE_ROWS_PER_CELL = 64
_SAMPLE_PASSES = 4
# Number of vectors searched exactly, which estimates recall to within about 0.6%.
_CALIBRATION_VECTORS = 1000
# A task compares about this many queries with this many candidates at a time.
TILE_ROWS = 20_000


def _assign_cells(candidates: DataFrame, centres: np.ndarray) -> DataFrame:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(nearest_centre(unit_rows(batch["vector"]), centres))
            )

    return candidates.mapInArrow(
        assign, extended_schema(candidates, candidates.columns, "cell int")
    )


def _estimate_n_probes(
    vectors: DataFrame,
    indexed: DataFrame,
    centres: np.ndarray,
    k: int,
    recall: float,
    seed: int,
) -> int:
    """Estimate how many of a vector's nearest cells must be probed to reach the target ``recall``."""
    sample = sample_vectors(vectors, vectors.count(), _CALIBRATION_VECTORS, seed + 1)
    queries = vectors.sparkSession.createDataFrame(
        sample.append_column("probe_id", [np.arange(len(sample))])
    )
    ground_truth = (
        find_nearest_to_probes(indexed, queries, k + 1)
        .filter(F.col("rank") > 1)
        .select("probe_id", "cell")
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    points = unit_rows(sample["vector"])[to_numpy(ground_truth["probe_id"])]
    cells = to_numpy(ground_truth["cell"])
    probes_needed = np.empty(len(cells), np.int64)
    for row_slice in row_ranges(len(cells), len(centres)):
        distances = centre_distances(points[row_slice], centres)
        probes_needed[row_slice] = (
            distances <= np.take_along_axis(distances, cells[row_slice, None], axis=1)
        ).sum(axis=1)
    return int(np.quantile(probes_needed, recall, method="higher"))


def _with_probed_cells(
    vectors: DataFrame,
    centres: np.ndarray,
    cell_sizes: np.ndarray,
    n_probes: int,
    k: int,
) -> DataFrame:
    """Add ``cells``: the ``n_probes`` nearest cells, plus as many more as needed to cover ``k`` other vectors."""
    n_nearest = min(
        len(centres), max(n_probes, k + 1 + np.count_nonzero(cell_sizes == 0))
    )

    def select_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in row_ranges(len(batch), len(centres))
        ):
            distances = centre_distances(unit_rows(chunk["vector"]), centres)
            cells = np.argpartition(distances, n_nearest - 1)[:, :n_nearest].astype(
                np.int32
            )
            cells = np.take_along_axis(
                cells, np.take_along_axis(distances, cells, axis=1).argsort(), axis=1
            )
            is_probed = (np.arange(n_nearest) < n_probes) | (
                cell_sizes[cells].cumsum(axis=1) - cell_sizes[cells] <= k
            )
            yield chunk.append_column(
                "cells",
                from_ragged(
                    cells[is_probed], lengths_to_offsets(is_probed.sum(axis=1))
                ),
            )

    return vectors.mapInArrow(
        select_cells, extended_schema(vectors, vectors.columns, "cells array<int>")
    )


def _search_tiles(
    queries: DataFrame,
    indexed: DataFrame,
    cell_sizes: np.ndarray,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches per tile. Large or heavily probed cells are split into several tiles."""
    query_counts = queries.groupBy("cell").count().collect()
    splits = [
        (cell, math.ceil(n / tile_rows), math.ceil(cell_sizes[cell] / tile_rows))
        for cell, n in query_counts
        if cell_sizes[cell]
    ]
    splits = F.broadcast(
        create_local_df(
            queries.sparkSession, splits, "cell int, n_groups int, n_blocks int"
        )
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(splits, "cell").withColumn(
            salt_col, F.pmod(F.hash("tag"), f"n_{salt_col}s")
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}s") - 1))
        )
        return replicated.select("cell", "group", "block", "tag", "vector")

    def search_tile(
        query_group: pa.Table, candidate_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        self_indices = index_of(query_group["tag"], candidate_block["tag"])
        matches = find_top_k_matches(
            unit_rows(query_group["vector"]),
            unit_rows(candidate_block["vector"]),
            k,
            self_indices,
        )
        columns = [
            query_group["tag"].take(matches.query),
            candidate_block["tag"].take(matches.candidate),
            matches.score,
        ]
        yield from pa.table(
            columns, names=["tag", "neighbour", "similarity"]
        ).to_batches()

    schema = queries.select(
        "tag", F.col("tag").alias("neighbour"), F.lit(0.0).alias("similarity")
    ).schema.toNullable()
    tiles = assign_tiles(queries, "group", "block"), assign_tiles(
        indexed, "block", "group"
    )
    return map_cogroups(*tiles, ["cell", "group", "block"], search_tile, schema)


def find_approximate_neighbours(
    vectors: DataFrame,
    k: int,
    recall: float = 0.96,
    seed: int = SEED,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find ``k`` neighbours per tag, or all others if fewer: ``rank``, ``neighbour`` and exact cosine ``similarity``.

    :param vectors: rows with a unique ``tag`` and a finite, non-zero ``vector``.
    :param recall: the target fraction of true nearest neighbours to find.
    """
    vectors = checkpoint(vectors.select("tag", "vector"))
    # Duplicate vectors are equidistant from every query, so keeping k + 1 of them leaves the results unchanged.
    candidates = checkpoint(
        top_k_per_group(vectors, [F.xxhash64("vector"), "vector"], ["tag"], k + 1).drop(
            "rank"
        )
    )
    n_candidates = candidates.count()
    n_cells = math.isqrt(n_candidates)
    if not n_cells:
        return candidates.selectExpr(
            "tag", "1 AS rank", "tag AS neighbour", "1D AS similarity"
        )

    # Initialising from randomly sampled vectors puts more cells in dense regions, which balances cell sizes.
    initial_centres = unit_rows(
        sample_vectors(candidates, n_candidates, n_cells + _SAMPLE_ROWS_PER_CELL, seed)[
            "vector"
        ][:n_cells]
    )
    sample = candidates.filter(
        random_fraction(seed, "sample", "tag")
        < n_cells * _SAMPLE_ROWS_PER_CELL / n_candidates
    )
    centres = refine_centres(
        checkpoint(sample.repartition("tag")), initial_centres, _SAMPLE_PASSES
    )
    indexed = checkpoint(_assign_cells(candidates, centres))
    counts_by_cell = dict(indexed.groupBy("cell").count().collect())
    cell_sizes = np.array([counts_by_cell.get(cell, 0) for cell in range(len(centres))])

    n_probes = _estimate_n_probes(vectors, indexed, centres, k, recall, seed)
    with_cells = checkpoint(
        _with_probed_cells(vectors, centres, cell_sizes, n_probes, k)
    )
    queries = with_cells.select("tag", "vector", F.explode("cells").alias("cell"))
    matches = _search_tiles(queries, indexed, cell_sizes, k, tile_rows)
    top_matches = top_k_per_group(
        matches, ["tag"], [F.desc("similarity"), "neighbour"], k
    )
    return top_matches.select("tag", "rank", "neighbour", "similarity")
