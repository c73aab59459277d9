"""Pack tokenised documents into training sequences with best-fit decreasing (Ding et al., 2024).

In descending length order, each piece goes into the open sequence with the least free space that still fits it,
found with a segment tree over free space. Pieces of equal length are interchangeable, so planning needs only
the count per length, and the size of the plan is bounded by the sequence length alone. Spark then
applies the plan to all pieces. The result matches a single sequential pass over the whole corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import (
    lengths_to_offsets,
    parent_indices,
    element_positions,
)
from quillvec.llm.arrays import from_flat, to_flat
from quillvec.llm.bpe import ENCODE_CHUNK_BYTES, PACKED_ID_DTYPE, Encoder, Vocabulary
from quillvec.llm.texts import chunks, sanitize_utf8
from quillvec.operators.ordering import with_row_index
from quillvec.operators.skew import join_aggregates
from quillvec.session import checkpoint, create_local_df

SEQUENCE_TOKENS = 1024


class FreeSpaceTree:
    """A segment tree over the free space of open sequences. Each node stores the maximum of its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)

    def mark(self, free_space: int, present: bool) -> None:
        """Record whether any open sequence has exactly this much free space."""
        node = self._leaves + free_space
        self._largest[node] = free_space if present else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length`` tokens, or None if there is none."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves


class Placement(NamedTuple):
    """Assigns the pieces ranked in ``[first, end)`` to consecutive sequences that already hold ``filled`` tokens."""

    length: int
    first: int
    end: int
    first_sequence: int
    per_sequence: int
    filled: int


def best_fit_plan(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield best-fit decreasing placements from the piece count per length, ranking pieces longest first.

    Each length splits at most one run of equally filled sequences, and a run's free space halves whenever it
    receives pieces. So there are O(capacity * log(capacity)) placements, regardless of the number of pieces.
    """
    tree = FreeSpaceTree(capacity)
    runs_by_free_space = defaultdict(list)
    rank = n_sequences = 0

    def add_open_run(run: range, free_space: int) -> None:
        if run and free_space:
            runs_by_free_space[free_space].append(run)
            tree.mark(free_space, True)

    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space = tree.tightest(length) or capacity
            # A sequence that receives a piece remains the best fit as long as another piece of this length fits.
            per_sequence = min(free_space // length, remaining)
            if free_space == capacity:
                run = range(n_sequences, n_sequences + remaining // per_sequence)
                n_sequences = run.stop
            else:
                run = runs_by_free_space[free_space].pop()
                tree.mark(free_space, bool(runs_by_free_space[free_space]))
            used = run[: remaining // per_sequence]
            add_open_run(run[len(used) :], free_space)
            add_open_run(used, free_space - per_sequence * length)
            yield Placement(
                length,
                rank,
                rank + per_sequence * len(used),
                used.start,
                per_sequence,
                capacity - free_space,
            )
            rank = rank + per_sequence * len(used)
            remaining = remaining - per_sequence * len(used)


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    match_special: bool = False,
) -> DataFrame:
    """Encode each ``text`` in full, append ``end_id``, and split only the documents that exceed ``capacity``.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``
    and its packed ``ids``. The first piece holds the remainder. A null or empty text gives one piece with ``end_id``.
    Every row is treated as a separate document, even if its id is null or duplicated; other columns are ignored.
    Empty input gives no pieces.

    :param match_special: encode special token strings as their ids. By default they are treated as ordinary text.
    """
    encoder = Encoder(vocabulary, match_special)

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", ENCODE_CHUNK_BYTES):
            ids, offsets = to_flat(encoder.encode(chunk["text"]), PACKED_ID_DTYPE)
            n_full, remainders = np.divmod(np.diff(offsets), capacity)
            piece_offsets = lengths_to_offsets(n_full + 1)
            doc_idx = parent_indices(piece_offsets)
            piece_idx = element_positions(piece_offsets)
            ends = remainders[doc_idx] + 1 + piece_idx * capacity
            lengths = np.minimum(ends, capacity)
            packed = from_flat(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            )
            columns = [
                chunk["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                ends - lengths,
                lengths,
                packed,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    docs = docs.select(F.col("doc_id").cast("bigint"), sanitize_utf8().alias("text"))
    return docs.mapInArrow(
        encode_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset`` in that sequence. Sequences have no gaps.

    Every ``length`` must be between 1 and ``capacity``. Pieces of equal length are ordered by row hash,
    which shuffles the corpus. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = checkpoint(
        pieces.drop("sequence_id", "offset").select(
            "length", F.struct("*").alias("row")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}."
        )
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_df(
        pieces.sparkSession, best_fit_plan(length_counts, capacity), schema
    )

    ranked = with_row_index(pieces, [F.desc("length"), F.xxhash64("row")], "rank")
    placed = ranked.join(F.broadcast(plan), "length").filter(
        "rank >= first AND rank < end"
    )
    return placed.selectExpr(
        "row.*",
        "first_sequence + (rank - first) DIV per_sequence AS sequence_id",
        "filled + (rank - first) % per_sequence * length AS offset",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Apply :func:`place_pieces` to pieces with token ``ids``, which are materialised once and kept out of the sort."""
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    rows = checkpoint(rows.withColumn("number", F.monotonically_increasing_id()))
    placements = place_pieces(rows.select("number", "row.length"), capacity).drop(
        "length"
    )
    return join_aggregates(rows, placements, "number", ["number"], "inner").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ordered ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
