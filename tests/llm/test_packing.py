from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quillvec.llm import queries
from quillvec.llm.bpe import tokenizer_path
from quillvec.llm.packing import (
    assemble_sequences,
    best_fit_plan,
    split_into_pieces,
    pack_pieces,
    place_pieces,
)
from quillvec.session import create_local_df
from tests.llm.support import (
    make_documents_df,
    read_table_rows,
    unpack_ids,
    add_conflicting_columns,
)


def reference_sequence_sizes(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the sorted sequence sizes produced by naive best-fit-decreasing bin packing."""
    sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (size for size in sizes if size + length <= capacity), default=None
        )
        if best_fit is None:
            sizes.append(length)
        else:
            sizes[sizes.index(best_fit)] += length
    return sorted(sizes)


def sequence_sizes(placements: Iterable[tuple[int, int, int]]) -> list[int]:
    """Return the sorted sequence sizes for (sequence_id, offset, length) rows, asserting that pieces are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return sorted(sizes.values())


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 25)), st.integers(32, 70))
def test_plan_matches_reference_best_fit_decreasing(counts, capacity):
    placements = [
        (
            step.first_sequence + i // step.per_sequence,
            step.filled + i % step.per_sequence * step.length,
            step.length,
        )
        for step in best_fit_plan(counts, capacity)
        for i in range(step.end - step.first)
    ]
    assert sequence_sizes(placements) == reference_sequence_sizes(
        Counter(counts).elements(), capacity
    )


def test_plan_stays_small_for_trillions_of_pieces():
    counts = dict(
        enumerate(np.random.default_rng(1).integers(1, 10**10, 1024).tolist(), start=1)
    )
    plan = list(best_fit_plan(counts, 1024))
    assert plan[-1].end == sum(counts.values()) and len(plan) < 10_000


def test_query_matches_reference_tokenization_and_best_fit_packing(spark, medium_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.TRAINING_TOKENIZER)))
    expected = []
    for row in read_table_rows(medium_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        spans = enumerate(pairwise([0, *range(len(ids), 0, -1024)[::-1]]))
        expected += [
            (row["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            for piece, (start, end) in spans
        ]
    rows = queries.packed_pieces(spark, medium_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sizes = sequence_sizes((row.sequence_id, row.offset, row.length) for row in rows)
    assert sizes == reference_sequence_sizes((row.length for row in rows), 1024)


def test_packing_preserves_all_tokens_of_edge_case_documents(
    spark, vocabulary, scattered
):
    rows = [
        (1, None),
        (2, ""),
        (None, " a"),
        (3, " a" * 7),
        (4, " a" * 8),
        (6, " a" * 9000),
    ] + [(5, " a" * 3)] * 2
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "length", "ids")
    with scattered():
        pieces_df = add_conflicting_columns(
            split_into_pieces(docs_df, vocabulary, end_id=2, capacity=8),
            "offset",
            "rank",
            "number",
            "row",
        )
        sequences = assemble_sequences(pack_pieces(pieces_df, capacity=8)).collect()
    token_counts = Counter()
    for row in sequences:
        assert len(unpack_ids(row.ids)) == sum(row.lengths) <= 8
        token_counts.update(
            zip(np.repeat(row.doc_ids, row.lengths).tolist(), unpack_ids(row.ids))
        )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text in rows
        for token in [257] * (len(text or "") // 2) + [2]
    )
    assert len(sequences) == -(-token_counts.total() // 8)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, vocabulary):
    assert (
        pack_pieces(
            split_into_pieces(make_documents_df(spark, []), vocabulary, end_id=2)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        place_pieces(
            create_local_df(spark, [(0,), (None,), (9,), (8,)], "length bigint"),
            capacity=8,
        )
