from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from quillvec.llm import queries
from quillvec.llm.sharding import assign_shards, plan_shard_assignment, write_shards
from quillvec.session import create_local_df
from tests.llm.support import (
    read_table_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)

SCHEMA = "doc_id bigint, site string, size bigint"


def reference_shard_assignment(sizes: list[int], n_shards: int) -> Counter:
    """Count the groups assigned per (size, shard) by naive longest-processing-time-first (LPT) scheduling."""
    heap = [(0, shard) for shard in range(n_shards)]
    assignments = Counter()
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assignments[size, shard] += 1
    return assignments


def assert_valid_shard_assignment(rows: list, group_keys: list, n_shards: int) -> None:
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row, group_key in zip(rows, group_keys):
        sizes[group_key, row.shard] += max(row.size or 0, 0)
        slots_by_shard[row.shard].append(row.slot)
    assert len(sizes) == len(set(group_keys))
    assert Counter(
        (size, shard) for (_, shard), size in sizes.items()
    ) == reference_shard_assignment(list(sizes.values()), n_shards)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(st.integers(0, 40) | st.integers(0, 3000), st.integers(1, 60)),
    st.integers(1, 9),
)
def test_shard_plan_matches_reference_lpt_scheduling(counts, n_shards):
    assignments = Counter()
    for size, _, shards, ends in plan_shard_assignment(
        sorted(counts.items(), reverse=True), n_shards
    ):
        assignments.update(
            {
                (size, shard): end - start
                for shard, start, end in zip(shards, [0, *ends], ends)
            }
        )
    assert assignments == reference_shard_assignment(
        list(Counter(counts).elements()), n_shards
    )


def test_query_colocates_duplicate_texts_in_balanced_shards(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(medium_dir, "documents")
    }
    rows = queries.balanced_shards(spark, medium_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (i, len(text) + 1, zlib.crc32(text)) for i, text in texts.items()
    )
    assert_valid_shard_assignment(rows, [texts[row.doc_id] for row in rows], 8)


def test_handles_nulls_duplicates_hot_key_and_conflicting_columns(spark, scattered):
    rows = [(i, "hot" if i % 3 == 0 else f"site{i % 17}", i % 5) for i in range(90)]
    rows += [
        (None, None, 7),
        (91, None, None),
        (92, "", -4),
        (93, "twice", 2),
        (93, "twice", 2),
    ]
    docs_df = add_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "row", "key", "number", "shard", "slot"
    )
    with scattered():
        sharded_rows = assign_shards(docs_df, 4, "site", "size").collect()
    assert Counter(row[:6] for row in sharded_rows) == Counter(
        (*row, "row", "key", "number") for row in rows
    )
    assert_valid_shard_assignment(sharded_rows, [row.site for row in sharded_rows], 4)
    assert collect_sorted_tuples(
        assign_shards(docs_df.repartition(3), 4, "site", "size")
    ) == sorted(map(tuple, sharded_rows), key=repr)


def test_writes_shard_partitions_and_handles_empty_input(spark, tmp_path):
    sharded_df = assign_shards(
        create_local_df(spark, [(1, "a", 1), (2, "b", 9)], SCHEMA), 8, "site", "size"
    )
    write_shards(sharded_df, f"{tmp_path}/out")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/shard=0")) == [
        (2, "b", 9, 0)
    ]
    assert (
        assign_shards(create_local_df(spark, [], SCHEMA), 8, "site", "size").collect()
        == []
    )
