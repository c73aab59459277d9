from __future__ import annotations

import pytest

from quillvec.llm.joins import filter_by_keys
from quillvec.session import BROADCAST_BYTES, create_local_df
from tests.llm.support import collect_sorted_tuples, add_conflicting_columns


@pytest.mark.parametrize(
    "limit", [0, 100_000, 2**28], ids=["crowded_bitmap", "several_bitmaps", "broadcast"]
)
def test_filter_by_keys_is_exact_for_any_broadcast_threshold(spark, configured, limit):
    ids = [*range(-3000, 3000), 6, 7, None]
    extra_columns = ("key", "row", "suspect", "listed", "a.b")
    df = add_conflicting_columns(
        create_local_df(spark, [(i,) for i in ids], "doc_id int"), *extra_columns
    )
    keys_df = create_local_df(
        spark, [(i,) for i in [*range(-30_000, 30_000, 3), 6, None]], "doc_id bigint"
    )
    for keep_matches in (True, False):
        expected = [
            (i, *extra_columns)
            for i in ids
            if (i is not None and i % 3 == 0) == keep_matches
        ]
        with configured({BROADCAST_BYTES.key: limit}):
            filtered_df = filter_by_keys(df, keys_df, keep_matches)
            assert filtered_df.dtypes == df.dtypes and collect_sorted_tuples(
                filtered_df
            ) == sorted(expected, key=repr)


@pytest.mark.parametrize("listed", [True, False])
def test_bitmap_prefilter_runs_before_shuffle(spark, scattered, capsys, listed):
    with scattered():
        filter_by_keys(
            spark.range(100).toDF("doc_id"), spark.range(10).toDF("doc_id"), listed
        ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("getbit")
        < plan.index("BroadcastHashJoin")
    )
