from __future__ import annotations

import random
import re
from itertools import combinations, pairwise
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillvec.llm import components as linking
from quillvec.llm import minhash, queries
from quillvec.llm.components import LINKS_SCHEMA, connected_components
from quillvec.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from quillvec.llm.prefixes import prefix_members, prefix_tiles
from quillvec.llm.shingles import min_max_signatures, shingle_sets
from quillvec.session import create_local_df
from tests.comparison import assert_same_rows, run_sql
from tests.llm.support import (
    find_connected_components,
    make_documents_df,
    generate_text,
    generate_words,
    collect_sorted_tuples,
    add_conflicting_columns,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_dedup(texts: list[str | None], shingle_size: int) -> list[tuple]:
    sets = [shingles(text, shingle_size) for text in texts]
    pairs = combinations(enumerate(sets), 2)
    roots = find_connected_components(
        range(len(sets)),
        [(i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)],
    )
    return sorted(
        (
            (i, len(shingle_set), roots[i], roots[i] == i)
            for i, shingle_set in enumerate(sets)
        ),
        key=repr,
    )


def generate_near_duplicates(seed: int, count: int, edit_counts: range) -> list[str]:
    """Generate variants of one text with a few words replaced, so that many pairs are near the similarity threshold."""
    rng, variants = random.Random(seed), []
    for variant in range(count):
        words = generate_words(seed, 80)
        for edit in range(rng.choice(edit_counts)):
            words[rng.randrange(80)] = f"edit{variant}x{edit}"
        variants.append(" ".join(words))
    return variants


def generate_templated_texts(count: int, suffix_lengths: range) -> list[str]:
    """Generate texts that share an 80-word prefix, each followed by its own random suffix."""
    return [
        f"{generate_text(0, 80)} {generate_text(i + 1, suffix_lengths[i % len(suffix_lengths)])}"
        for i in range(count)
    ]


@pytest.mark.parametrize("crowd", [0, 8])
def test_groups_near_threshold_match_brute_force_with_small_tiles(
    spark, scattered, crowd
):
    words = generate_words(9, 200)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 100, 8)]
    texts = (
        generate_near_duplicates(1, 70, range(2, 8))
        + generate_near_duplicates(2, 12, range(5, 7))
        + chain
        + [generate_text(3, 30)] * 40
    )
    texts += generate_templated_texts(40, range(6, 22))
    random.Random(0).shuffle(texts)
    settings = MinHashSettings(shingle_words=2, crowd=crowd, block_shingles=12_000)
    with scattered():
        assert collect_sorted_tuples(
            near_duplicate_groups(make_documents_df(spark, enumerate(texts)), settings)
        ) == brute_force_dedup(texts, 2)


def test_candidate_pairs_scale_about_linearly_with_template_variants(spark):
    def count_candidate_pairs(count: int) -> int:
        # Each variant shares part of its suffix with one other text, but no pair reaches the similarity threshold.
        texts = [
            f"{text} {generate_text(10**6 + i, 14)}"
            for i, text in enumerate(2 * generate_templated_texts(count, range(4, 9)))
        ]
        with (
            patch.object(
                minhash, "_likely_pairs", wraps=minhash._likely_pairs
            ) as candidates_spy,
            patch.object(
                minhash, "_confirmed_links", wraps=minhash._confirmed_links
            ) as verification_spy,
        ):
            groups_df = near_duplicate_groups(
                make_documents_df(spark, enumerate(texts)),
                MinHashSettings(shingle_words=2),
            )
        assert groups_df.filter("kept").count() == len(texts)
        tile_sizes = [
            size
            for _, size in candidates_spy.call_args.args[0]
            .groupBy("tile")
            .count()
            .collect()
        ]
        n_compared = sum(call.args[0].count() for call in verification_spy.mock_calls)
        return n_compared + sum(size * (size - 1) // 2 for size in tile_sizes)

    baseline_pairs = count_candidate_pairs(1000)
    scaled_pairs = count_candidate_pairs(2000)
    assert scaled_pairs < 2.4 * baseline_pairs and scaled_pairs < 30 * 4000


def test_every_similar_pair_shares_a_prefix_tile(spark):
    texts = (
        generate_near_duplicates(1, 60, range(0, 7))
        + generate_templated_texts(60, range(0, 25))
        + ["a b", "a b c", "a b c d e", "a b c d e f"]
    )
    docs_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "component", F.expr("if(doc_id % 3 = 0, 0, doc_id)")
    )
    tiles_df = prefix_tiles(prefix_members(docs_df, 2, 0.8), block_shingles=8000)
    join_condition = "a.tile = b.tile AND a.side + b.side IN (0, 3) AND a.size <= b.cap AND b.size <= a.cap"
    candidates_df = tiles_df.alias("a").join(
        tiles_df.alias("b"), F.expr(f"{join_condition} AND a.previous != b.previous")
    )
    pairs = combinations(enumerate(shingles(text, 2) for text in texts), 2)
    expected = {
        (i, j)
        for (i, a), (j, b) in pairs
        if (i % 3 or j % 3) and 5 * len(a & b) >= 4 * len(a | b)
    }
    assert len(expected) > 500 and expected <= set(
        candidates_df.select("a.doc_id", "b.doc_id").collect()
    )


def test_handles_edge_case_texts_and_pair_exactly_at_threshold(spark):
    long_text = generate_text(4, 150_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE\v",
        "a b",
        "b a",
        "É",
        "é",
        "a\xa0b",
        "x" * 9000,
        "x" * 9001,
    ]
    texts += [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        long_text,
        long_text + " more",
        long_text + generate_text(5, 90_000),
    ]
    expected = brute_force_dedup(texts, 5)
    assert (14, 5, 13, False) in expected
    assert (
        collect_sorted_tuples(
            near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
        )
        == expected
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_text(1, 90)
    other_text = generate_text(2, 90)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (3, text + " end"),
        (3, other_text),
        (4, other_text + " end"),
        (5, None),
    ]
    extra_columns = ("kept", "digest", "root", "tile")
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows), *extra_columns)
    )
    assert collect_sorted_tuples(deduplicated_df) == sorted(
        (row + extra_columns for row in rows if row[0] not in (3, 4)), key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, medium_dir)
    assert_same_rows(queries.near_duplicate_documents(spark, medium_dir), expected)


def test_min_max_signatures_estimate_jaccard_without_bias_and_halve_variance():
    texts = [
        " ".join(f"w{pair}x{i}" for i in range(start, start + 18))
        for pair in range(2000)
        for start in (0, 2)
    ]
    signatures = min_max_signatures(
        *shingle_sets(pa.array(texts), 1), n_permutations=120, seed=1
    )
    matches = signatures[::2] == signatures[1::2]
    assert (
        matches[:, :120].mean()
        == pytest.approx(0.8, abs=0.005)
        == matches[:, 120:].mean()
    )
    assert matches.mean(axis=1).var() < 0.56 * matches[:, :120].mean(axis=1).var()
    assert matches.reshape(-1, 40, 6).all(axis=2).any(axis=1).all()


def test_connected_components_on_long_path_and_large_star_graphs(spark, scattered):
    path = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(400, 700)),
        (900, 901),
        (901, 900),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scattered():
        actual = connected_components(
            create_local_df(spark, edges, LINKS_SCHEMA)
        ).collect()
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


@pytest.mark.parametrize(
    "hub", [-1, 10_000, 10**6], ids=["smallest", "middle", "largest"]
)
def test_star_graph_causes_no_partition_skew_for_any_hub_id(spark, configured, hub):
    star_df = (
        spark.range(20_000, numPartitions=8)
        .select(F.lit(hub).cast("bigint"), "id")
        .toDF("node", "parent")
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        with patch.object(linking, "_dealt", wraps=linking._dealt) as repartition_spy:
            assert connected_components(star_df).select(
                "parent"
            ).distinct().collect() == [(min(hub, 0),)]
        for call in repartition_spy.mock_calls:
            partition_sizes = [
                size
                for _, size in linking._dealt(*call.args)
                .groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
            assert len(partition_sizes) == 8 and max(partition_sizes) < 1.2 * 20_000 / 8


def test_very_long_words_are_hashed_without_truncation():
    words = [
        prefix + suffix
        for prefix in ("a" * 511, "a" * 512, "a" * 3_000_000)
        for suffix in "bc"
    ]
    hashes, offsets = shingle_sets(pa.array([*words, " ".join(words).upper()]), 1)
    assert offsets.tolist() == [0, 1, 2, 3, 4, 5, 6, 12] and sorted(hashes[:6]) == list(
        hashes[6:]
    )
