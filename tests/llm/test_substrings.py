from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quillvec.llm import queries, substrings, texts
from quillvec.llm.arrays import mix64
from quillvec.llm.homes import assign_home_buckets
from quillvec.llm.recompression import EDGE, recompress, compute_window_anchors
from quillvec.llm.substrings import SubstringSettings, remove_repeated_words
from quillvec.llm.words import Words
from tests.comparison import assert_same_rows, run_sql
from tests.llm.support import (
    make_documents_df,
    generate_text,
    generate_words,
    collect_sorted_tuples,
    add_conflicting_columns,
)


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    tokenized = [re.findall(r"([^ \t-\r]+)([ \t-\r]*)", text or "") for _, text in rows]
    windows = [
        [
            tuple(word for word, _ in tokens[pos : pos + window_size])
            for pos in range(len(tokens) - window_size + 1)
        ]
        for tokens in tokenized
    ]
    min_doc_id = defaultdict(lambda: np.inf)
    result = []
    for (doc_id, _), doc_windows in zip(rows, windows):
        min_doc_id.update(
            {
                window: min(min_doc_id[window], doc_id)
                for window in doc_windows
                if doc_id is not None
            }
        )
    for (doc_id, text), words, doc_windows in zip(rows, tokenized, windows):
        removed_mask = np.zeros(len(words), bool)
        for pos, window in enumerate(doc_windows):
            removed_mask[pos : pos + window_size] |= (
                doc_id is not None and min_doc_id[window] < doc_id
            )
        deduped_text = text and re.match(r"[ \t-\r]*", text)[0] + "".join(
            "".join(w) for w, is_removed in zip(words, removed_mask) if not is_removed
        )
        span_bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        result.append(
            (
                doc_id,
                deduped_text,
                len(words),
                list(zip(span_bounds[::2], span_bounds[1::2])),
            )
        )
    return sorted(result, key=repr)


def cut(
    spark, rows: list[tuple], dedup_settings: SubstringSettings = SubstringSettings()
) -> list[tuple]:
    result_rows = remove_repeated_words(
        make_documents_df(spark, rows), dedup_settings
    ).collect()
    return sorted(
        ((*row[:3], list(map(tuple, row.removed))) for row in result_rows), key=repr
    )


@settings(deadline=None, max_examples=200)
@given(*[st.lists(st.integers(1, 4), max_size=30)] * 5, st.integers(2, 20))
def test_inner_symbols_and_anchors_are_context_independent(
    passage, prefix_a, suffix_a, prefix_b, suffix_b, window_size
):
    def get_inner_symbols_and_anchors(
        prefix: list[int], suffix: list[int]
    ) -> tuple[set, list]:
        words = np.pad(
            mix64(np.array([9, *prefix, *passage, *suffix])), 1, constant_values=EDGE
        )
        symbols = recompress(words, 8)
        start = 2 + len(prefix)
        end = 2 + len(prefix) + len(passage)
        inner_symbols = {
            (name, pos - start)
            for name, pos, _, low, high in zip(*symbols)
            if start <= low and high <= end
        }
        return inner_symbols, [
            compute_window_anchors(words, symbols, window_size)[pos]
            for pos in range(start, end - window_size + 1)
        ]

    assert get_inner_symbols_and_anchors(
        prefix_a, suffix_a
    ) == get_inner_symbols_and_anchors(prefix_b, suffix_b)


@pytest.mark.parametrize(("size", "max_direct"), [(2, 100), (5, 3), (13, 3)])
def test_dedup_matches_brute_force_on_overlapping_and_periodic_text(
    spark, scattered, monkeypatch, size, max_direct
):
    rng = random.Random(size)
    sources = [
        generate_words(1, 300),
        rng.choices("ab", k=300),
        ["x"] * 300,
        list("xyz") * 100,
        list("aab") * 100,
    ]

    def generate_text_from_excerpts() -> str:
        excerpts = [
            rng.choice(sources)[rng.randrange(200) :][:n]
            for n in rng.choices([3, 12, 13, 14, 90], k=3)
        ]
        words = [
            word
            for excerpt in excerpts
            for word in excerpt + generate_words(rng.random(), rng.randrange(3))
        ]
        return "".join(rng.choice([" ", " ", "\n", " \t\r"]) + word for word in words)

    rows = [(rng.randrange(-40, 40), generate_text_from_excerpts()) for _ in range(90)]
    rows += [(doc_id, " ".join(sources[0])) for doc_id in range(30, 75)]
    monkeypatch.setattr(substrings, "SECTION_WORDS", 200)
    monkeypatch.setattr(texts, "WINDOW_BYTES", 500)
    with scattered():
        actual = cut(
            spark,
            rows,
            SubstringSettings(size, home_bytes=10_000, max_direct_buckets=max_direct),
        )
    assert actual == brute_force_substring_dedup(rows, size)


def test_dedup_handles_edge_case_rows_and_very_long_texts(spark):
    passage = generate_text(1, 13)
    long_text = generate_text(2, 150_000)
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, f"{passage} {passage}"),
        (4, passage),
        (4, passage),
        (5, f"\v{passage}\f"),
    ]
    rows += [
        (6, passage.upper()),
        (7, passage.replace(" ", "\xa0", 1)),
        (8, passage.rpartition(" ")[0]),
        (None, None),
    ]
    rows += [
        (2**63 - 1, f"new {long_text} end"),
        (-(2**63), long_text),
        (9, "x" * 700_000),
        (9, f"a {passage} b"),
    ]
    expected = brute_force_substring_dedup(rows, 13)
    assert (5, "\v", 13, [(0, 13)]) in expected and (
        2**63 - 1,
        "new end",
        150_002,
        [(1, 150_001)],
    ) in expected
    assert cut(spark, rows) == expected


@pytest.mark.parametrize("doc_id", [None, 100])
def test_duplicate_rows_do_not_skew_home_buckets(spark, doc_id):
    prefix = generate_text(1, 20)
    suffix = generate_text(2, 20)
    rows = [(i, generate_text(i + 10, 40)) for i in range(1600)]
    rows += [(-1, prefix), (5000, suffix), *[(doc_id, f"{prefix} {suffix}")] * 800]
    bucketed_df, n_buckets = assign_home_buckets(
        make_documents_df(spark, rows), home_bytes=50_000
    )
    bucket_sizes = [
        row["count"] for row in bucketed_df.groupBy("bucket").count().collect()
    ]
    assert (
        len(bucket_sizes) == n_buckets > 16
        and max(bucket_sizes) < 1.5 * len(rows) / n_buckets
    )
    assert cut(
        spark, rows, SubstringSettings(home_bytes=50_000, max_direct_buckets=10)
    ) == brute_force_substring_dedup(rows, 13)


def test_dedup_preserves_conflicting_columns_and_handles_empty_input(spark):
    column_names = ("row", "bucket", "of_symbols", "a.b")
    text = generate_text(1, 20)
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(1, text), (2, text)]),
        *column_names,
        "removed",
        "n_words",
    )
    assert [
        row[:-1] for row in collect_sorted_tuples(remove_repeated_words(docs_df))
    ] == [(1, text, *column_names, 20), (2, "", *column_names, 20)]
    assert cut(spark, []) == []


def test_recompression_yields_one_anchor_per_four_windows_and_long_symbols():
    words = np.pad(mix64(np.arange(1, 50_000)), 1, constant_values=EDGE)
    symbols = recompress(words, 20)
    assert len(np.unique(compute_window_anchors(words, symbols, 13))) == pytest.approx(
        len(words) / 4, rel=0.05
    )
    assert (symbols.end - symbols.start).max() > 300


def test_tokenization_is_independent_of_window_size(monkeypatch):
    sample_texts = pa.array(
        [generate_text(1, 50), None, "é" * 40, "", " a", "b ", " " * 90, "z"]
    )
    expected = Words.of(sample_texts)
    for window_bytes in 1, 7, 64:
        monkeypatch.setattr(texts, "WINDOW_BYTES", window_bytes)
        np.testing.assert_equal(tuple(Words.of(sample_texts)), tuple(expected))
    assert np.diff(expected.offsets).tolist() == [50, 0, 1, 0, 1, 1, 0, 1]


def test_repeated_word_runs_query_matches_sql(spark, medium_dir):
    assert_same_rows(
        queries.repeated_word_runs(spark, medium_dir),
        run_sql(queries.REPEATED_WORD_RUNS_SQL, medium_dir),
    )
