from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quillvec.llm import queries, texts
from quillvec.llm.collocations import (
    CollocationSettings,
    count_frequent_phrases,
    mine_collocations,
    rank_collocations,
)
from quillvec.llm.prefix_free import PrefixFreeParser
from quillvec.session import create_local_df
from tests.comparison import assert_same_rows, run_sql
from tests.llm.support import (
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)

SCHEMA = "lang string, text string"


def count_phrases(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            spans = (
                (start, start + size)
                for start in range(len(words))
                for size in range(max_words + 1)
            )
            counts["und" if lang is None else lang].update(
                tuple(words[a:b]) for a, b in spans if b <= len(words)
            )
    return counts


def brute_force_collocations(
    rows: list[tuple], settings: CollocationSettings
) -> list[tuple]:
    report = []
    for lang, freq in count_phrases(rows, settings.max_words).items():
        candidates, collocations = [
            words
            for words in freq
            if len(words) > 1 and freq[words] >= settings.min_count
        ], []
        subphrase_pairs = (
            (phrase[a:b], phrase)
            for phrase in candidates
            for b in range(len(phrase) + 1)
            for a in range(b)
        )
        subsumed = {
            sub
            for sub, phrase in subphrase_pairs
            if sub != phrase
            and 100 * freq[phrase] >= settings.absorbed_percent * freq[sub]
        }
        for words in set(candidates) - subsumed:
            split_counts = [
                (freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            scores = [
                1000 * freq[words] * freq[()] // (left * right)
                for left, right in split_counts
            ]
            collocations.append(
                (
                    " ".join(words),
                    freq[words],
                    *split_counts[scores.index(min(scores))],
                    freq[()],
                    min(scores),
                )
            )
        collocations.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        report += [
            (lang, rank, *row)
            for rank, row in enumerate(collocations[: settings.per_language], start=1)
        ]
    return sorted(report)


def generate_repetitive_texts(seed: int) -> list[tuple]:
    """Generate texts from a vocabulary so small that phrases of every length recur. A third duplicate one text."""
    rng = random.Random(seed)
    words = ["a", "B", "É", "é", "new york city", "x\xa0y", "￿", "😀", "-", "\0"]
    separators = [" "] * 30 + [
        "\t",
        "  ",
        ", ",
        ".",
        ";",
        ":",
        "!?",
        "\n",
        "\v",
        "\f",
        "\r",
    ]
    samples = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(90))
        )
        for _ in range(80)
    ]
    return [
        (rng.choice(["en", "en", "", "und", None]), text.strip())
        for text in samples + samples[:1] * 40
    ]


@pytest.mark.parametrize(
    "settings",
    [
        CollocationSettings(min_count=3, chunk_words=4, max_direct_buckets=2),
        CollocationSettings(
            min_count=2,
            max_words=3,
            absorbed_percent=40,
            per_language=25,
            chunk_words=1,
        ),
    ],
)
def test_report_matches_brute_force_with_low_size_limits(
    spark, scattered, monkeypatch, settings
):
    rows = generate_repetitive_texts(settings.max_words)
    monkeypatch.setattr(texts, "WINDOW_BYTES", 100)
    with scattered():
        actual = mine_collocations(
            create_local_df(spark, rows, SCHEMA).repartition(3), settings
        ).collect()
    assert sorted(actual) == brute_force_collocations(rows, settings)


def test_counts_are_exact_for_edge_cases_long_texts_and_conflicting_columns(spark):
    rows = [
        ("en", None),
        (None, None),
        ("en", ""),
        ("fr", " ,. "),
        ("en", "ha " * 200_000),
        ("en", "x" * 600_000),
    ]
    rows += [
        ("de", generate_text(1, 30_000) + " the very end")
    ] * 2 + generate_repetitive_texts(1)
    docs_df = add_conflicting_columns(
        create_local_df(spark, rows, SCHEMA),
        "chunk",
        "phrase",
        "count",
        "n_own",
        "frequency",
    )
    counts = count_phrases(rows, 5)
    expected = [
        (lang, " ".join(words), n)
        for lang, freq in counts.items()
        for words, n in freq.items()
        if n >= 2
    ]
    assert sorted(
        count_frequent_phrases(docs_df, CollocationSettings(min_count=2)).collect()
    ) == sorted(expected)


def test_dictionary_deduplicates_repeated_passage_regardless_of_prefix(
    spark, monkeypatch
):
    docs_df = create_local_df(
        spark,
        [
            ("en", f"{generate_text(n, n)} {generate_text(0, 5000)}")
            for n in range(1, 21)
        ],
        SCHEMA,
    )
    dictionary_df = PrefixFreeParser(4, 48).dictionary(docs_df)
    n_stored, n_words = dictionary_df.agg(
        F.sum("n_own"), F.sum(F.col("n_own") * F.col("frequency"))
    ).first()
    assert n_words == 20 * 5000 + 210 and n_stored < n_words / 10
    monkeypatch.setattr(texts, "WINDOW_BYTES", 3000)
    assert collect_sorted_tuples(
        PrefixFreeParser(4, 48).dictionary(docs_df)
    ) == collect_sorted_tuples(dictionary_df)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 10**15
    counts = {
        "": 3 * large_count,
        "p q": large_count,
        "p": large_count + 1,
        "q": large_count,
        "a b c": 100,
        "a b": 200,
        "b c": 300,
    }
    counts |= {"a": 400, "b": 500, "c": 600}
    counts_df = create_local_df(
        spark,
        [("en", *item) for item in counts.items()],
        "lang string, phrase string, count bigint",
    )
    actual = {row.phrase: row[3:] for row in rank_collocations(counts_df).collect()}
    assert actual["p q"] == (
        large_count,
        large_count + 1,
        large_count,
        3 * large_count,
        2999,
    )
    assert actual["a b c"] == (
        100,
        400,
        300,
        3 * large_count,
        1000 * 100 * 3 * large_count // 120_000,
    )


def test_empty_input_returns_empty_report(spark):
    assert mine_collocations(create_local_df(spark, [], SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries.LANGUAGE_COLLOCATIONS_SQL, medium_dir)
    assert len(expected) > 20
    assert_same_rows(queries.language_collocations(spark, medium_dir), expected)
