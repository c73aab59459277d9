"""Mine collocations: phrases that occur far more often than expected from the frequencies of their parts.

Phrases are counted over the dictionary of a prefix-free parse and weighted by chunk frequency, so a duplicated
passage is processed only once. A hash-based prefilter removes most rare phrases. The remaining candidates are
materialized as strings and counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import lengths_to_offsets, to_numpy
from quillvec.functions.lists import total
from quillvec.llm.arrays import from_flat, concat_ranges, to_flat
from quillvec.llm.bundles import BUNDLE_SCHEMA, MAX_DIRECT_BUCKETS, TableBundler
from quillvec.llm.language import UNDETERMINED
from quillvec.llm.prefix_free import PrefixFreeParser, owned_phrases
from quillvec.llm.sieve import FrequentItemFilter
from quillvec.llm.texts import chunks, sanitize_utf8
from quillvec.operators.ordering import with_group_row_index
from quillvec.operators.skew import join_aggregates
from quillvec.session import checkpoint, get_max_tasks, checkpoint_to_parquet

# Number of batches of dictionary entries that a task pre-aggregates before emitting counts to the shuffle.
_RUNS_PER_AGGREGATION = 64


@dataclass(frozen=True)
class CollocationSettings:
    """Candidate thresholds and output size for collocation mining. The last two settings only affect performance.

    :param min_count: minimum number of occurrences of a candidate within its language.
    :param max_words: maximum candidate length in words, at least 2.
    :param absorbed_percent: drop a candidate if a longer one containing it accounts for at least this percentage
        of its occurrences.
    :param per_language: number of top collocations to report per language.
    :param chunk_words: mean chunk length of the prefix-free parse, in words.
    :param max_direct_buckets: above this many buckets, counts are shuffled in two stages with partial aggregation.
    """

    min_count: int = 100
    max_words: int = 5
    absorbed_percent: int = 100
    per_language: int = 2000
    chunk_words: int = 48
    max_direct_buckets: int = MAX_DIRECT_BUCKETS

    def __post_init__(self) -> None:
        if (
            min(
                self.min_count,
                self.max_words - 1,
                self.absorbed_percent,
                self.per_language,
                self.chunk_words,
            )
            < 1
        ):
            raise ValueError("All settings must be positive, and max_words at least 2.")


def count_frequent_phrases(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the exact ``count`` per ``lang`` of each ``phrase`` of up to ``max_words`` words that meets ``min_count``.

    The result includes single words, and the empty phrase, whose count is the language's total word count.
    See :func:`mine_collocations` for how texts are tokenized.
    """
    language = F.coalesce(sanitize_utf8("lang"), F.lit(UNDETERMINED))
    docs = docs.select(language.alias("lang"), sanitize_utf8().alias("text"))
    dictionary = checkpoint_to_parquet(
        PrefixFreeParser(settings.max_words - 1, settings.chunk_words).dictionary(docs),
        "dictionary",
    )

    def hash_phrases(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for entries in chunks(batches, "chunk"):
            for phrases in owned_phrases(entries, settings.max_words):
                yield phrases.name, to_numpy(entries["frequency"])[phrases.entry]

    n_phrases = settings.max_words * dictionary.agg(total("n_own")).first()[0]
    prefilter = FrequentItemFilter(
        dictionary,
        hash_phrases,
        n_phrases,
        settings.min_count,
        settings.max_direct_buckets,
    )
    return _count_candidate_phrases(dictionary, prefilter, settings)


def _sum_partial_counts(tallies: pa.Table) -> pa.Table:
    sums = tallies.group_by(["bucket", "lang", "phrase"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return sums.rename_columns({"count_sum": "count"})


def _count_candidate_phrases(
    dictionary: DataFrame, prefilter: FrequentItemFilter, settings: CollocationSettings
) -> DataFrame:
    """Count the phrases that pass the prefilter, grouped by text. Partial sums are shuffled in per-bucket bundles."""
    bundler = TableBundler(prefilter.n_buckets, settings.max_direct_buckets)

    def extract_candidates(entries: pa.RecordBatch) -> Iterator[pa.Table]:
        data = to_flat(entries["chunk"])[0]
        for phrases in owned_phrases(entries, settings.max_words):
            candidate_indices = np.flatnonzero(prefilter.passes(phrases.name))
            entry, start, end, phrase_hash = (
                column[candidate_indices] for column in phrases
            )
            texts = from_flat(
                data.take(concat_ranges(start, end - start)),
                lengths_to_offsets(end - start),
            ).view(pa.string())
            key_columns = {
                "bucket": phrase_hash % prefilter.n_buckets,
                "lang": entries["lang"].take(entry),
                "phrase": texts,
            }
            yield pa.table({**key_columns, "count": entries["frequency"].take(entry)})

    def pack_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(chunks(batches, "chunk"), _RUNS_PER_AGGREGATION):
            sums = _sum_partial_counts(
                pa.concat_tables(
                    table
                    for entries in batch_group
                    for table in extract_candidates(entries)
                )
            )
            yield from bundler.pack(
                sums.nbytes, **dict(zip(sums.column_names, sums.columns))
            ).to_batches()

    def sum_and_filter_counts(bundles: pa.Table) -> pa.Table:
        return (
            _sum_partial_counts(bundler.unpack(bundles))
            .filter(pc.field("count") >= settings.min_count)
            .drop_columns("bucket")
        )

    routed_bundles = bundler.deliver(
        dictionary.mapInArrow(pack_partial_counts, BUNDLE_SCHEMA), _sum_partial_counts
    )
    buckets = routed_bundles.repartitionById(
        get_max_tasks(dictionary.sparkSession), "bucket"
    ).groupBy("bucket")
    word_totals = dictionary.groupBy("lang", F.lit("")).agg(
        F.sum(F.col("n_own") * F.col("frequency"))
    )
    return buckets.applyInArrow(
        sum_and_filter_counts, "lang string, phrase string, count bigint"
    ).union(word_totals)


def _as_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(19, 0)")


def rank_collocations(
    counts: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Score and rank the output of :func:`count_frequent_phrases`, as described in :func:`mine_collocations`."""
    counts = checkpoint(counts)
    n_words = F.size(F.split("phrase", " "))
    splits = counts.filter(n_words > 1).withColumnRenamed("count", "a")
    splits = splits.withColumn(
        "k", F.explode(F.sequence(F.lit(1), n_words - 1))
    ).withColumn("n_words", n_words)
    stack_expr = "stack(3, 'l', substring_index(phrase, ' ', k), 'r', substring_index(phrase, ' ', k - n_words), 'n', '')"
    parts = splits.selectExpr("*", f"{stack_expr} AS (role, part)").withColumn(
        "key", F.struct("lang", "part")
    )
    count_lookup = counts.select(
        F.struct("lang", F.col("phrase").alias("part")).alias("key"), "count"
    )
    parts = join_aggregates(parts, count_lookup, "key", ["phrase"], "inner")

    # Checking prefixes and suffixes is enough: a phrase nested in a longer one is also contained in the
    # intermediate-length phrases, which are at least as frequent as the longer one.
    subsumed = parts.filter(
        100 * _as_decimal("a") >= settings.absorbed_percent * _as_decimal("count")
    )
    subsumed = subsumed.select("lang", F.col("part").alias("phrase")).distinct()
    counts_by_role = [
        F.max(F.when(F.col("role") == role, F.col("count"))).alias(role)
        for role in "lrn"
    ]
    splits = parts.groupBy("lang", "phrase", "a", "k").agg(*counts_by_role)
    score = F.call_function(
        "div",
        1000 * _as_decimal("a") * _as_decimal("n"),
        _as_decimal("l") * _as_decimal("r"),
    ).alias("score")
    min_score_splits = splits.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, "k", "l", "r", "n")).alias("cut")
    )
    candidates = min_score_splits.join(
        subsumed, ["lang", "phrase"], "left_anti"
    ).select("lang", "phrase", "a", "cut.*")

    ranked = with_group_row_index(
        candidates, "lang", [F.desc("score"), F.desc("a"), "phrase"], "place"
    )
    top_ranked = ranked.filter(F.col("place") < settings.per_language)
    return top_ranked.selectExpr(
        "lang", "place + 1 AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the top collocations per ``lang``, with a 1-based ``rank``, ``phrase``, four counts and ``score``.

    A phrase occurs ``a`` times among the language's ``n`` words. Each split into a left and a right part, which occur
    ``l`` and ``r`` times, scores ``floor(1000 * a * n / (l * r))``. The lowest-scoring split is used, with ties going
    to the leftmost. Phrases are ranked by descending score, then descending ``a``, then the phrase's byte order.

    ASCII letters are lowercased. Words are delimited by spaces and tabs, and no phrase spans a line break or any of
    ``.,;:!?``. Texts are never truncated and rows are not deduplicated. A null ``text`` is treated as empty and a null
    language as ``und``. Other columns are ignored, and empty input produces an empty result.
    """
    return rank_collocations(count_frequent_phrases(docs, settings), settings)
