"""Corpus statistics and vocabulary coverage metrics for profiling data before training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.lists import length, once_per_exploded_list, total
from quillvec.functions.text import sentences, tokens_of_document
from quillvec.operators.lexicon import with_unknown_tokens
from quillvec.operators.side_table import SideTable
from quillvec.session import checkpoint, tree_merge_key
from quillvec.settings import MIN_COUNT

# These sketch sizes give about 0.4% error on distinct counts and under 0.1% rank error on quantiles.
_HLL_LG_CONFIG_K = 16
_QUANTILE_SKETCH_SIZE = 4096
_LENGTH_PERCENTILES = (50, 90, 99)


def summarise_corpus(lines_df: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return one row of exact counts for labelled lines of ``text``, computed in a single pass."""
    docs_df = lines_df.select(
        "label", F.size(sentences("text")).alias("n_sentences"), "text"
    )
    words_df = docs_df.select(
        "label",
        "n_sentences",
        F.posexplode_outer(tokens_of_document("text")).alias("pos", "word"),
    )
    word_stats_df = words_df.groupBy("word").agg(
        F.count(once_per_exploded_list(F.lit(1))).alias("n_docs"),
        F.count_if(once_per_exploded_list(F.col("label") == 1)).alias("n_positive"),
        F.sum(once_per_exploded_list(F.col("n_sentences"))).alias("n_sentences"),
        F.count("pos").alias("word_count"),
    )
    in_vocabulary = F.col("word_count") >= min_count
    return word_stats_df.agg(
        total("n_docs").alias("n_docs"),
        total("n_positive").alias("n_positive"),
        total(F.when(F.isnull("word"), F.col("n_docs"))).alias("n_empty"),
        total("n_sentences").alias("n_sentences"),
        total("word_count").alias("n_tokens"),
        F.count("word").alias("n_words"),
        F.count_if(in_vocabulary).alias("vocab_size"),
        total(F.when(in_vocabulary, F.col("word_count"))).alias("n_known_tokens"),
    )


def profile_with_sketches(docs_df: DataFrame, group_col: str) -> DataFrame:
    """Compute exact sizes, approximate distinct word counts and approximate length percentiles per ``group_col``.

    Sketches are shuffled instead of words. An overall row, ``all``, is built by merging the groups' sketches.
    """
    docs_df = docs_df.select(
        group_col,
        tree_merge_key(docs_df.sparkSession),
        length("tokens").alias("length"),
        "tokens",
    )
    words_df = docs_df.select(
        "*", F.posexplode_outer("tokens").alias("pos", "word")
    ).drop("tokens")
    doc_length = once_per_exploded_list(F.col("length"))
    sketches_df = checkpoint(
        words_df.groupBy(group_col, "merge_group").agg(
            F.count(doc_length).alias("n_docs"),
            F.count("word").alias("n_tokens"),
            F.max("length").alias("max_length"),
            F.hll_sketch_agg("word", _HLL_LG_CONFIG_K).alias("words"),
            F.kll_sketch_agg_bigint(doc_length, _QUANTILE_SKETCH_SIZE).alias("lengths"),
        )
    )
    merge_aggs = [
        total("n_docs").alias("n_docs"),
        total("n_tokens").alias("n_tokens"),
        F.max("max_length").alias("max_length"),
        F.hll_sketch_estimate(F.hll_union_agg("words")).alias("n_words"),
        F.when(
            F.count("*") > 0, F.kll_merge_agg_bigint("lengths", _QUANTILE_SKETCH_SIZE)
        ).alias("lengths"),
    ]
    overall_df = sketches_df.agg(F.lit("all").alias(group_col), *merge_aggs)
    percentiles = {
        f"length_p{percent}": F.kll_sketch_get_quantile_bigint(
            "lengths", F.lit(percent / 100)
        ).cast("int")
        for percent in _LENGTH_PERCENTILES
    }
    return (
        sketches_df.groupBy(group_col)
        .agg(*merge_aggs)
        .unionByName(overall_df)
        .withColumns(percentiles)
        .drop("lengths")
    )


def compute_coverage_by_group(
    corpus_df: DataFrame, group_col: str, lexicon: SideTable
) -> DataFrame:
    """Report token coverage, lines with no known tokens, and out-of-vocabulary words per ``group_col``."""
    lines_df = with_unknown_tokens(corpus_df, ["doc_id"], lexicon)
    n_known = (F.col("n_tokens") - F.size("unknown")).alias("n_known")
    unknown_words_df = lines_df.select(
        group_col,
        "n_tokens",
        n_known,
        F.posexplode_outer("unknown").alias("pos", "word"),
    )
    line_metrics = {
        "n_lines": F.lit(1),
        "n_blind_lines": (F.col("n_known") == 0).cast("int"),
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known"),
    }
    word_stats_df = unknown_words_df.groupBy(group_col, "word").agg(
        *(
            F.sum(once_per_exploded_list(metric)).alias(name)
            for name, metric in line_metrics.items()
        ),
        F.count("pos").alias("word_count"),
    )
    group_stats_df = word_stats_df.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in line_metrics),
        F.count("word").alias("n_unknown_words"),
        F.min_by("word", F.struct(-F.col("word_count"), "word")).alias("top_unknown"),
    )
    return group_stats_df.withColumn("coverage", F.try_divide("n_known", "n_tokens"))
