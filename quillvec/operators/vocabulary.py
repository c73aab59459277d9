"""Count words, build the vocabulary and initialise its weights."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.functions.draws import initial_vector_column
from quillvec.functions.lists import literal_list
from quillvec.functions.vectors import zeros
from quillvec.operators.lexicon import WordModel
from quillvec.operators.ordering import with_row_index, compute_running_totals
from quillvec.session import checkpoint, tree_merge_key
from quillvec.settings import MIN_COUNT, NOISE_POWER, SEED, VECTOR_SIZE, ModelSettings

# Number of most frequent words used to pre-filter documents in sweep_min_count.
_SCREENING_WORDS = 200


def _frequency_order() -> list[Column]:
    return [F.desc("word_count"), F.asc("word")]


def estimate_weight_bytes(
    vocab_size: Column | int, vector_size: int = VECTOR_SIZE
) -> Column | int:
    """Return the size in bytes of a vocabulary's word vectors and output weights in single precision."""
    return vocab_size * 2 * 4 * vector_size


def _words(corpus: DataFrame) -> DataFrame:
    # A plain explode would make Spark tokenise a second time just to filter out empty arrays first.
    return corpus.select(F.explode_outer("tokens").alias("word")).filter(
        F.isnotnull("word")
    )


def count_words(corpus: DataFrame) -> DataFrame:
    """Return ``word`` and ``word_count`` for each distinct non-null token in the corpus."""
    return _words(corpus).groupBy("word").agg(F.count("*").alias("word_count"))


def filter_frequent_words(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Keep words that occur at least ``min_count`` times."""
    return counts.filter(F.col("word_count") >= min_count)


def build_vocabulary(
    corpus: DataFrame, min_count: int = MIN_COUNT, max_size: int | None = None
) -> DataFrame:
    """Assign frequent words a dense ``word_id`` in descending frequency order, breaking ties by word."""
    vocabulary = with_row_index(
        filter_frequent_words(count_words(corpus), min_count),
        _frequency_order(),
        "word_id",
    )
    if max_size is not None:
        vocabulary = vocabulary.filter(F.col("word_id") < max_size)
    return vocabulary.select("word", "word_id", "word_count")


def build_capped_vocabulary(
    corpus: DataFrame, max_size: int, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the top ``max_size`` vocabulary words with their cumulative ``coverage`` of all tokens."""
    # Rare words only contribute to the total, so they are grouped into one null-keyed row that sorts last.
    word_or_null = F.when(F.col("word_count") >= min_count, F.col("word")).alias("word")
    counts = (
        count_words(corpus)
        .groupBy(word_or_null)
        .agg(F.sum("word_count").alias("word_count"))
    )
    order = [F.isnull("word"), *_frequency_order()]
    ranked, totals = compute_running_totals(
        counts, order, word_id=F.lit(1), tokens=F.col("word_count")
    )
    coverage = (F.col("tokens") + F.col("word_count")) / totals["tokens"]
    top_words = ranked.filter(F.col("word").isNotNull() & (F.col("word_id") < max_size))
    return top_words.select("word", "word_id", "word_count", coverage.alias("coverage"))


def compute_noise_intervals(counts: DataFrame) -> DataFrame:
    """Return each word's negative-sampling ``probability`` and its CDF interval, ``cum_lo`` to ``cum_hi``.

    Weights are summed as decimals, so each interval starts exactly where the previous one ends.
    """
    weight = F.pow("word_count", NOISE_POWER)
    decimal_weight = weight.cast("decimal(24, 12)")
    ranked, totals = compute_running_totals(
        counts, _frequency_order(), word_id=F.lit(1), before=decimal_weight
    )
    total_weight = float(totals["before"])
    return ranked.select(
        "word",
        "word_id",
        (weight / total_weight).alias("probability"),
        (F.col("before").cast("double") / total_weight).alias("cum_lo"),
        ((F.col("before") + decimal_weight).cast("double") / total_weight).alias(
            "cum_hi"
        ),
    )


def with_initial_weights(
    words: DataFrame, vector_size: int = VECTOR_SIZE, seed: int = SEED
) -> DataFrame:
    """Add a small random ``word_vector`` and zero ``output_weights`` to each word."""
    word_vector = initial_vector_column("word", "word", size=vector_size, seed=seed)
    return words.withColumns(
        {"word_vector": word_vector, "output_weights": zeros(vector_size)}
    )


def init_word_model(
    corpus: DataFrame, settings: ModelSettings = ModelSettings(), seed: int = SEED
) -> WordModel:
    """Build an untrained word model from the corpus vocabulary."""
    vocabulary = build_vocabulary(corpus, settings.min_count, settings.max_vocab_size)
    return WordModel(
        with_initial_weights(vocabulary, settings.vector_size, seed), settings
    )


def extend_vocabulary(
    model: WordModel, counts: DataFrame, seed: int = SEED
) -> DataFrame:
    """Add ``counts`` to the model's word counts and append frequent new words, flagged by ``is_new``.

    Existing words keep their IDs and vectors. New words get initial weights and IDs after the current
    maximum, in descending frequency order, until the model's ``max_vocab_size`` is reached.
    """
    settings = model.settings
    counts = checkpoint(counts)
    n_existing, next_id = model.words.agg(
        F.count("*"), F.coalesce(F.max("word_id") + 1, F.lit(0))
    ).first()

    existing_words = model.words.join(
        counts.withColumnRenamed("word_count", "added"), "word", "left"
    ).fillna(0, "added")
    existing_words = existing_words.withColumns(
        {"word_count": F.col("word_count") + F.col("added"), "is_new": F.lit(False)}
    )

    unseen_words = filter_frequent_words(counts, settings.min_count).join(
        model.words, "word", "left_anti"
    )
    new_words = with_row_index(unseen_words, _frequency_order(), "word_id")
    if settings.max_vocab_size is not None:
        new_words = new_words.filter(
            F.col("word_id") < settings.max_vocab_size - n_existing
        )
    new_words = new_words.withColumns(
        {"word_id": F.col("word_id") + next_id, "is_new": F.lit(True)}
    )

    extended = existing_words.drop("added").unionByName(
        with_initial_weights(new_words, settings.vector_size, seed)
    )
    return extended.select(
        "word", "word_id", "word_count", "is_new", "word_vector", "output_weights"
    )


def sweep_min_count(
    corpus: DataFrame, min_counts: Sequence[int], vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Report vocabulary size, in-vocabulary tokens, documents left empty and weight memory per minimum count."""
    counts = checkpoint(count_words(corpus))

    # A document containing one of the most frequent words is never left empty. Only the few remaining
    # documents are joined with the counts, and they contain no hot keys that could skew the join.
    top_words = (
        filter_frequent_words(counts, max(min_counts))
        .orderBy(*_frequency_order())
        .take(_SCREENING_WORDS)
    )
    has_top_word = F.arrays_overlap(
        "tokens", literal_list([row.word for row in top_words], "string")
    )
    candidate_docs = corpus.filter(~F.coalesce(has_top_word, F.lit(False)))
    doc_words = candidate_docs.select(
        "doc_id", F.explode(F.array_distinct("tokens")).alias("word")
    )
    doc_word_counts = doc_words.join(counts, "word").select("doc_id", "word_count")
    max_counts = doc_word_counts.union(
        candidate_docs.select("doc_id", F.lit(0))
    ).groupBy("doc_id")
    max_counts = max_counts.agg(F.max("word_count").alias("best_count"))

    combined_counts = counts.select("word_count").unionByName(
        max_counts.select("best_count"), allowMissingColumns=True
    )

    def build_stats_expr(min_count: int) -> Column:
        return F.expr(f"""struct(
            {min_count} AS min_count,
            count_if(word_count >= {min_count}) AS vocab_size,
            coalesce(sum(word_count) FILTER (WHERE word_count >= {min_count}), 0) AS n_known_tokens,
            count_if(best_count < {min_count}) AS n_empty_docs)""")

    sweep = combined_counts.agg(
        F.array(*map(build_stats_expr, min_counts)).alias("sweep")
    ).select(F.inline_outer("sweep"))
    return sweep.withColumn(
        "weight_bytes", estimate_weight_bytes(F.col("vocab_size"), vector_size)
    )


def sketch_frequent_words(corpus: DataFrame, min_share: float) -> DataFrame:
    """Find every word that makes up at least ``min_share`` of ``n_tokens``, using a fixed-size sketch.

    ``estimated_count`` never underestimates, and overestimates by less than half of that share, so
    words below ``min_share / 2`` are never reported.
    """
    # A frequent-items sketch with k counters has an error of at most 3.5 / k of the total item count.
    n_counters = math.ceil(3.5 / (min_share / 2))
    words = _words(corpus).select("word", tree_merge_key(corpus.sparkSession))
    sketches = words.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(word, {n_counters}) AS sketch"),
        F.count("*").alias("n_tokens"),
    )
    # approx_top_k_combine fails on a task with no sketches. Grouping by a constant avoids that case.
    summary = sketches.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {n_counters}) AS top"
        ),
        F.sum("n_tokens").alias("n_tokens"),
    )
    estimates = summary.select(
        F.inline("top").alias("word", "estimated_count"), "n_tokens"
    )
    return estimates.filter(F.col("estimated_count") / F.col("n_tokens") >= min_share)
