"""Streaming jobs for text ingestion, word counts and out-of-vocabulary rate monitoring."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillvec.functions.text import tokens_of_document
from quillvec.operators.corpus import folder_label
from quillvec.operators.lexicon import WordModel, build_lexicon, with_unknown_tokens
from quillvec.operators.vocabulary import filter_frequent_words
from quillvec.session import checkpoint
from quillvec.streaming.common import KeyedTable, start, utc_day


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``line_id``.

    Spark shuffles streaming rows before dropping duplicates, so a heavily duplicated line would skew
    one task. To avoid this, each input task first deduplicates within its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["line_id"], return_index=True)[1])

    return lines.mapInArrow(deduplicate_batches, lines.schema).dropDuplicates(
        ["line_id"]
    )


def read_ingested(
    spark: SparkSession, corpus_path: str, unlabelled_path: str
) -> DataFrame:
    """Return the union of both tables written by :func:`ingest_reviews`; ``target`` identifies each row's table."""

    def read_target(target: str, path: str) -> DataFrame:
        df = spark.read.schema(
            "line_id bigint, label double, tokens array<string>"
        ).parquet(path)
        return df.select("line_id", F.lit(target).alias("target"), "label", "tokens")

    return read_target("corpus", corpus_path).union(
        read_target("unlabelled", unlabelled_path)
    )


def ingest_reviews(
    review_lines: DataFrame,
    corpus_path: str,
    unlabelled_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Deduplicate and tokenise incoming lines, appending labelled and unlabelled ones to separate Parquet tables.

    All duplicates of a line are routed to the same table, so each table has its own query and state.
    """
    lines = review_lines.select("line_id", folder_label().alias("label"), "text")
    targets = {
        "corpus": (lines.filter(F.col("label").isNotNull()), corpus_path),
        "unlabelled": (lines.filter(F.col("label").isNull()), unlabelled_path),
    }
    queries = []
    for name, (df, path) in targets.items():
        tokenised = _deduplicate_lines(df).select(
            "line_id", "label", tokens_of_document("text").alias("tokens")
        )
        writer = tokenised.writeStream.format("parquet").option("path", path)
        queries.append(start(writer, f"{checkpoint_path}/{name}", interval, path))
    return queries


def get_vocabulary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`count_vocabulary`."""
    return KeyedTable(
        spark,
        path,
        "word string, word_count bigint, n_docs bigint, in_model boolean",
        ["word"],
    )


def count_vocabulary(
    tagged_docs: DataFrame,
    model: WordModel,
    output_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the occurrence count and document frequency of every word that reaches the model's minimum count.

    Rarer words are held only in the query state. ``in_model`` flags the words in the model's vocabulary.
    """
    table = get_vocabulary_table(tagged_docs.sparkSession, output_path)
    word_lists = tagged_docs.select(
        F.posexplode(F.array("words", F.array_distinct("words"))).alias(
            "is_distinct", "words"
        )
    )
    words = word_lists.select("is_distinct", F.explode("words").alias("word")).filter(
        F.col("word").isNotNull()
    )
    counts = words.groupBy("word").agg(
        F.count_if(F.col("is_distinct") == 0).alias("word_count"),
        F.count_if(F.col("is_distinct") == 1).alias("n_docs"),
    )
    model_words = model.words.select("word", F.lit(True).alias("in_model"))

    def upsert_batch(updated_counts: DataFrame, batch_id: int) -> None:
        # Checkpointing forces the batch to run and commit its state, even when a replay skips the write.
        frequent_words = checkpoint(
            filter_frequent_words(updated_counts, model.settings.min_count)
        )
        table.upsert(
            frequent_words.join(model_words, "word", "left").fillna(False, "in_model"),
            batch_id,
        )

    return start(
        counts.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint_path,
        interval,
        output_path,
    )


def get_unknown_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`track_unknown_word_rate`."""
    schema = "day date, n_lines bigint, n_tokens bigint, n_unknown bigint, unknown_rate double"
    return KeyedTable(spark, path, schema, ["day"])


def track_unknown_word_rate(
    review_lines: DataFrame,
    model: WordModel,
    output_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the out-of-vocabulary rate of incoming tokens per UTC posting date.

    Lines are deduplicated by ``line_id``, and ``received_at`` is used when ``posted_at`` is null.
    """
    table = get_unknown_rate_table(review_lines.sparkSession, output_path)
    lexicon = build_lexicon(model.words.select("word", "word_count"))
    day = utc_day(F.coalesce("posted_at", "received_at")).alias("day")
    unique_lines = _deduplicate_lines(review_lines.select("line_id", day, "text"))
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_lines", "n_tokens", "n_unknown")
    ]

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        docs = lines.select(
            "line_id", "day", tokens_of_document("text").alias("tokens")
        )
        # A lexicon with a tail scans its input twice, so checkpoint to run the stateful batch only once.
        annotated_docs = with_unknown_tokens(
            docs if lexicon.tail is None else checkpoint(docs), ["line_id"], lexicon
        )
        line_counts = annotated_docs.select(
            "day",
            F.lit(1).alias("n_lines"),
            "n_tokens",
            F.size("unknown").alias("n_unknown"),
        )
        batch_counts = checkpoint(line_counts.groupBy("day").agg(*sum_exprs))
        previous_counts = table.before_batch(batch_id, batch_counts.select("day")).drop(
            "unknown_rate"
        )
        totals = (
            batch_counts.unionByName(previous_counts).groupBy("day").agg(*sum_exprs)
        )
        table.upsert(
            totals.withColumn("unknown_rate", F.try_divide("n_unknown", "n_tokens")),
            batch_id,
        )

    return start(
        unique_lines.writeStream.foreachBatch(upsert_batch),
        checkpoint_path,
        interval,
        output_path,
    )
