"""Build corpora for training and counting from review lines and token lists.

A corpus has one row per document: a unique ``doc_id`` and its ``tokens``. Documents with the same
``tag`` share one trained vector; without that column, each document gets its own.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.functions.text import sentences, tokenize_sentence
from quillvec.operators.ordering import with_row_index
from quillvec.operators.skew import join_aggregates
from quillvec.session import create_local_df

CLASS_FOLDERS = ["positive", "negative"]


def folder_label() -> Column:
    """Return 1 if ``folder`` is exactly ``positive``, 0 if it is ``negative``, and null otherwise."""
    return F.when(F.col("folder") == "positive", 1.0).when(
        F.col("folder") == "negative", 0.0
    )


def deduplicate_lines(review_lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``line_id`` and ``columns``, dropping duplicates caused by repeated delivery."""
    return review_lines.select("line_id", *columns).distinct()


def labelled_lines(review_lines: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`deduplicate_lines`, but keep only lines in the two class folders and add their ``label``."""
    class_lines = review_lines.filter(F.col("folder").isin(CLASS_FOLDERS))
    return deduplicate_lines(class_lines, folder_label().alias("label"), *columns)


def number_documents(
    lines: DataFrame, input_order: list[str], partitions: int | None = None
) -> DataFrame:
    """Add a consecutive ``doc_id`` from 0: positive lines first, then negative, each sorted by ``input_order``."""
    return with_row_index(lines, [F.desc("label"), *input_order], "doc_id", partitions)


def assign_doc_ids_by_position(lines: DataFrame) -> DataFrame:
    """Like :func:`number_documents`, but order checkpointed lines by file position (``place``) without shuffling them.

    Only one count per file block is collected to the driver. ``doc_id`` replaces the ``place`` column.
    """
    lines = lines.withColumn(
        "block", F.struct("label", "place.file_path", "place.file_block_start")
    )
    block_stats = lines.groupBy("block").agg(
        F.count("*").alias("n_lines"), F.min("place.line").alias("first_line")
    )
    blocks = sorted(
        block_stats.collect(), key=lambda row: (-row.block.label, row.block)
    )
    start_ids = accumulate((row.n_lines for row in blocks), initial=0)
    offsets = [
        (row.block, start_id - row.first_line)
        for row, start_id in zip(blocks, start_ids)
    ]
    schema = block_stats.selectExpr("block", "first_line AS shift").schema
    with_offsets = lines.join(
        create_local_df(lines.sparkSession, offsets, schema), "block"
    )
    return with_offsets.withColumn("doc_id", F.col("place.line") + F.col("shift")).drop(
        "block", "shift", "place"
    )


def build_token_corpus(tagged_docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Build a corpus with one document per token list, ignoring tags."""
    return tagged_docs.select("doc_id", F.col("words").alias("tokens"), *columns)


def first_tag() -> Column:
    """Return the first of a document's ``tags``, or null if it has none. Any other tags are ignored."""
    return F.get("tags", 0).alias("tag")


def build_tagged_corpus(tagged_docs: DataFrame, *columns: str) -> DataFrame:
    """Build a corpus with each document's first tag as ``tag``, dropping documents where it is null."""
    return build_token_corpus(tagged_docs, first_tag(), *columns).filter(
        F.col("tag").isNotNull()
    )


def with_tag_doc_count(corpus: DataFrame) -> DataFrame:
    """Add ``n_sharing``: the number of documents with the row's tag."""
    counts = corpus.groupBy("tag").agg(F.count("*").alias("n_sharing"))
    shared_tags = counts.filter(F.col("n_sharing") > 1)
    return join_aggregates(corpus, shared_tags, "tag", ["doc_id"]).fillna(
        1, "n_sharing"
    )


def explode_sentences(docs: DataFrame, key: str) -> DataFrame:
    """Explode ``text`` into one row per sentence, including empty ones: ``key``, ``sent_idx`` and ``sentence``."""
    return docs.select(
        key, F.posexplode(sentences("text")).alias("sent_idx", "sentence")
    )


def tokenise_sentences(docs: DataFrame, key: str) -> DataFrame:
    """Like :func:`explode_sentences`, but return cleaned ``tokens`` instead of the sentence."""
    return explode_sentences(docs, key).select(
        key, "sent_idx", tokenize_sentence("sentence").alias("tokens")
    )
