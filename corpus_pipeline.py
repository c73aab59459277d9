"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of standard tables used to train the two filters. Every stage except the last preserves its input columns.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT [--languages en de] [--shingle-words 2]``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillvec.llm.language import drop_unidentified, fit_profiles
from quillvec.llm.minhash import MinHashSettings, drop_near_duplicates
from quillvec.llm.packing import assemble_sequences, pack_pieces
from quillvec.llm.queries import document_pieces, held_out, read_table
from quillvec.llm.repeats import remove_repeats
from quillvec.llm.texts import unnest_other_columns, nest_other_columns
from quillvec.llm.toxicity import drop_toxic, fit_toxicity
from quillvec.session import (
    build_session,
    limit_arrow_batches,
    create_local_df,
    checkpoint_to_parquet,
)
from quillvec.sources.files import require_path_absent


@dataclass(frozen=True)
class PipelineSettings:
    """Settings for corpus filtering and deduplication.

    :param languages: languages to keep, or None for all identified languages. The packing vocabulary is English.
    :param shingle_words: shingle size in words for near-duplicate detection. Smaller values match more loosely.
    """

    languages: tuple[str, ...] | None = ("en",)
    shingle_words: int = 5


DEFAULTS = PipelineSettings()


def stage(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a stage to set an Arrow batch size limit if there is none, so it can run standalone in any session."""

    @wraps(work)
    def run_stage(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        limit_arrow_batches(spark)
        return work(spark, *args, **kwargs)

    return run_stage


@stage
def filter_toxicity(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings=DEFAULTS
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels table.

    Each row is classified independently on its full text, regardless of length, so duplicate rows get the same
    result. Null and empty texts are kept. Other columns pass through unchanged, regardless of their names or null
    values. Empty input produces empty output.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return drop_toxic(
        docs, fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


@stage
def filter_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings=DEFAULTS
) -> DataFrame:
    """Keep documents whose detected language is one of the configured languages, ignoring their ``lang`` column.

    Each row is classified independently on its full text, regardless of length, so duplicate rows get the same
    result. Texts with no letters, including null and empty texts, are dropped. Ties are broken by language sort
    order. Other columns pass through unchanged, regardless of their names or null values. Empty input produces
    empty output.
    """
    profiles = fit_profiles(read_table(spark, sf_dir, "documents").filter(~held_out()))
    return drop_unidentified(docs, profiles, languages=settings.languages)


@stage
def keep_first_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings=DEFAULTS
) -> DataFrame:
    """Deduplicate documents that share 80% of their shingles, keeping the smallest id in each group.

    Texts are never truncated. Rows with a null id or a null or blank text are kept, and rows with the same id are
    kept or dropped together. Other columns pass through unchanged, regardless of their names or null values.
    Empty input produces empty output.
    """
    return drop_near_duplicates(
        docs, MinHashSettings(shingle_words=settings.shingle_words)
    )


@stage
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings=DEFAULTS
) -> DataFrame:
    """Remove passages found in an earlier document, recompute ``n_chars``, and drop documents that become blank.

    Texts are compared in full, regardless of length. Null and empty texts and rows with a null id are left as is,
    and rows with the same id are not deduplicated against each other. Other columns pass through unchanged,
    regardless of their names. Empty input produces empty output.
    """
    deduped_df = remove_repeats(nest_other_columns(docs, "doc_id")).filter(
        (F.size("removed") == 0) | F.col("text").rlike(r"\S")
    )
    return unnest_other_columns(deduped_df).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


@stage
def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings=DEFAULTS
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its ``ids``, ``sequence_id`` and ``offset``.

    Long texts are split into multiple pieces; a null or empty text produces only the end-of-document id. Every row
    is packed, including duplicates and rows with a null id. Other columns are dropped. Empty input produces empty
    output. Use :func:`quillvec.llm.packing.assemble_sequences` to combine the pieces into one row per sequence.
    """
    return pack_pieces(document_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", filter_toxicity),
    ("language_id", filter_language),
    ("minhash_near_dedup", keep_first_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def iter_stage_results(
    spark: SparkSession, sf_dir: str, settings=DEFAULTS
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and output, checkpointing the output to Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = checkpoint_to_parquet(stage_fn(spark, docs, sf_dir, settings), name)
        yield name, docs


def run(spark: SparkSession, sf_dir: str, settings=DEFAULTS) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, and return the packed pieces."""
    *_, (_, pieces) = iter_stage_results(spark, sf_dir, settings)
    return pieces


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_path: str, settings=DEFAULTS
) -> DataFrame:
    """Run all stages and write the training ``sequences`` and a ``report`` table to a new directory.

    Returns the report, which has one row per ``stage`` with its 1-based ``step``, ``rows_in`` and ``rows_out``.
    Row counts refer to documents, except for the packing stage's output, which is counted in pieces.
    """
    require_path_absent(spark, output_path)
    stage_counts = []
    rows_in = read_table(spark, sf_dir, "documents").count()
    for step, (name, result) in enumerate(
        iter_stage_results(spark, sf_dir, settings), start=1
    ):
        rows_out = result.count()
        stage_counts.append((step, name, rows_in, rows_out))
        rows_in = rows_out
    assemble_sequences(result).write.parquet(f"{output_path}/sequences")
    report = create_local_df(
        spark, stage_counts, "step int, stage string, rows_in bigint, rows_out bigint"
    )
    report.coalesce(1).write.parquet(f"{output_path}/report")
    return report


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the sequences and the report")
    parser.add_argument(
        "--languages",
        nargs="*",
        default=DEFAULTS.languages,
        help="those to keep; name none for all",
    )
    parser.add_argument(
        "--shingle-words",
        type=int,
        default=DEFAULTS.shingle_words,
        help="for finding near copies",
    )
    arguments = parser.parse_args()
    chosen = PipelineSettings(
        tuple(arguments.languages) or None, arguments.shingle_words
    )
    run_pipeline(
        build_session("corpus pipeline"), arguments.tables, arguments.output, chosen
    ).show()
