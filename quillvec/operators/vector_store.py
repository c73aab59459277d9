"""Validate stored document vectors, explode exported vector blocks, and upsert them into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.vectors import (
    divide_vector,
    dot,
    is_nonzero,
    is_valid_vector,
    subtract_vectors,
    norm,
    add_vectors,
    vector_status,
)
from quillvec.operators.ordering import get_last_per_key
from quillvec.operators.skew import join_salted
from quillvec.operators.vector_sums import sum_by_key
from quillvec.session import checkpoint
from quillvec.settings import VECTOR_SIZE

ENTRY_SCHEMA = (
    "block_id bigint, tag string, slot int, vector array<float>, saved_at timestamp"
)
# A tag's latest entry is the one that sorts last by these columns.
_RECENCY_ORDER = ["saved_at", "block_id", "slot"]


def filter_valid_vectors(vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Keep rows whose ``vector`` has exactly ``size`` values, all finite."""
    return vectors.filter(is_valid_vector("vector", size))


def filter_nonzero_vectors(vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Keep rows whose ``vector`` is valid and nonzero, and can therefore be normalised."""
    return filter_valid_vectors(vectors, size).filter(is_nonzero("vector"))


def with_vector_status(vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Add each vector's validation ``status`` and element count, ``n_values``."""
    return vectors.withColumns(
        {"status": vector_status("vector", size), "n_values": F.array_size("vector")}
    )


def validate_vectors(vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return each tag's validation status. ``vector`` and ``norm`` are null unless the status is ``ok``."""
    is_valid = F.col("status") == "ok"
    vector = F.when(is_valid, F.col("vector")).alias("vector")
    vector_norm = F.when(is_valid, norm("vector")).alias("norm")
    return with_vector_status(vectors, size).select(
        "tag", "status", "n_values", vector, vector_norm
    )


def explode_block_entries(blocks: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return one row per lookup entry with a non-null tag and a valid vector, including duplicates."""
    entries = blocks.select("block_id", F.inline("lookup"), "vectors", "saved_at")
    entries = entries.select(
        "block_id", "tag", "slot", F.get("vectors", "slot").alias("vector"), "saved_at"
    )
    return filter_valid_vectors(entries.filter(F.col("tag").isNotNull()), size)


def get_distinct_entries(blocks: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return :func:`explode_block_entries` deduplicated by block, tag and slot."""
    return explode_block_entries(blocks, size).dropDuplicates(
        ["block_id", "tag", "slot"]
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each tag's latest entry by ``saved_at``, breaking ties by highest ``block_id``, then highest ``slot``."""
    return get_last_per_key(entries, ["tag"], _RECENCY_ORDER)


def merge_latest_duplicates(blocks: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Aggregate each tag's entries at its latest timestamp into ``n_copies``, mean ``vector`` and RMS ``spread``.

    Statistics are computed on offsets from one of the duplicates, the anchor. This takes a single pass,
    avoids catastrophic cancellation for near-identical vectors, and gives identical ones a spread of exactly 0.
    """
    entries = checkpoint(get_distinct_entries(blocks, size))
    anchors = get_latest_entries(entries).select(
        "tag", F.col("saved_at").alias("latest"), F.col("vector").alias("anchor")
    )
    latest_entries = join_salted(entries, anchors, "tag", ["block_id", "slot"]).filter(
        F.col("saved_at") == F.col("latest")
    )
    offsets = latest_entries.select(
        "tag",
        F.lit(1).cast("bigint").alias("n_copies"),
        subtract_vectors("vector", "anchor").alias("offset"),
    )
    sums = sum_by_key(offsets.withColumn("squares", dot("offset", "offset")), ["tag"])

    n_copies = F.col("n_copies")
    means = sums.withColumn("offset", divide_vector("offset", n_copies)).join(
        anchors, "tag"
    )
    variance = F.greatest(
        F.col("squares") / n_copies - dot("offset", "offset"), F.lit(0.0)
    )
    return means.select(
        "tag",
        n_copies,
        add_vectors("anchor", "offset").alias("vector"),
        F.sqrt(variance).alias("spread"),
    )


def upsert_blocks(
    store: DataFrame, blocks: DataFrame, size: int = VECTOR_SIZE
) -> DataFrame:
    """Return each tag's latest valid vector from the store or the blocks, with the resulting upsert ``action``.

    Stored rows have a null ``block_id``, so block entries take precedence on equal timestamps. A single
    aggregation selects the latest rows, and map-side partial aggregation prevents skew from hot tags.
    """
    stored = store.select("tag", "vector", "saved_at", F.lit(True).alias("is_stored"))
    candidates = stored.unionByName(
        explode_block_entries(blocks, size), allowMissingColumns=True
    )
    recency = F.when(is_valid_vector("vector", size), F.struct(*_RECENCY_ORDER))
    latest = candidates.groupBy("tag").agg(
        F.max_by(F.struct("vector", *_RECENCY_ORDER), recency).alias("winner"),
        (F.count("is_stored") > 0).alias("was_stored"),
    )
    action = (
        F.when(F.isnull("winner.block_id"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return latest.filter(F.col("winner").isNotNull()).select(
        "tag", action.alias("action"), "winner.*"
    )


def build_refresh_plan(
    store: DataFrame, corpus: DataFrame, size: int = VECTOR_SIZE
) -> DataFrame:
    """Return ``saved_at``, ``n_docs``, ``newest_doc`` and ``status`` for every tag in the store or the corpus.

    A tag with documents is ``added`` if it is missing from the store, and ``refreshed`` if its vector is invalid
    or older than its latest document. All other tags are ``kept``. Neither vectors nor words are shuffled.
    """
    stored = store.select(
        "tag", "saved_at", is_valid_vector("vector", size).alias("sound")
    )
    doc_stats = corpus.groupBy("tag").agg(
        F.count("*").alias("n_docs"), F.max("created_at").alias("newest_doc")
    )
    tags = stored.join(doc_stats, "tag", "full").fillna(0, "n_docs")
    needs_refresh = ~F.col("sound") | (F.col("newest_doc") > F.col("saved_at"))
    status = (
        F.when(F.col("n_docs") == 0, "kept")
        .when(F.isnull("sound"), "added")
        .when(needs_refresh, "refreshed")
    )
    return tags.withColumn("status", status.otherwise("kept")).drop("sound")
