"""Streaming jobs that embed documents and update the vector store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quillvec.operators.corpus import first_tag, build_token_corpus
from quillvec.operators.lexicon import WordModel
from quillvec.operators.vector_store import explode_block_entries, get_latest_entries
from quillvec.settings import FROZEN, VECTOR_SIZE, TrainingSettings
from quillvec.sources.stored_vectors import open_store
from quillvec.streaming.common import AppendedTable, start
from quillvec.training.frozen import embed_rows


def get_embeddings_table(spark: SparkSession, path: str) -> AppendedTable:
    """Return the output table of :func:`embed_document_stream`."""
    return AppendedTable(
        spark, path, "doc_id bigint, tag string, n_tokens bigint, vector array<float>"
    )


def embed_document_stream(
    tagged_docs: DataFrame,
    model: WordModel,
    output_path: str,
    checkpoint_path: str,
    settings: TrainingSettings = FROZEN,
    interval: str | None = None,
) -> StreamingQuery:
    """Embed each incoming document independently with a frozen model, and append its vector to a table."""
    model.require_trained()
    table = get_embeddings_table(tagged_docs.sparkSession, output_path)

    def append_batch(docs: DataFrame, batch_id: int) -> None:
        table.append(embed_rows(docs, ["doc_id"], model, settings), batch_id)

    writer = build_token_corpus(tagged_docs, first_tag()).writeStream.foreachBatch(
        append_batch
    )
    return start(writer, checkpoint_path, interval, output_path)


def upsert_block_stream(
    vector_blocks: DataFrame,
    store_path: str,
    checkpoint_path: str,
    vector_size: int = VECTOR_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming blocks into the vector store by ``saved_at``, so late data never overwrites newer entries."""
    store = open_store(vector_blocks.sparkSession, store_path)

    def upsert_batch(entries: DataFrame, batch_id: int) -> None:
        # Batch jobs also write to this store, so the batch id cannot be used as the version number.
        # Replaying a batch is idempotent because it only adds entries that already exist.
        store.add(get_latest_entries(entries), store.next_number())

    return start(
        explode_block_entries(vector_blocks, vector_size).writeStream.foreachBatch(
            upsert_batch
        ),
        checkpoint_path,
        interval,
    )
