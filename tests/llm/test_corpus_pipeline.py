from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import PipelineSettings
from quillvec.llm import queries
from quillvec.llm.bpe import tokenizer_path
from quillvec.session import create_local_df
from quillvec.sources.tables import table_path
from tests.comparison import run_sql
from tests.llm.support import (
    generate_text,
    read_table_rows,
    unpack_ids,
    add_conflicting_columns,
)

SCHEMA = queries.SCHEMAS["documents"]


def table(spark, rows):
    return create_local_df(
        spark,
        [
            (i, text, "en", None, None if text is None else len(text))
            for i, text in rows
        ],
        SCHEMA,
    )


def test_removes_injected_bad_content_and_preserves_clean_documents(spark, tmp_path):
    # The texts and the toxic term are synthetic.
    clean = {i: generate_text(i, 700 if i == 3 else 60) for i in range(120)}
    toxic = {i: generate_text(i, 40) + " snarflewit" for i in range(120, 160)}
    text_with_quote = f"«{clean[3][100:600]}»{generate_text(500, 30)}"
    injected = {
        200: clean[1],
        201: clean[2] + " x",
        202: "12 34",
        203: None,
        204: text_with_quote,
        205: clean[3][50:400],
    }
    table(spark, (clean | toxic | injected).items()).write.parquet(
        table_path(tmp_path, "documents")
    )
    labels = {
        "doc_id": list(range(150)),
        "toxic": pa.array([int(i in toxic) for i in range(150)], pa.int32()),
    }
    pq.write_table(pa.table(labels), table_path(tmp_path, "labels"))

    ids_by_doc = defaultdict(list)
    for row in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        ids_by_doc[row.doc_id] += unpack_ids(row.ids)
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.TRAINING_TOKENIZER)))
    assert {i: tokenizer.decode(ids[:-1]) for i, ids in ids_by_doc.items()} == clean | {
        204: f"«»{generate_text(500, 30)}"
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [None, 1, 2, 3, 3, 4]),
        ("language_id", [None, 3, 3, 4]),
        ("minhash_near_dedup", [None, 1, 2, 3, 3]),
        ("suffix_array_dedup", [None, 1, 2, 3, 3]),
        ("best_fit_packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    text = "the and of to in that is was for it with as on be by at. "
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, text * 2),
        (3, text * 2),
        (4, text * 20_000),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows), "row", "toxicity", "lang_pred", "kept", "removed", "offset"
    )
    result_df = stage(spark, docs_df, small_dir)
    if name == "best_fit_packing":
        actual = result_df.filter("piece = 0").collect()
    else:
        actual = result_df.collect()
        assert result_df.dtypes == docs_df.dtypes and set(actual) <= set(
            docs_df.collect()
        )
    assert (
        sorted((row.doc_id for row in actual), key=lambda doc_id: doc_id or 0) == kept
    )
    assert stage(spark, docs_df.limit(0), small_dir).collect() == []


@pytest.mark.parametrize(
    "settings", [PipelineSettings(), PipelineSettings(languages=("de", "fr"))]
)
def test_language_filter_keeps_only_configured_languages(spark, medium_dir, settings):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    retained_counts = dict(
        corpus_pipeline.filter_language(spark, docs_df, medium_dir, settings)
        .groupBy("lang")
        .count()
        .collect()
    )
    for lang, count in docs_df.groupBy("lang").count().collect():
        assert retained_counts.get(lang, 0) / count == pytest.approx(
            float(lang in settings.languages), abs=0.02
        )


def test_near_dedup_stage_matches_audit_query_with_bigram_shingles(spark, small_dir):
    docs_df = queries.read_table(spark, small_dir, "documents")
    settings = PipelineSettings(shingle_words=2)
    deduplicated_df = corpus_pipeline.keep_first_copies(
        spark, docs_df, small_dir, settings
    )
    audit_rows = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, small_dir).to_pylist()
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        row["doc_id"] for row in audit_rows if row["kept"]
    }


def test_most_standard_documents_are_packed_into_sequences(spark, small_dir):
    pieces_df = corpus_pipeline.run(spark, small_dir, PipelineSettings(languages=None))
    assert (
        0.7
        < pieces_df.filter("piece = 0").count()
        / len(read_table_rows(small_dir, "documents"))
        < 0.95
    )
    assert pieces_df.filter("offset + length > 1024").count() == 0


def test_run_pipeline_writes_all_pieces_and_reconciles_row_counts(
    spark, small_dir, tmp_path
):
    output_dir = f"{tmp_path}/published"
    report = corpus_pipeline.run_pipeline(spark, small_dir, output_dir).collect()
    assert sorted(spark.read.parquet(f"{output_dir}/report").collect()) == report
    assert [row.stage for row in report] == list(dict(corpus_pipeline.STAGES))
    sequences = spark.read.parquet(f"{output_dir}/sequences").collect()
    n_documents = len(read_table_rows(small_dir, "documents"))
    n_pieces = sum(len(row.doc_ids) for row in sequences)
    assert [*(row.rows_in for row in report), n_pieces] == [
        n_documents,
        *(row.rows_out for row in report),
    ]
    assert all(
        len(unpack_ids(row.ids)) == sum(row.lengths) <= 1024 for row in sequences
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_pipeline(spark, small_dir, output_dir)
