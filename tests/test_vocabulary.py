import numpy as np
import pytest
from pyspark.sql import functions as F

from quillvec.operators.lexicon import WordModel
from quillvec.operators.vocabulary import (
    build_vocabulary,
    count_words,
    extend_vocabulary,
    sketch_frequent_words,
)
from quillvec.plans import steps, storage, text, vocabulary
from quillvec.plans.inputs import load_pretrained_model
from quillvec.session import create_local_df
from quillvec.settings import ModelSettings
from tests import brute_force, tables


def assert_uniformly_distributed(vectors):
    values = np.array(vectors)
    bin_counts, _ = np.histogram(values, bins=10, range=(-0.005, 0.005))
    assert values.shape[1] == 100 and bin_counts.sum() == values.size
    assert np.abs(bin_counts - values.size / 10).max() < 5 * np.sqrt(values.size * 0.09)
    assert np.abs(np.corrcoef(values) - np.eye(len(values))).max() < 0.55


def test_build_vocabulary_respects_max_size(spark):
    rows = [(["b", "a", "c", "c"],), (["a", "b", "c", None, "d"],), (None,)]
    corpus = create_local_df(spark, rows, "tokens array<string>")
    assert sorted(
        map(tuple, build_vocabulary(corpus, min_count=2, max_size=2).collect())
    ) == [("a", 1, 2), ("c", 0, 3)]


def test_initial_doc_vectors_depend_only_on_tag(spark, small_dir, medium_dir):
    small_by_tag = {
        row.tag: row for row in steps.init_doc_vectors(spark, small_dir).collect()
    }
    medium_by_tag = {
        row.tag: row for row in steps.init_doc_vectors(spark, medium_dir).collect()
    }
    assert {tag: row.n_docs for tag, row in medium_by_tag.items()} == {
        tag: len(docs)
        for tag, docs in brute_force.group_documents_by_tag(medium_dir).items()
    }
    assert_uniformly_distributed([row.vector for row in medium_by_tag.values()])
    shared_tags = small_by_tag.keys() & medium_by_tag.keys()
    assert shared_tags and all(
        small_by_tag[tag].vector == medium_by_tag[tag].vector for tag in shared_tags
    )


def test_init_word_weights_returns_uniform_vectors_and_zero_output_weights(
    spark, medium_dir
):
    rows = steps.init_word_weights(spark, medium_dir).collect()
    counts = brute_force.word_counts(
        brute_force.words_by_document(medium_dir).values(), 5
    )
    assert {row.word: row.word_count for row in rows} == counts
    assert all(row.output_weights == [0.0] * 100 for row in rows)
    assert_uniformly_distributed([row.word_vector for row in rows])


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_extend_word_model_preserves_existing_words_and_assigns_new_ids(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows_by_word = {
        row.word: row.asDict()
        for row in storage.extend_word_model(spark, data_dir).collect()
    }
    counts = brute_force.word_counts(brute_force.words_by_document(data_dir).values())
    existing = {
        record["word"]: record for record in tables.read(data_dir, "word_model")
    }
    for word, record in existing.items():
        assert rows_by_word.pop(word) == record | {
            "word_count": record["word_count"] + counts.get(word, 0),
            "is_new": False,
        }

    new_words = sorted(
        (-count, word)
        for word, count in counts.items()
        if count >= 5 and word not in existing
    )
    for word_id, (negated_count, word) in enumerate(
        new_words, start=max(record["word_id"] for record in existing.values()) + 1
    ):
        row = rows_by_word.pop(word)
        assert (row["word_id"], row["word_count"], row["is_new"]) == (
            word_id,
            -negated_count,
            True,
        )
        assert (
            row["output_weights"] == [0.0] * 100
            and 0 < np.abs(row["word_vector"]).max() <= 0.005
        )
    assert not rows_by_word


def test_extend_vocabulary_respects_max_vocab_size(spark, awkward_dir):
    model = WordModel(
        load_pretrained_model(spark, awkward_dir).words,
        ModelSettings(max_vocab_size=len(tables.WORDS) + 1),
    )
    counts = count_words(
        create_local_df(spark, [(["x"] * 5 + ["y"] * 6,)], "tokens array<string>")
    )
    assert [
        row.word for row in extend_vocabulary(model, counts).filter("is_new").collect()
    ] == ["y"]


def assert_frequent_words(rows, counts, min_support):
    n_tokens = sum(counts.values())
    assert {
        word for word, count in counts.items() if count >= min_support * n_tokens
    } <= {row.word for row in rows}
    for row in rows:
        assert row.n_tokens == n_tokens
        assert (
            0
            <= row.estimated_count - counts[row.word]
            <= min_support / 2 * n_tokens
            <= counts[row.word]
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_frequent_words_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = brute_force.read_distinct_lines(data_dir)
    counts = brute_force.word_counts(
        (line["text"] or "").lower().split() for line in lines
    )
    assert_frequent_words(
        vocabulary.approx_frequent_words(spark, data_dir).collect(), counts, 0.0002
    )


def test_sketch_finds_frequent_words_when_cardinality_far_exceeds_counters(
    spark, configured
):
    common_word = F.concat(F.lit("common"), F.floor(F.sqrt(F.col("id") % 2500)))
    corpus = spark.range(100_000, numPartitions=6).select(
        F.array(common_word, F.col("id").cast("string")).alias("tokens")
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        rows = sketch_frequent_words(corpus, 0.01).collect()
    assert rows
    assert_frequent_words(rows, dict(count_words(corpus).collect()), 0.01)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_corpus_profile_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs_by_corpus = {"all": []}
    for line in brute_force.read_distinct_lines(data_dir):
        for corpus_name in "all", (
            line["folder"] if line["folder"] in ("positive", "negative") else "other"
        ):
            docs_by_corpus.setdefault(corpus_name, []).append(
                (line["text"] or "").lower().split()
            )

    rows = text.approx_corpus_profile(spark, data_dir).collect()
    assert sorted(row.corpus for row in rows) == sorted(docs_by_corpus)
    for row in rows:
        lengths = np.array([len(tokens) for tokens in docs_by_corpus[row.corpus]])
        assert (row.n_docs, row.n_tokens, row.max_length) == (
            len(lengths),
            lengths.sum(),
            max(lengths, default=None),
        )
        assert row.n_words == pytest.approx(
            len(brute_force.word_counts(docs_by_corpus[row.corpus])), rel=0.02
        )
        for percentile in (50, 90, 99) if len(lengths) else ():
            length = row[f"length_p{percentile}"]
            assert length in lengths
            assert (
                (lengths < length).mean() - 0.005
                <= percentile / 100
                <= (lengths <= length).mean() + 0.005
            )
