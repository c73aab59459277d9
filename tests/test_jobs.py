from dataclasses import replace

import numpy as np
import pytest

from quillvec import cli
from quillvec.plans import classification, training
from quillvec.settings import ModelSettings
from quillvec.sources.tables import read_table, table_path
from tests import brute_force, tables
from tests.comparison import assert_beats_majority_baseline, assert_same_rows

SMALL_MODEL_SETTINGS = ModelSettings(vector_size=16)


def generate_labeled_reviews(sentiment: str, n_reviews: int) -> list[str]:
    """Generate synthetic reviews in which about half of the words are specific to the class."""
    rng = np.random.default_rng(n_reviews)
    words = [f"{prefix}{i}" for prefix in (sentiment, "plain") for i in range(30)]
    return [" ".join(rng.choice(words, 30)) + "." for _ in range(n_reviews)]


@pytest.fixture
def class_folders(tmp_path):
    for sentiment, n_reviews in ("good", 260), ("bad", 200):
        (tmp_path / sentiment).mkdir()
        (tmp_path / sentiment / "reviews.txt").write_text(
            "\n".join(generate_labeled_reviews(sentiment, n_reviews))
        )
        (tmp_path / sentiment / "odd.txt").write_text("\nUnheard-of!\n")
    return str(tmp_path / "good"), str(tmp_path / "bad")


def test_warm_started_embedders_keep_vectors_and_embed_after_reload(spark, small_dir):
    rows = training.fit_apply_embedder(spark, small_dir).collect()
    pretrained = brute_force.WordModelWeights.supplied(small_dir)
    lines = brute_force.read_distinct_lines(small_dir)
    texts = {
        "doc": brute_force.words_by_tag(small_dir),
        "line": {
            str(line["line_id"]): brute_force.document_tokens(line["text"])
            for line in lines
        },
    }
    counts = brute_force.word_counts(texts["doc"].values())
    for learn_hidden in True, False:
        by_matrix = {
            name: [row for row in rows if row[:2] == (learn_hidden, name)]
            for name in ("doc", "line", "output")
        }
        assert sorted(row[2:4] for row in by_matrix["output"]) == sorted(
            (w, counts.get(w, 0)) for w in pretrained.counts
        )
        changed = {
            row.name
            for row in by_matrix["output"]
            if row.vector != pretrained.outputs[row.name].tolist()
        }
        assert (
            changed >= set(pretrained.known(list(counts)))
            if learn_hidden
            else not changed
        )
        weights = brute_force.WordModelWeights(
            pretrained.counts, {row.name: row.vector for row in by_matrix["output"]}
        )
        for matrix, tokens_by_name in texts.items():
            assert sorted(row[2:4] for row in by_matrix[matrix]) == sorted(
                (k, len(pretrained.known(v))) for k, v in tokens_by_name.items()
            )
            weights.assert_learned(
                {row.name: row.vector for row in by_matrix[matrix]},
                tokens_by_name,
                below=3.3,
                rise=0.05,
            )


def test_new_reviews_are_embedded_and_scored(spark, small_dir):
    rows = classification.score_new_reviews(spark, small_dir).collect()
    lines = brute_force.read_distinct_lines(small_dir)
    weights = brute_force.WordModelWeights.supplied(small_dir)
    texts = {
        line["line_id"]: brute_force.document_tokens(line["text"]) for line in lines
    }
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(weights.known(words))) for key, words in texts.items()
    )
    weights.assert_learned(
        {row.line_id: row.vector for row in rows}, texts, below=3.2, rise=0.1
    )

    first_model = min(
        tables.read(small_dir, "linear_models"), key=lambda model: model["model_id"]
    )
    margins = np.array([row.vector for row in rows]) @ first_model["weights"]
    np.testing.assert_allclose(
        [row[3:] for row in rows],
        np.column_stack([brute_force.sigmoid(margins), margins > 0]),
    )


def test_cli_embed_frozen_uses_pretrained_model(
    spark, awkward_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    docs_path = table_path(awkward_dir, "tagged_docs")
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "vectors")
    cli.main(
        [
            "pretrain-words",
            docs_path,
            model_path,
            "--vector-size",
            "12",
            "--epochs",
            "1",
        ]
    )
    cli.main(["embed-frozen", model_path, docs_path, output_path])
    assert "n_tokens" in capsys.readouterr().out
    vector_sizes = {
        row.tag: len(row.vector) for row in spark.read.parquet(output_path).collect()
    }
    assert vector_sizes == dict.fromkeys(
        brute_force.group_documents_by_tag(awkward_dir), 12
    )


def test_cli_runs_named_query(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "query",
            "attach_labels",
            awkward_dir,
            "--output-path",
            str(tmp_path / "examples"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "examples")),
        classification.attach_labels(spark, awkward_dir),
    )
    with pytest.raises(
        ValueError, match="choose one of adapt_output_weights, approx_corpus_profile"
    ):
        cli.main(["query", "no_such_query", awkward_dir])


def test_all_embedding_methods_beat_majority_baseline_on_same_split(spark, medium_dir):
    rows = training.compare_embeddings(spark, medium_dir).collect()
    assert sorted(row.method for row in rows) == [
        "docs_and_output",
        "frozen",
        "mean_words",
    ]
    assert (
        len(
            {
                (row.n_docs, row.n_positive, row.tp + row.fn, row.fp + row.tn)
                for row in rows
            }
        )
        == 1
    )
    for row in rows:
        assert_beats_majority_baseline(row, by=0.05)


def test_classifier_beats_majority_baseline_on_unseen_reviews(spark, medium_dir):
    assert_beats_majority_baseline(
        classification.classify_unseen_reviews(spark, medium_dir).first(), by=0.25
    )


def test_training_learns_across_default_shard_and_epoch_grid(spark, medium_dir):
    rows = training.shard_epoch_tradeoff(spark, medium_dir).collect()
    texts = brute_force.words_by_tag(medium_dir)
    labeled_rows = [
        row
        for row in tables.read(medium_dir, "tag_labels")
        if row["label"] in (0, 1) and row["tag"] in texts
    ]
    labels = {
        row["tag"]: row["label"]
        for row in sorted(
            labeled_rows, key=lambda row: (row["labelled_at"], row["label"])
        )
    }
    vocab_size = len(brute_force.word_counts(texts.values(), 5))
    positive_rate = np.mean(list(labels.values()))
    expected = [
        (s, e, len(labels), vocab_size, 800 * vocab_size * s * e)
        for s in (5, 15)
        for e in (10, 20)
    ]
    assert sorted(row[:5] for row in rows) == expected
    assert all(
        row.median_loss < 4
        and row.error_rate < min(positive_rate, 1 - positive_rate) - 0.05
        for row in rows
    )
