"""Tests for embedding labeled rows in the JVM with negative samples that exclude each row's own words."""

from quillvec.settings import FROZEN_EXCLUSIVE
from quillvec.training.frozen import embed_rows
from tests.comparison import assert_same_rows
from tests.jvm_steps import in_jvm, make_small_corpus, make_small_model


def test_jvm_embedding_preserves_labels_and_duplicate_rows(spark, configured):
    docs_df = make_small_corpus(spark).selectExpr(
        "*", "double(nullif(doc_id % 3, 2)) AS label"
    )
    model = make_small_model(spark)
    expected = embed_rows(docs_df, ["doc_id"], model, FROZEN_EXCLUSIVE).toArrow()
    with in_jvm(configured):
        assert_same_rows(
            embed_rows(docs_df, ["doc_id"], model, FROZEN_EXCLUSIVE),
            expected,
            tolerance=1e-5,
        )
