"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from quillvec.plans import (
    classification,
    exploration,
    steps,
    storage,
    text,
    training,
    vocabulary,
)
from tests.comparison import assert_same_rows, assert_scalable_plan, run_sql

SQL_BY_QUERY = {
    text.tokenize_whitespace: text.WHITESPACE_TOKENS_SQL,
    text.clean_text: text.CLEANED_TEXT_SQL,
    text.split_sentences: text.SENTENCES_SQL,
    text.sentence_tokens: text.SENTENCE_TOKENS_SQL,
    text.document_tokens: text.DOCUMENT_TOKENS_SQL,
    text.assign_doc_ids: text.DOCUMENT_IDS_SQL,
    text.tag_documents: text.TAGGED_DOCUMENTS_SQL,
    text.corpus_stats: text.CORPUS_SIZE_SQL,
    vocabulary.word_counts: vocabulary.WORD_COUNTS_SQL,
    vocabulary.build_vocab: vocabulary.VOCABULARY_SQL,
    vocabulary.build_vocab_capped: vocabulary.CAPPED_VOCABULARY_SQL,
    vocabulary.min_count_sweep: vocabulary.MIN_COUNT_SWEEP_SQL,
    vocabulary.noise_distribution: vocabulary.NOISE_DISTRIBUTION_SQL,
    vocabulary.encode_tokens: vocabulary.ENCODED_TOKENS_SQL,
    vocabulary.vocab_coverage: vocabulary.FILM_COVERAGE_SQL,
    steps.context_pair_counts: steps.CONTEXT_PAIR_COUNTS_SQL,
    steps.score_pairs: steps.PAIR_SCORES_SQL,
    steps.sum_pair_updates: steps.SUMMED_UPDATES_SQL,
    steps.merge_weight_updates: steps.MERGED_WEIGHTS_SQL,
    steps.document_loss: steps.DOCUMENT_LOSS_SQL,
    steps.word_model_loss: steps.NEIGHBOUR_LOSS_SQL,
    training.mean_word_vectors: training.MEAN_WORD_VECTORS_SQL,
    storage.save_load_word_model: storage.RELOADED_MODEL_SQL,
    storage.export_model_state: storage.MODEL_STATE_SQL,
    storage.load_doc_vectors: storage.VECTOR_STATUS_SQL,
    storage.doc_vector_table: storage.UNPACKED_BLOCKS_SQL,
    storage.merge_shared_tag_vectors: storage.MERGED_COPIES_SQL,
    storage.upsert_doc_vectors: storage.UPSERTED_VECTORS_SQL,
    classification.attach_labels: classification.LABELLED_VECTORS_SQL,
    classification.predict_labels: classification.PREDICTIONS_SQL,
    classification.classification_metrics: classification.CLASSIFIER_RATES_SQL,
    classification.threshold_sweep: classification.RATES_BY_THRESHOLD_SQL,
    classification.classifier_auc: classification.AREA_UNDER_ROC_SQL,
    classification.worst_errors: classification.CONFIDENT_MISTAKES_SQL,
    exploration.similar_documents: exploration.NEAREST_DOCUMENTS_SQL,
    exploration.predicted_words: exploration.PREDICTED_WORDS_SQL,
}
# Queries that use a different code path when a table is too large to broadcast or a key is skewed.
SIZE_DEPENDENT = {
    text.tag_documents: 300,
    vocabulary.encode_tokens: 300,
    vocabulary.vocab_coverage: 300,
    steps.context_pair_counts: 300,
    steps.score_pairs: 6000,
    steps.sum_pair_updates: 6000,
    steps.merge_weight_updates: 1,
    steps.document_loss: 6000,
    steps.word_model_loss: 6000,
    training.mean_word_vectors: 6000,
    storage.merge_shared_tag_vectors: 6000,
    classification.predict_labels: 1700,
    classification.classifier_auc: 1700,
    exploration.similar_documents: 4000,
    exploration.predicted_words: 4000,
}


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert_same_rows(result_df, run_sql(SQL_BY_QUERY[query], data_dir))
    assert_scalable_plan(result_df)


@pytest.mark.parametrize("query", SIZE_DEPENDENT, ids=name_of)
def test_query_matches_reference_sql_above_size_limits(
    spark, awkward_dir, as_if_huge, query
):
    with as_if_huge(broadcast_bytes=SIZE_DEPENDENT[query]):
        result_df = query(spark, awkward_dir)
        assert_same_rows(result_df, run_sql(SQL_BY_QUERY[query], awkward_dir))
        assert_scalable_plan(result_df)
