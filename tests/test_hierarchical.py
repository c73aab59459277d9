import heapq
from dataclasses import replace

import numpy as np
from hypothesis import settings

from quillvec.plans import training
from quillvec.settings import HIERARCHICAL
from tests import brute_force

SHORT_RUN_SETTINGS = replace(HIERARCHICAL, epochs=2)


def compute_min_total_code_length(counts):
    heap, total = sorted(counts), 0
    while len(heap) > 1:
        total += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    return total


def test_vectors_predict_their_words_better_than_unigram_baseline(spark, medium_dir):
    rows = training.train_hierarchical(spark, medium_dir).collect()
    texts = brute_force.words_by_tag(medium_dir)
    doc_rows, word_rows, node_rows = (
        [row for row in rows if row.kind == kind] for kind in ("doc", "word", "node")
    )
    counts = brute_force.word_counts(texts.values(), 5)
    codes = {row.name: row.code for row in word_rows}
    node_weights = {row.code: np.array(row.vector) for row in node_rows}
    assert {row.name: row.n_tokens for row in word_rows} == counts and len(
        set(codes.values())
    ) == len(counts)
    assert sum(
        counts[word] * len(code) for word, code in codes.items()
    ) == compute_min_total_code_length(counts.values())
    assert node_weights.keys() == {
        code[:depth] for code in codes.values() for depth in range(len(code))
    }
    assert node_weights.keys().isdisjoint(codes.values())
    assert sorted(int(row.name) for row in node_rows) == list(range(len(counts) - 1))

    def compute_loss(vector, text):
        signed_weights = [
            (2 * int(bit) - 1) * node_weights[codes[w][:depth]]
            for w in text
            for depth, bit in enumerate(codes[w])
        ]
        return np.logaddexp(0, -np.array(signed_weights) @ vector).sum() / len(text)

    known_words_by_tag = {
        tag: [word for word in text if word in counts] for tag, text in texts.items()
    }
    assert {row.name: row.n_tokens for row in doc_rows} == {
        tag: len(text) for tag, text in known_words_by_tag.items()
    }
    vectors, doc_texts = zip(
        *(
            (row.vector, known_words_by_tag[row.name])
            for row in doc_rows
            if row.n_tokens
        )
    )
    total_tokens = sum(counts.values())
    unigram_loss = np.median(
        [
            np.mean([np.log(total_tokens / counts[word]) for word in text])
            for text in doc_texts
        ]
    )
    matched_loss, mismatched_loss = (
        np.median(list(map(compute_loss, doc_vectors, doc_texts)))
        for doc_vectors in (vectors, vectors[1:] + vectors[:1])
    )
    assert matched_loss < min(unigram_loss, mismatched_loss)
