"""Simple single-machine reference implementations for verifying the library's results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from dataclasses import dataclass

import numpy as np

from tests import tables


def sigmoid(values):
    return 1 / (1 + np.exp(-values))


def sentences(text: str | None) -> list[str]:
    return (
        (text or "")
        .replace("!", " ! .")
        .replace("?", " ? .")
        .rstrip("()\\.*\n")
        .split(".")
    )


def cleaned(text: str) -> str:
    result = text.lower()
    for pattern, replacement in [
        ("['\"-]", ""),
        (r"\W+", r" \g<0> "),
        (r"\s\S\s", " "),
        ("[ \t-\r]+", " "),
    ]:
        result = re.sub(pattern, replacement, result)
    return result


def document_tokens(text: str | None) -> list[str]:
    return [
        token for sentence in sentences(text) for token in cleaned(sentence).split()
    ]


def read_distinct_lines(data_dir: str) -> list[dict]:
    return list(
        {
            line["line_id"]: line for line in tables.read(data_dir, "review_lines")
        }.values()
    )


def group_documents_by_tag(data_dir: str) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for doc in tables.read(data_dir, "tagged_docs"):
        if doc["tags"] and doc["tags"][0] is not None:
            grouped[doc["tags"][0]].append(doc)
    return dict(grouped)


def words_by_tag(data_dir: str) -> dict[str, list[str]]:
    grouped = group_documents_by_tag(data_dir)
    return {
        tag: [word for doc in docs for word in doc["words"] or []]
        for tag, docs in grouped.items()
    }


def words_by_document(data_dir: str) -> dict[int, list[str]]:
    return {
        doc["doc_id"]: doc["words"] or []
        for doc in tables.read(data_dir, "tagged_docs")
    }


def word_counts(token_lists: Iterable[list[str]], min_count: int = 1) -> dict[str, int]:
    counts = Counter(
        word for words in token_lists for word in words if word is not None
    )
    return {word: count for word, count in counts.items() if count >= min_count}


def is_valid_vector(vector: list | None) -> bool:
    return (
        vector is not None
        and len(vector) == 100
        and None not in vector
        and bool(np.isfinite(vector).all())
    )


def read_valid_vectors(data_dir: str) -> dict[str, np.ndarray]:
    rows = tables.read(data_dir, "saved_vectors")
    return {
        row["tag"]: np.array(row["vector"])
        for row in rows
        if is_valid_vector(row["vector"])
    }


def unit_vectors(vectors: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {
        name: vector / np.linalg.norm(vector)
        for name, vector in vectors.items()
        if np.any(vector)
    }


@dataclass
class WordModelWeights:
    """The counts and output weights of a word model."""

    counts: dict[str, int]
    outputs: dict[str, np.ndarray]

    @classmethod
    def of(cls, word_rows: Iterable) -> WordModelWeights:
        word_rows = list(word_rows)
        counts = {row["word"]: row["word_count"] for row in word_rows}
        return cls(
            counts, {row["word"]: np.array(row["output_weights"]) for row in word_rows}
        )

    @classmethod
    def supplied(cls, data_dir: str) -> WordModelWeights:
        return cls.of(tables.read(data_dir, "word_model"))

    def known(self, words: list[str] | None) -> list[str]:
        return [word for word in words or [] if word in self.counts]

    def losses(
        self, vectors: list, texts: list[list[str]], n_noise: int = 8
    ) -> np.ndarray:
        """Return the expected per-token loss of each vector on its text."""
        noise_weights = np.array(list(self.counts.values())) ** 0.75
        output_matrix = np.array([self.outputs[word] for word in self.counts])
        word_to_index = {word: index for index, word in enumerate(self.counts)}
        losses = []
        for vector, words in zip(vectors, texts, strict=True):
            margins = output_matrix @ np.array(vector)
            positive_loss = np.logaddexp(
                0, -margins[[word_to_index[word] for word in self.known(words)]]
            ).mean()
            losses.append(
                positive_loss
                + n_noise
                * np.log1p(np.exp(margins))
                @ noise_weights
                / noise_weights.sum()
            )
        return np.array(losses)

    def assert_learned(
        self, vectors: dict, texts: dict[Hashable, list[str]], below: float, rise: float
    ) -> None:
        """Assert that the median loss is under ``below`` and grows by more than ``rise`` with mismatched vectors."""
        keys = [key for key in vectors if self.known(texts[key])]
        np.random.default_rng(0).shuffle(keys)
        keys = keys[:400]
        matched_loss = np.median(
            self.losses([vectors[key] for key in keys], [texts[key] for key in keys])
        )
        mismatched_loss = np.median(
            self.losses(
                [vectors[key] for key in keys[1:] + keys[:1]],
                [texts[key] for key in keys],
            )
        )
        assert all(is_valid_vector(list(vector)) for vector in vectors.values())
        assert matched_loss < below
        assert mismatched_loss - matched_loss > rise
