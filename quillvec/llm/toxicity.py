"""A toxicity classifier over character n-grams (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented by the mean of its words' n-gram vectors, and a softmax layer maps that mean to a
probability. The vectors and the layer are trained jointly. A misspelt word keeps most of its n-grams, so it
scores much like the word seen in training.

N-grams are hashed into four million buckets. Every bucket significantly associated with the label gets its own
vector, with no cap on their number, and a training step updates only the vectors its batch uses. All other buckets
share one vector, because noise from the vectors of harmless words would outweigh the few words that make a text toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import (
    from_ragged,
    group_batches_by_key,
    lengths_to_offsets,
    parent_indices,
    to_numpy,
    to_ragged,
    with_columns,
)
from quillvec.functions.lists import total
from quillvec.functions.matrices import logistic
from quillvec.llm.arrays import GOLDEN_RATIO_32, merge_counts
from quillvec.llm.texts import (
    WORD_BOUNDARY,
    chunks,
    unnest_other_columns,
    sanitize_utf8,
    with_computed_columns,
    nest_other_columns,
    iter_word_windows,
)
from quillvec.session import checkpoint, choose_task_count
from quillvec.settings import SEED

TOXICITY_THRESHOLD = 0.3
_BUCKET_BITS = 22
_SHORTEST, _LONGEST = 3, 6
_N_NGRAM_LENGTHS = _LONGEST - _SHORTEST + 1
_SHARED_LR_SCALE = 0.01
_SUBWORD_COUNTS_SCHEMA = (
    "bucket bigint, toxic int, texts int, uses int, squared_uses int"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the classifier. The number of labelled documents is capped; the number of n-grams is not.

    :param max_examples: the maximum number of labelled documents to train on, sampled by a hash of their id.
    :param max_entries: the approximate maximum number of (document, n-gram) pairs collected for training, at
        8 bytes each. Above this limit, the documents are downsampled further.
    :param min_evidence: the minimum G statistic for an n-gram to get its own vector. A value of 16 corresponds
        to a p-value of about 1 in 16,000.
    :param max_uses: the cap on an n-gram's count per text during feature selection, so that no single text
        dominates. Training and scoring use uncapped counts.
    :param n_batches: the number of mini-batches per epoch.
    :param rate: the learning rate, roughly the largest change to a weight in one step.
    :param focus: higher values lower the learning rate of n-grams that occur in both toxic and clean texts.
    :param sparsity: the strength of the regularisation penalty on the vector norms.
    """

    max_examples: int = 40_000
    max_entries: int = 8_000_000
    min_evidence: float = 16.0
    max_uses: int = 5
    vector_size: int = 16
    epochs: int = 150
    n_batches: int = 4
    rate: float = 0.2
    focus: float = 6.0
    sparsity: float = 1e-6
    seed: int = SEED


def hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket of every character n-gram and the per-text offsets, for each window and n-gram length.

    Word boundaries count as characters, which distinguishes prefixes and suffixes from the middle of a word.
    """
    for code_points, offsets in iter_word_windows(texts, "LMN", _LONGEST - 1):
        size = offsets[-1]
        in_word = code_points != WORD_BOUNDARY
        hashes = code_points[:size] * GOLDEN_RATIO_32
        is_valid = np.ones(size, bool)
        for last_idx in range(1, _LONGEST):
            hashes = (
                (hashes ^ (hashes >> 15)) + code_points[last_idx : last_idx + size]
            ) * GOLDEN_RATIO_32
            if last_idx + 1 >= _SHORTEST:
                starts = np.flatnonzero(is_valid)
                yield hashes.take(starts) >> (32 - _BUCKET_BITS), starts.searchsorted(
                    offsets
                )
            is_valid &= in_word[last_idx : last_idx + size]


def _count_distinct(key_arrays: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts, given one array per item yielded by :func:`hash_subwords`."""
    return merge_counts(
        np.unique(np.concatenate(window), return_counts=True)
        for window in batched(key_arrays, _N_NGRAM_LENGTHS)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sparse_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix in COO format by a narrow dense matrix."""
    return np.column_stack(
        [np.bincount(rows, values * column.take(columns), n_rows) for column in dense.T]
    )


@dataclass(frozen=True)
class SubwordVectorizer:
    """Converts texts to bags of n-grams. Feature ids for ``buckets`` start at 1; all other buckets share id 0."""

    buckets: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        feature_ids = np.zeros(2**_BUCKET_BITS, np.min_scalar_type(len(self.buckets)))
        feature_ids[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return feature_ids

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's n-gram frequencies as a COO matrix (rows, columns, values). Each row sums to 1."""
        n_features = len(self.buckets) + 1
        rows = np.arange(len(texts))
        ngram_totals = np.zeros(len(texts))

        def to_flat_indices(buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            feature_ids = self._numbers.take(buckets)
            selected = np.flatnonzero(feature_ids > 0)
            np.add(ngram_totals, np.diff(offsets), out=ngram_totals)
            return (
                parent_indices(selected.searchsorted(offsets)) * n_features
                + feature_ids[selected]
            )

        flat_indices, counts = _count_distinct(
            to_flat_indices(*hashed) for hashed in hash_subwords(texts)
        )
        text_idx, feature_idx = np.divmod(flat_indices, n_features)
        freqs = counts / ngram_totals[text_idx]
        other_freqs = 1 - np.bincount(text_idx, freqs, len(texts))
        return (
            np.append(text_idx, rows),
            np.append(feature_idx, np.zeros_like(rows)),
            np.append(freqs, other_freqs),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hash ``buckets``, their ``vectors`` (row 0 is the shared vector) and the softmax ``layer``."""

    buckets: np.ndarray
    vectors: np.ndarray
    layer: np.ndarray


class TrainingBatch(NamedTuple):
    """A mini-batch: its ``labels`` and the ``rows`` of the embedding matrix that it uses.

    Features are in CSR format: ``offsets`` delimits the texts, ``places`` holds indices into ``rows``, and
    ``shares`` holds the n-gram frequencies. Every text has at least one entry.
    """

    labels: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, features: pa.Table) -> TrainingBatch:
        """Build a batch from each text's ``toxic`` label, feature ids (``numbers``) and frequencies (``shares``)."""
        (feature_ids, offsets), (freqs, _) = to_ragged(features["numbers"]), to_ragged(
            features["shares"]
        )
        rows, local_indices = np.unique(to_numpy(feature_ids), return_inverse=True)
        return cls(
            to_numpy(features["toxic"]), rows, offsets, local_indices, to_numpy(freqs)
        )

    def gradients(
        self, vectors: np.ndarray, layer: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the batch's ``vectors`` and the ``layer``."""
        # With two classes only the logit difference matters, so the sparse products need just one column.
        signs = np.array([-1.0, 1.0])
        margins = np.add.reduceat(
            self.shares * (vectors @ (layer @ signs)).take(self.places),
            self.offsets[:-1],
        )
        errors = np.repeat(
            (logistic(margins) - self.labels) / len(self.labels), np.diff(self.offsets)
        )
        logit_grad = np.outer(
            np.bincount(self.places, self.shares * errors, len(vectors)), signs
        )
        return logit_grad @ layer.T, vectors.T @ logit_grad


def _learning_rate_scales(
    batches: list[TrainingBatch], n_vectors: int, settings: ToxicitySettings
) -> np.ndarray:
    """Return per-vector learning rate multipliers, much lower for n-grams similarly common in toxic and clean texts.

    Such n-grams make up most of a text, as does the shared vector. At the full rate they would overfit to noise.
    """
    doc_counts = np.zeros((2, n_vectors))
    for batch in batches:
        is_toxic = np.repeat(batch.labels == 1, np.diff(batch.offsets))
        doc_counts[:, batch.rows] += [
            np.bincount(batch.places[mask], minlength=len(batch.rows))
            for mask in (~is_toxic, is_toxic)
        ]
    clean_freq, toxic_freq = doc_counts / doc_counts[:, :1].clip(min=1)
    contrast = np.abs(toxic_freq - clean_freq) / (toxic_freq + clean_freq + 1e-15)
    return np.append(_SHARED_LR_SCALE, contrast[1:] ** settings.focus)


def train_layers(
    batches: list[TrainingBatch], n_vectors: int, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Train the vectors and the softmax layer to minimise cross-entropy, using Adam (Kingma and Ba, 2015).

    Updates are sparse: a step reads and writes only the vectors its batch uses, and their moments.
    """
    rng = np.random.default_rng(settings.seed)
    n_steps = settings.epochs * len(batches)
    vectors, layer = np.zeros((n_vectors, settings.vector_size)), rng.normal(
        0, 0.1, (settings.vector_size, 2)
    )
    vector_moments, layer_moments = (
        np.zeros((2, *weights.shape)) for weights in (vectors, layer)
    )
    lr_scales = _learning_rate_scales(batches, n_vectors, settings)

    def adam_update(
        gradient: np.ndarray, moments: np.ndarray, rows: np.ndarray | slice
    ) -> np.ndarray:
        moments[0, rows] = first_moment = 0.9 * moments[0, rows] + 0.1 * gradient
        moments[1, rows] = second_moment = 0.95 * moments[1, rows] + 0.05 * gradient**2
        return first_moment / (np.sqrt(second_moment) + 1e-15)

    for step, batch in enumerate(batches * settings.epochs, start=1):
        batch_vectors = vectors[batch.rows]
        lr = settings.rate * (1 - step / n_steps)
        vector_grad, layer_grad = batch.gradients(batch_vectors, layer)
        vector_grad += (
            settings.sparsity
            * batch_vectors
            / (np.linalg.norm(batch_vectors, axis=1, keepdims=True) + 1)
        )
        vectors[batch.rows] = batch_vectors - lr * lr_scales[
            batch.rows, None
        ] * adam_update(vector_grad, vector_moments, batch.rows)
        layer -= lr * adam_update(layer_grad, layer_moments, slice(None))
    return vectors, layer


def _g_statistic(count_col: str, toxic_trials: int, total_trials: int) -> Column:
    """Aggregate a bucket's counts into the G-test statistic for independence of ``count_col`` and the label."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in (successes, trials - successes)
        )

    toxic_count = F.sum(F.col(count_col) * F.col("toxic"))
    total_count = F.sum(count_col)
    alt_log_likelihood = log_likelihood(toxic_count, total_count) + log_likelihood(
        toxic_trials - toxic_count, total_trials - total_count
    )
    return 2 * (
        alt_log_likelihood - log_likelihood(F.lit(toxic_trials), F.lit(total_trials))
    )


def _association_score(n_toxic: int, n_examples: int, max_uses: int) -> Column:
    """Score an n-gram's association with the label by document frequency or term frequency, whichever scores higher.

    Term frequency detects a stem that a few toxic texts repeat and clean texts use only in passing. Occurrences are
    bursty, though, so that statistic is divided by the burst size in clean texts, and halved because that size
    is only an estimate.
    """
    is_clean = 1 - F.col("toxic")
    burst_size = (1 + F.sum(is_clean * F.col("squared_uses"))) / (
        1 + F.sum(is_clean * F.col("uses"))
    )
    term_freq_score = _g_statistic(
        "uses", max_uses * n_toxic, max_uses * n_examples
    ) / (2 * burst_size)
    return F.greatest(_g_statistic("texts", n_toxic, n_examples), term_freq_score)


def _count_subwords_by_label(
    batches: Iterable[pa.RecordBatch], max_uses: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per bucket and label. Expects input sorted by label, so one buffer is reused for both labels."""
    sums = np.zeros((3, 2**_BUCKET_BITS), np.int32)
    for label_batches in group_batches_by_key(batches, "toxic"):
        for chunk in chunks(label_batches, "text"):
            hashed = hash_subwords(chunk["text"])
            keys, counts = _count_distinct(
                buckets.astype(np.int64) << 32 | parent_indices(offsets)
                for buckets, offsets in hashed
            )
            buckets, capped_counts = keys >> 32, np.minimum(counts, max_uses).astype(
                np.int32
            )
            for power, power_sums in enumerate(sums):
                np.add.at(power_sums, buckets, capped_counts**power)
        seen = np.flatnonzero(sums[0])
        columns = [seen, pa.repeat(chunk["toxic"][0], len(seen)), *sums[:, seen]]
        yield pa.record_batch(
            columns, names=["bucket", "toxic", "texts", "uses", "squared_uses"]
        )
        sums[:, seen] = 0


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents, deduplicated by text, with ``toxic`` and a random ``draw``."""
    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1) AND doc_id IS NOT NULL"
    )
    sample = labels.orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "toxic").limit(
        settings.max_examples
    )
    texts = (
        docs.select("doc_id", sanitize_utf8().alias("text"))
        .dropna()
        .join(F.broadcast(sample), "doc_id")
    )
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    texts = texts.withColumn(
        "draw", F.pmod(F.xxhash64("text", F.lit(settings.seed)), F.lit(2**62))
    )
    return checkpoint(texts.repartition(choose_task_count(sample), "draw"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the classifier on the ``text`` of ``docs``, joined on ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

    Rows with a null id, text or label are ignored. Duplicate texts count once, and as toxic if any of
    their labels is toxic. With no training examples, the model classifies everything as clean.
    """
    examples = _sample_training_examples(docs, labels, settings)
    n_examples, n_toxic = examples.agg(F.count("*"), total("toxic")).first()
    if not n_examples:
        return ToxicityModel(
            np.empty(0, np.int64), np.ones((1, 1)), np.array([[0.0, -1000.0]])
        )

    sorted_examples = examples.sortWithinPartitions("toxic")
    subword_counts = sorted_examples.mapInArrow(
        lambda batches: _count_subwords_by_label(batches, settings.max_uses),
        _SUBWORD_COUNTS_SCHEMA,
    )
    association = _association_score(n_toxic, n_examples, settings.max_uses).alias(
        "evidence"
    )
    selected_buckets = subword_counts.groupBy("bucket").agg(
        F.sum("texts").alias("n_texts"), association
    )
    selected_buckets = (
        selected_buckets.filter(F.col("evidence") >= settings.min_evidence)
        .drop("evidence")
        .toArrow()
        .sort_by("bucket")
    )
    vectorizer = SubwordVectorizer(to_numpy(selected_buckets["bucket"]))

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            text_idx, feature_ids, freqs = vectorizer.of(chunk["text"])
            order = np.argsort(text_idx, kind="stable")
            offsets = lengths_to_offsets(np.bincount(text_idx))
            feature_ids = feature_ids[order].astype(np.int32)
            freqs = freqs[order].astype(np.float32)
            list_columns = {
                "numbers": from_ragged(feature_ids, offsets),
                "shares": from_ragged(freqs, offsets),
            }
            yield with_columns(chunk, ["draw", "toxic"], **list_columns)

    fraction = min(
        1,
        settings.max_entries
        / (n_examples + int(to_numpy(selected_buckets["n_texts"]).sum())),
    )
    sampled_examples = examples.filter(F.col("draw") <= int(fraction * 2**62))
    features = sampled_examples.mapInArrow(
        vectorize_batches,
        "draw bigint, toxic int, numbers array<int>, shares array<float>",
    )
    features = features.toArrow().sort_by("draw")
    batch_indices = np.array_split(np.arange(len(features)), settings.n_batches)
    batches = [
        TrainingBatch.of(features.take(indices))
        for indices in batch_indices
        if len(indices)
    ]
    return ToxicityModel(
        vectorizer.buckets,
        *train_layers(batches, len(vectorizer.buckets) + 1, settings),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``: the probability that a row is toxic, based only on its full ``text``.

    A null or empty text scores like a text of harmless words. Rows are scored independently and without truncation,
    so duplicates are preserved and empty input gives empty output. An existing ``toxicity`` column is replaced.
    """
    vectorizer = SubwordVectorizer(model.buckets)
    logits = model.vectors @ model.layer

    def score(texts: pa.Array) -> list[np.ndarray]:
        # The layer is linear, so the mean of the vectors' logits is the logit of their mean.
        return [
            _softmax(_sparse_matmul(*vectorizer.of(texts), logits, len(texts)))[:, 1]
        ]

    return with_computed_columns(
        docs.withColumn("text", sanitize_utf8()), "text", score, "toxicity double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all their columns."""
    return unnest_other_columns(
        score_toxicity(nest_other_columns(docs), model).filter(
            F.col("toxicity") < threshold
        )
    )
