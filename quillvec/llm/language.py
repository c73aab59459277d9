"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists a text's n-grams of one to three characters in descending order of frequency. Each document
is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import parent_indices, element_positions, to_numpy
from quillvec.llm.arrays import merge_counts, run_offsets
from quillvec.llm.texts import (
    WORD_BOUNDARY,
    chunks,
    map_characters,
    unnest_other_columns,
    sanitize_utf8,
    with_computed_columns,
    nest_other_columns,
    iter_word_windows,
)
from quillvec.operators.ordering import top_k_per_group

UNDETERMINED = "und"
# N-grams are packed into integers with this many bits per character. The nine bits above the three
# characters hold the index of the text within its chunk.
_CHAR_BITS = 18
_MAX_NGRAM_LENGTH = 3
_NGRAM_BITS = _CHAR_BITS * _MAX_NGRAM_LENGTH
_CHAR_MASK = 2**_CHAR_BITS - 1
_CHUNKS_PER_AGGREGATION = 64
_MAX_LANGUAGES = 1000


def _count_window_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, each with its group packed into the high bits, and their counts.

    A single sort covers all n-gram lengths, because n-grams with a common prefix are adjacent.
    """
    keys = np.repeat(groups.astype(np.int64), np.diff(offsets))
    for shift in range(_MAX_NGRAM_LENGTH):
        keys <<= _CHAR_BITS
        keys |= code_points[shift : shift + len(keys)]
    keys.sort()

    results = []
    cumulative_counts = np.arange(len(keys) + 1)
    for length in range(_MAX_NGRAM_LENGTH, 0, -1):
        runs = run_offsets(keys)
        keys, cumulative_counts = keys[runs[:-1]], cumulative_counts[runs]
        middle_in_word = [
            (keys >> (_CHAR_BITS * position)) & _CHAR_MASK != WORD_BOUNDARY
            for position in {length // 2, (length - 1) // 2}
        ]
        valid = np.flatnonzero(np.any(middle_in_word, axis=0))
        group = keys[valid] >> (_CHAR_BITS * length)
        gram = keys[valid] & (2 ** (_CHAR_BITS * length) - 1)
        results.append((group << _NGRAM_BITS | gram, np.diff(cumulative_counts)[valid]))
        keys = keys >> _CHAR_BITS
    return tuple(np.concatenate(parts) for parts in zip(*reversed(results)))


def count_ngrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group and return (group, n-gram, count) arrays, with shorter n-grams first in each group.

    An n-gram may include word boundaries but never spans two words.
    """
    keys, counts = merge_counts(
        _count_window_ngrams(*window, groups)
        for window in iter_word_windows(texts, "LM", _MAX_NGRAM_LENGTH - 1)
    )
    return keys >> _NGRAM_BITS, keys & (2**_NGRAM_BITS - 1), counts


@dataclass(frozen=True)
class LanguageProfiles:
    """The most frequent n-grams of each language in rank order, with at most ``size`` per profile."""

    grams: dict[str, np.ndarray]
    size: int


def _partial_ngram_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_chunk(chunk: pa.RecordBatch) -> pa.Table:
        languages = chunk["lang"].dictionary_encode()
        groups, grams, counts = count_ngrams(chunk["text"], to_numpy(languages.indices))
        return pa.table(
            {"lang": languages.dictionary.take(groups), "gram": grams, "n": counts}
        )

    for chunk_counts in batched(
        map(count_chunk, chunks(batches, "text")), _CHUNKS_PER_AGGREGATION
    ):
        groups = pa.concat_tables(chunk_counts).group_by(
            ["lang", "gram"], use_threads=False
        )
        yield from groups.aggregate([("n", "sum")]).to_batches()


def fit_profiles(docs: DataFrame, size: int = 4000) -> LanguageProfiles:
    """Fit one profile per language from the rows with non-null ``lang`` and ``text``, including duplicates.

    Frequency ties are broken by n-gram length, then by code point. Empty input produces no profiles. More than
    1,000 distinct ``lang`` values raise ``ValueError``, because all profiles are sent to every task.

    :param size: number of n-grams per profile, also the distance penalty for an n-gram missing from a profile.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), sanitize_utf8().alias("text")
    ).dropna()
    counts = labelled.mapInArrow(
        _partial_ngram_counts, "lang string, gram bigint, n_sum bigint"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("n_sum").alias("n"))
    ranked = top_k_per_group(counts, ["lang"], [F.desc("n"), "gram"], size).groupBy(
        "lang"
    )
    profiles = ranked.agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    ).take(_MAX_LANGUAGES + 1)
    if len(profiles) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {_MAX_LANGUAGES} values, so it can hardly name languages."
        )
    return LanguageProfiles(
        {language: np.array(grams, np.int64) for language, grams in sorted(profiles)},
        size,
    )


def _document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the profiles of all texts that contain a letter, as (text index, n-gram, rank) arrays."""
    rows, grams, counts = count_ngrams(texts, np.arange(len(texts)))
    is_unigram = grams <= _CHAR_MASK
    has_letter = (
        np.bincount(
            rows[is_unigram],
            map_characters(grams[is_unigram], str.isalpha, bool),
            len(texts),
        )
        > 0
    )
    max_count = counts.max(initial=0)
    order = np.sort(
        (rows * max_count + max_count - counts) * len(rows) + np.arange(len(rows))
    ) % max(1, len(rows))
    offsets = rows[order].searchsorted(np.arange(len(texts) + 1))
    rows = parent_indices(offsets)
    ranks = element_positions(offsets)
    in_profile = (ranks < size) & has_letter[rows]
    return rows[in_profile], grams[order[in_profile]], ranks[in_profile]


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int = 300
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``lang_score``, based on each row's full ``text``.

    The score ranges from 1 (all ranks match) to 0 (no n-gram is in the profile). Ties go to the language that
    sorts first. Texts that are null or contain no letters get ``und`` and 0, as do all texts if there are no
    profiles. Rows are scored independently and without a length limit, so duplicates are preserved and empty
    input returns an empty result. Existing ``lang_pred`` and ``lang_score`` columns are overwritten.

    :param document_grams: number of most frequent n-grams to compare per document.
    """
    labels = pa.array([UNDETERMINED, *profiles.grams])
    vocabulary = pd.Index(
        np.unique(np.concatenate([np.empty(0, np.int64), *profiles.grams.values()]))
    )
    indices_by_language = [
        vocabulary.get_indexer(grams) for grams in profiles.grams.values()
    ]

    def identify(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        rows, grams, ranks = _document_profiles(
            texts, min(document_grams, profiles.size)
        )
        gram_indices = vocabulary.get_indexer(grams)
        max_distances = np.bincount(rows, minlength=len(texts)) * profiles.size
        distances = np.full((len(labels), len(texts)), np.inf)
        for distance, profile_indices in zip(distances[1:], indices_by_language):
            rank_lookup = np.full(len(vocabulary) + 1, 2 * profiles.size, np.int32)
            rank_lookup[profile_indices] = np.arange(len(profile_indices))
            distance[:] = np.bincount(
                rows,
                np.minimum(np.abs(rank_lookup[gram_indices] - ranks), profiles.size),
                len(texts),
            )
        scores = np.maximum(max_distances - distances.min(axis=0), 0) / np.maximum(
            max_distances, 1
        )
        return [
            labels.take(np.where(max_distances > 0, distances.argmin(axis=0), 0)),
            scores,
        ]

    return with_computed_columns(
        docs.withColumn("text", sanitize_utf8()),
        "text",
        identify,
        "lang_pred string, lang_score double",
    )


def drop_unidentified(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows identified as one of ``languages`` with at least ``min_score``, preserving all columns.

    :param languages: languages to keep; defaults to all that have a profile. Excluded languages are still
        scored, so that their texts are not misclassified as an allowed language.
    """
    allowed_languages = [
        name
        for name in profiles.grams
        if name != UNDETERMINED and (languages is None or name in languages)
    ]
    identified = identify_language(nest_other_columns(docs), profiles)
    return unnest_other_columns(
        identified.where(
            F.col("lang_pred").isin(allowed_languages)
            & (F.col("lang_score") >= min_score)
        )
    )
