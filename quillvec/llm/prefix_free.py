"""Prefix-free parsing of word sequences (Boucher et al., 2019), used for phrase counting.

A trigger is a window of ``overlap`` words whose hash is divisible by ``modulus``, and a chunk extends from one trigger
to the end of the next. Boundaries are content-defined, so a passage splits into the same chunks wherever it occurs.
The dictionary stores each distinct chunk once, with its frequency in the parsed corpus.

A chunk owns its words up to the closing trigger, which the next chunk owns. A phrase of up to ``overlap + 1`` words
is fully contained in the chunk that owns its first word, and is counted only there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import (
    lengths_to_offsets,
    parent_indices,
    element_positions,
    to_numpy,
)
from quillvec.llm.arrays import from_flat, hash_slices, concat_ranges, mix64, to_flat
from quillvec.llm.texts import chunks, read_in_windows
from quillvec.llm.words import find_word_spans, byte_isin

# Blanks separate words. Phrase delimiters also separate words, and no phrase spans one.
BLANKS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
# Every word in a chunk is terminated by one of these bytes: a space if the phrase continues, a period if it ends.
_ENDINGS = _GOES_ON, _STOPS = b" ."
# Text without triggers is split at this multiple of the average chunk length.
_MAX_CHUNK_LENGTH = 16


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits texts into chunks that own ``modulus`` words on average and share ``overlap`` more with the next chunk."""

    overlap: int
    modulus: int

    def dictionary(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``chunk`` of ``text`` per ``lang``, with its ``n_own`` word count and ``frequency``."""

        def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text"):
                for _, (rows, columns) in read_in_windows(batch["text"], self._cut):
                    yield pa.record_batch({"lang": batch["lang"].take(rows), **columns})

        parsed = docs.mapInArrow(parse, "lang string, chunk binary, n_own int")
        return parsed.groupBy(parsed.columns).agg(F.count("*").alias("frequency"))

    def _chunk_offsets(
        self, word_hashes: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the index of each chunk's first word, followed by the total word count."""
        window_hashes = word_hashes
        padded = np.append(word_hashes, np.zeros(self.overlap, np.uint64))
        for shift in range(1, self.overlap):
            window_hashes = mix64(window_hashes) + padded[shift:][: len(word_hashes)]
        n_remaining = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
            len(word_hashes)
        )
        is_start = np.append(
            (window_hashes % self.modulus == 0) & (n_remaining >= self.overlap), True
        )
        is_start[word_offsets] = True
        is_start[:-1] = (
            element_positions(np.flatnonzero(is_start))
            % (_MAX_CHUNK_LENGTH * self.modulus)
            == 0
        )
        return np.flatnonzero(is_start)

    def _cut(
        self, texts: pa.Array, is_last: bool
    ) -> tuple[tuple[np.ndarray, dict], int]:
        data, offsets = to_flat(texts)
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
        starts, ends = find_word_spans(data, offsets, BLANKS + PHRASE_DELIMITERS)
        word_offsets = starts.searchsorted(offsets)
        terminators = np.full(len(starts) + 1, _GOES_ON, np.uint8)
        terminators[word_offsets] = terminators[
            starts.searchsorted(np.flatnonzero(byte_isin(data, PHRASE_DELIMITERS)))
        ] = _STOPS

        chunk_offsets = self._chunk_offsets(
            hash_slices(data, starts, ends - starts), word_offsets
        )
        rows = word_offsets.searchsorted(chunk_offsets[:-1], "right") - 1
        chunk_ends = np.minimum(
            chunk_offsets[1:] + self.overlap, word_offsets[rows + 1]
        )
        n_complete = len(rows) if is_last else chunk_ends.searchsorted(len(starts))
        lengths = (chunk_ends - chunk_offsets[:-1])[:n_complete]
        word_idx = concat_ranges(chunk_offsets[:n_complete], lengths)
        sizes = (ends - starts + 1)[word_idx]
        chunk_bytes = data.take(concat_ranges(starts[word_idx], sizes), mode="clip")
        byte_offsets = lengths_to_offsets(sizes)
        chunk_bytes[byte_offsets[1:] - 1] = terminators[word_idx + 1]
        columns = {
            "chunk": from_flat(chunk_bytes, byte_offsets[lengths_to_offsets(lengths)]),
            "n_own": np.diff(chunk_offsets)[:n_complete].astype("i4"),
        }
        return (rows[:n_complete], columns), np.append(starts, len(data))[
            chunk_offsets[n_complete]
        ]


class Phrases(NamedTuple):
    """Phrases in a dictionary batch: the ``entry`` index, the byte span, and a hash of words and language (``name``)."""

    entry: np.ndarray
    start: np.ndarray
    end: np.ndarray
    name: np.ndarray


def owned_phrases(entries: pa.RecordBatch, max_words: int) -> Iterator[Phrases]:
    """For each phrase length, yield the phrases that start at a word owned by their chunk. Runs on executors."""
    (data, offsets), (languages, language_offsets) = to_flat(entries["chunk"]), to_flat(
        entries["lang"]
    )
    ends = np.flatnonzero(byte_isin(data, _ENDINGS))
    n_own = to_numpy(entries["n_own"])
    starts = np.append(0, ends[:-1] + 1)
    word_hashes = hash_slices(data, starts, ends - starts)
    has_next = data[ends] == _GOES_ON

    entry_idx = parent_indices(lengths_to_offsets(n_own))
    first_word = concat_ranges(starts.searchsorted(offsets[:-1]), n_own)
    phrase_hashes = hash_slices(
        languages, language_offsets[:-1], np.diff(language_offsets)
    )[entry_idx]
    for position in range(max_words):
        last_word = first_word + position
        phrase_hashes = mix64(phrase_hashes) + word_hashes[last_word]
        yield Phrases(entry_idx, starts[first_word], ends[last_word], phrase_hashes)
        extendable = np.flatnonzero(has_next[last_word])
        entry_idx = entry_idx[extendable]
        first_word = first_word[extendable]
        phrase_hashes = phrase_hashes[extendable]
