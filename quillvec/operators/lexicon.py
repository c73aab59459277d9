"""Word models and lexicons. A lexicon is a side table of words ranked by frequency.

Frequent words (the head) are broadcast, so hot keys are never shuffled. Only a vocabulary too large
to broadcast has a tail of rare words, which is looked up with joins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import (
    ArrowColumn,
    index_of,
    from_ragged,
    lengths_to_offsets,
    to_matrix,
    to_numpy,
    to_ragged,
    with_columns,
)
from quillvec.functions.vectors import is_nonzero
from quillvec.operators.arrow_stages import extended_schema
from quillvec.operators.noise import NoiseTable
from quillvec.operators.side_table import SideTable
from quillvec.settings import ModelSettings

MODEL_COLUMNS = ["word", "word_id", "word_count", "word_vector", "output_weights"]


class WordModel:
    """A vocabulary with two vectors per word, and the settings used to build them.

    ``words`` has one row per word: its ``word_id``, ``word_count``, input embedding (``word_vector``)
    and output embedding (``output_weights``). Training never mutates a model; it
    returns a new one.
    """

    def __init__(
        self, words: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> None:
        self.words = words.select(MODEL_COLUMNS)
        self.settings = settings

    @cached_property
    def lexicon(self) -> SideTable:
        """The vocabulary as a side table."""
        return build_lexicon(self.words)

    @cached_property
    def noise(self) -> NoiseTable:
        """The negative-sampling noise distribution over the ranks of :attr:`lexicon`."""
        return build_noise_table(self.lexicon)

    def with_weights(self, lexicon: SideTable) -> WordModel:
        """Return a new model from ``lexicon``, which must hold this model's words with updated vectors."""
        model = WordModel(lexicon.to_frame(), self.settings)
        model.lexicon, model.noise = lexicon, self.noise
        return model

    def require_trained(self) -> None:
        """Raise ``ValueError`` if all output weights are zero, since document vectors could not then be trained."""
        head, tail = self.lexicon.head, self.lexicon.tail
        if to_matrix(head["output_weights"]).any():
            return
        if tail is None or tail.filter(is_nonzero("output_weights")).isEmpty():
            raise ValueError(
                "The word model is untrained: all its output weights are zero."
            )


def build_lexicon(words: DataFrame) -> SideTable:
    """Build a side table keyed by ``word`` and ranked by descending ``word_count``."""
    return SideTable.of(words, "word", priority="word_count")


def build_noise_table(lexicon: SideTable) -> NoiseTable:
    """Build the negative-sampling noise distribution over a lexicon's ranks."""
    n_words_by_count = Counter(to_numpy(lexicon.head["word_count"]).tolist())
    if lexicon.tail is not None:
        n_words_by_count.update(
            dict(lexicon.tail.groupBy("word_count").count().collect())
        )
    histogram = np.array(
        sorted(n_words_by_count.items(), reverse=True), dtype=np.int64
    ).reshape(-1, 2)
    return NoiseTable(histogram[:, 0], histogram[:, 1])


def estimate_tail_lookups(
    ranks: Column, lexicon: SideTable, noise: NoiseTable, samples_per_token: int
) -> Column:
    """Estimate the number of lookups in the lexicon's tail for a list of ranks and its negative samples."""
    if lexicon.tail is None:
        return F.lit(0)
    head_size = len(lexicon.head)
    tail_probability = (
        1 - int(noise.intervals(np.array([head_size]))[0][0]) / noise.length
    )
    return F.size(F.filter(ranks, lambda rank: rank >= head_size)) + F.size(ranks) * (
        samples_per_token * tail_probability
    )


def lookup_known_words(
    token_lists: ArrowColumn, entries: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index in ``entries`` of each known token, and the updated list offsets. Runs on executors."""
    tokens, offsets = to_ragged(token_lists)
    indices = index_of(tokens, entries["word"])
    return indices[indices >= 0], lengths_to_offsets(indices >= 0)[offsets]


def encode(
    docs: DataFrame, row_key: Sequence[str], lexicon: SideTable, field: str = "rank"
) -> DataFrame:
    """Map each of the ``tokens`` to the lexicon's ``field`` for that word, dropping out-of-vocabulary tokens.

    Token order and duplicates are preserved, as are rows that end up empty. Token lists are never
    exploded and regrouped, so a fully broadcast lexicon needs no shuffle.
    """
    lookup_df, get_entries = lexicon.select("word", field).look_up(
        docs, row_key, "tokens", "word"
    )
    keep_cols = [name for name in docs.columns if name != "tokens"]

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = get_entries(batch)
            indices, offsets = lookup_known_words(batch["tokens"], entries)
            values = entries[field].take(indices)
            tokens = from_ragged(
                values.cast(pa.int32()) if field == "rank" else values, offsets
            )
            yield with_columns(batch, keep_cols, tokens=tokens)

    element_type = {"word": "string", "rank": "int"}.get(field, "bigint")
    return lookup_df.mapInArrow(
        encode_batches,
        extended_schema(docs, keep_cols, f"tokens array<{element_type}>"),
    )


def with_unknown_tokens(
    docs: DataFrame, row_key: Sequence[str], lexicon: SideTable
) -> DataFrame:
    """Replace ``tokens`` with their count (``n_tokens``) and the list of out-of-vocabulary tokens (``unknown``)."""
    lookup_df, get_entries = lexicon.select("word").look_up(
        docs, row_key, "tokens", "word"
    )
    keep_cols = [name for name in docs.columns if name != "tokens"]

    def find_unknown_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = to_ragged(batch["tokens"])
            is_unknown = index_of(tokens, get_entries(batch)["word"]) < 0
            unknown = from_ragged(
                tokens.filter(is_unknown), lengths_to_offsets(is_unknown)[offsets]
            )
            yield with_columns(
                batch, keep_cols, n_tokens=np.diff(offsets), unknown=unknown
            )

    return lookup_df.mapInArrow(
        find_unknown_tokens,
        extended_schema(docs, keep_cols, "n_tokens bigint, unknown array<string>"),
    )
