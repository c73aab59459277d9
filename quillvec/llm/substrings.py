"""Substring deduplication by recompression: remove word sequences that already occur in an earlier document.

Recompression maps identical passages to the same symbols, except near their boundaries. Two corpus-wide
first-occurrence passes then classify every window of ``window_words`` words:

1. The symbol pass. If a long symbol occurs in an earlier document, all windows within it are duplicates, so a
   copied passage costs only a few hashes regardless of its length. Conversely, a window cannot be a duplicate if
   its anchor, a symbol in its interior, occurs in no other document.
2. The window pass. Each window that is still unresolved is looked up by its own hash.

Documents are shuffled once, into their home buckets. After that only hashes are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillvec.functions.batches import (
    chunk_ranges,
    from_ragged,
    lengths_to_offsets,
    parent_indices,
    element_positions,
    to_numpy,
)
from quillvec.llm.arrays import from_flat, concat_ranges, run_offsets, mix64, to_flat
from quillvec.llm.bundles import BUNDLE_SCHEMA, MAX_DIRECT_BUCKETS
from quillvec.llm.census import FirstOccurrenceExchange, KeyOccurrences
from quillvec.llm.homes import assign_home_buckets
from quillvec.llm.recompression import EDGE, recompress, compute_window_anchors
from quillvec.llm.texts import unnest_other_columns, nest_other_columns
from quillvec.llm.words import Words
from quillvec.session import get_max_tasks

# Approximate number of words recompressed at a time. Longer texts are split into overlapping sections.
SECTION_WORDS = 2**17
# Minimum length of a long symbol, as a multiple of the window size.
_LONG_SYMBOL_LENGTH = 3
_ADDED_COLUMNS_DDL = "n_words bigint, removed array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SubstringSettings:
    """Settings for substring deduplication. Only ``window_words`` affects the result; the rest tune performance.

    :param window_words: minimum number of consecutive words to remove, at least 2.
    :param n_rounds: number of recompression rounds. Twenty rounds produce symbols of about 300 words.
    :param home_bytes: approximate maximum bytes of text per home bucket.
    :param max_direct_buckets: above this many buckets, hashes are shuffled in two stages with partial aggregation between.
    """

    window_words: int = 13
    n_rounds: int = 20
    home_bytes: int = 6 * 2**20
    max_direct_buckets: int = MAX_DIRECT_BUCKETS

    def __post_init__(self) -> None:
        if self.window_words < 2 or self.n_rounds < 1:
            raise ValueError(
                "window_words must be at least 2, and n_rounds at least 1."
            )


def _span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span. Spans may overlap."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.subtract.at(depth, ends, np.int32(1))
    return np.cumsum(depth, out=depth)[:-1] > 0


class _HomeBucket:
    """The recompressed documents of one home bucket, built on an executor. Positions index their concatenated words."""

    def __init__(
        self,
        docs: pa.Table,
        exchange: FirstOccurrenceExchange,
        settings: SubstringSettings,
    ) -> None:
        self._docs = docs
        self._census = exchange
        self._size = settings.window_words
        self._texts = docs["text"].cast(pa.large_binary()).combine_chunks()
        self._number = docs["bucket"][0].as_py()
        self._words = Words.of(self._texts)

        anchors = np.zeros(len(self._words.names), np.uint64)
        long_symbols = [(self._words.names[:0], *np.empty((2, 0), int))]
        for section_starts, n_windows in self._sections():
            lengths = n_windows + self._size - 1
            padded_offsets = 1 + lengths_to_offsets(lengths + 1)
            positions = np.append(0, concat_ranges(section_starts, lengths + 1))
            word_hashes = self._words.names.take(positions, mode="clip")
            word_hashes[padded_offsets - 1] = EDGE
            symbols = recompress(word_hashes, settings.n_rounds)
            window_starts = concat_ranges(padded_offsets[:-1], n_windows)
            anchors[positions[window_starts]] = compute_window_anchors(
                word_hashes, symbols, self._size
            )[window_starts]
            long_indices = np.flatnonzero(
                symbols.end - symbols.start >= _LONG_SYMBOL_LENGTH * self._size
            )
            long_symbols.append(
                (
                    symbols.name[long_indices],
                    positions[symbols.start[long_indices]],
                    positions[symbols.end[long_indices]],
                )
            )

        long_hashes, self._long_starts, self._long_ends = map(
            np.concatenate, zip(*long_symbols)
        )
        self._stretches = run_offsets(anchors)
        self._anchored = anchors[self._stretches[:-1]] != 0
        run_starts = self._stretches[:-1][self._anchored]
        routing_keys = np.append(
            self._routes(self._long_starts, self._long_ends), anchors[run_starts]
        )
        doc_ids = self._doc_ids(np.append(self._long_starts, run_starts))
        self._symbols = KeyOccurrences(
            exchange, np.append(long_hashes, anchors[run_starts]), routing_keys, doc_ids
        )

    def _sections(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of sections as start positions and window counts. Rows with a null id are skipped."""
        n_windows = (np.diff(self._words.offsets) - self._size + 1).clip(min=0)
        offsets = lengths_to_offsets(
            -(-n_windows // SECTION_WORDS) * to_numpy(self._docs["doc_id"].is_valid())
        )
        rows = parent_indices(offsets)
        starts_in_doc = element_positions(offsets) * SECTION_WORDS
        starts = self._words.offsets[rows] + starts_in_doc
        n_windows = np.minimum(n_windows[rows] - starts_in_doc, SECTION_WORDS)
        for batch_slice, _, _ in chunk_ranges(
            lengths_to_offsets(n_windows + self._size), SECTION_WORDS
        ):
            yield starts[batch_slice], n_windows[batch_slice]

    def _rows(self, positions: np.ndarray) -> np.ndarray:
        return self._words.offsets.searchsorted(positions, "right") - 1

    def _doc_ids(self, positions: np.ndarray) -> np.ndarray:
        return to_numpy(self._docs["doc_id"].fill_null(0))[self._rows(positions)]

    def _routes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(self._words.names, include_initial=True)
        return mix64(prefix_sums[ends] - prefix_sums[starts])

    def _open_windows(
        self, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, KeyOccurrences]:
        """Return a mask of windows inside duplicate long symbols, plus the starts and keys of unresolved windows."""
        seen_earlier, is_shared = self._symbols.verdicts(
            responses.filter(pc.field("of_symbols"))
        )
        is_copy = seen_earlier[: len(self._long_starts)]
        is_candidate = self._anchored.copy()
        is_duplicate = _span_coverage_mask(
            len(self._words.names),
            self._long_starts[is_copy],
            self._long_ends[is_copy] - self._size + 1,
        )
        is_candidate[self._anchored] = is_shared[len(is_copy) :]
        starts = np.flatnonzero(
            np.repeat(is_candidate, np.diff(self._stretches)) & ~is_duplicate
        )
        window_hashes = self._words.names.take(starts)
        for shift in range(1, self._size):
            window_hashes = mix64(window_hashes) + self._words.names[shift:].take(
                starts
            )
        routing_keys = self._routes(starts, starts + self._size)
        return (
            is_duplicate,
            starts,
            KeyOccurrences(
                self._census, window_hashes, routing_keys, self._doc_ids(starts)
            ),
        )

    def claim_symbols(self) -> pa.Table:
        return self._symbols.claims(self._number)

    def claim_windows(self, responses: pa.Table) -> pa.Table:
        return self._open_windows(responses)[2].claims(self._number)

    def _repeated_spans(
        self, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and end of each maximal span of words covered by duplicate windows."""
        is_duplicate, starts, windows = self._open_windows(responses)
        is_duplicate[starts] = windows.verdicts(
            responses.filter(~pc.field("of_symbols"))
        )[0]
        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = boundaries[::2]
        ends = boundaries[1::2] + self._size - 1
        rows = self._rows(starts)
        is_new_span = np.ones(len(starts) + 1, bool)
        is_new_span[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        return rows[is_new_span[:-1]], starts[is_new_span[:-1]], ends[is_new_span[1:]]

    def cut(self, responses: pa.Table) -> pa.Table:
        (rows, starts, ends), words = self._repeated_spans(responses), self._words
        data, offsets = to_flat(self._texts)
        start_bytes = words.starts[starts].astype(np.int64)
        end_bytes = np.where(
            ends < words.offsets[rows + 1],
            words.starts.take(ends, mode="clip"),
            offsets[rows + 1],
        )
        bounds = np.concatenate(
            [[0], np.column_stack([start_bytes, end_bytes]).ravel(), [len(data)]]
        )
        retained_bytes = data[
            np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        ]
        span_offsets = rows.searchsorted(np.arange(len(offsets)))
        text = from_flat(
            retained_bytes,
            offsets - lengths_to_offsets(end_bytes - start_bytes)[span_offsets],
        )
        spans = pa.StructArray.from_arrays(
            [starts - words.offsets[rows], ends - words.offsets[rows]], ["start", "end"]
        )
        output_columns = {
            "text": text,
            "n_words": np.diff(words.offsets),
            "removed": from_ragged(spans, span_offsets),
        }
        return pa.table({"row": self._docs["row"], **output_columns})


def remove_repeated_words(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove from ``text`` every window of ``window_words`` words that occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed together with its
    trailing whitespace. Adds ``n_words``, the word count before removal, and ``removed``, the maximal removed spans
    as ``start`` and ``end`` word offsets. Windows are matched against the entire input, regardless of length, and
    never span documents.

    All rows and other columns are preserved, but existing ``n_words`` and ``removed`` columns are replaced. Empty
    input gives empty output. Duplicates within a document, or between rows with the same id, are kept. A null text
    stays null and, like an empty one, has no words. Rows with a null id are left unchanged and never count as an
    earlier occurrence.
    """
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_DDL)
    nested_df = nest_other_columns(docs.drop(*added_schema.names), "doc_id").withColumn(
        "doc_id", F.col("doc_id").cast("bigint")
    )
    bucketed_df, n_buckets = assign_home_buckets(nested_df, settings.home_bytes)
    exchange = FirstOccurrenceExchange(
        n_buckets, get_max_tasks(docs.sparkSession), settings.max_direct_buckets
    )

    def apply_per_bucket(
        step: Callable[[_HomeBucket, pa.Table], pa.Table],
        responses_df: DataFrame,
        schema: StructType | str,
    ) -> DataFrame:
        cogrouped = exchange.by_bucket(bucketed_df).cogroup(
            exchange.by_bucket(responses_df)
        )
        return cogrouped.applyInArrow(
            lambda bucket, responses: step(
                _HomeBucket(bucket, exchange, settings), responses
            ),
            schema,
        )

    claims_df = exchange.by_bucket(bucketed_df).applyInArrow(
        lambda bucket: _HomeBucket(bucket, exchange, settings).claim_symbols(),
        BUNDLE_SCHEMA,
    )
    symbol_responses = exchange.decide(claims_df).withColumn("of_symbols", F.lit(True))
    window_responses = exchange.decide(
        apply_per_bucket(_HomeBucket.claim_windows, symbol_responses, BUNDLE_SCHEMA)
    ).withColumn("of_symbols", F.lit(False))
    schema = StructType(
        [nested_df.schema["row"], *StructType.fromDDL("text binary"), *added_schema]
    )
    return unnest_other_columns(
        apply_per_bucket(
            _HomeBucket.cut, symbol_responses.union(window_responses), schema
        ),
        *added_schema.names,
    )
