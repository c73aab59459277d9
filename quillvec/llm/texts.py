"""Helpers for running vectorized code over a text column in bounded chunks and decoding texts to code points."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillvec.functions.batches import chunk_ranges, lengths_to_offsets, to_numpy
from quillvec.llm.arrays import from_flat, to_flat
from quillvec.operators.arrow_stages import extended_schema

Result = TypeVar("Result")

# Target chunk size, small enough that the arrays derived from a chunk fit in the CPU cache.
CHUNK_BYTES = 2**18
# Window size for reading very long texts. A typical chunk fits in a single window.
WINDOW_BYTES = 2**19
# Each row counts as at least this many bytes, which also bounds the number of rows per chunk.
MIN_ROW_BYTES = 512
WORD_BOUNDARY = ord(" ")


def sanitize_utf8(column: str = "text") -> Column:
    """Return the text column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def nest_other_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``text``, ``extra_columns`` and a ``row`` struct that nests the other columns to avoid name collisions."""
    return docs.select(
        F.struct("*").withField("text", F.isnotnull("text")).alias("row"),
        "text",
        *extra_columns,
    )


def unnest_other_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Reverse :func:`nest_other_columns`, using the current ``text``. Texts that were originally null are reset to null."""
    row = F.col("row").withField(
        "text", F.when(F.col("row.text"), F.col("text").cast("string"))
    )
    return df.select(row.alias("row"), *extra_columns).select("row.*", *extra_columns)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``size`` bytes, or list elements, in ``column``. Rows are never split."""
    for batch in filter(len, batches):
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        row_sizes = np.maximum(
            to_numpy(length_fn(batch[column]).fill_null(0)), MIN_ROW_BYTES
        )
        for row_slice, _, _ in chunk_ranges(lengths_to_offsets(row_sizes), size):
            yield batch[row_slice]


def read_in_windows(
    texts: pa.Array, read_window: Callable[[pa.Array, bool], tuple[Result, int]]
) -> Iterator[tuple[int, Result]]:
    """Read texts of any length in bounded memory, yielding each window's start byte and result.

    :param read_window: called with a window and whether it is the last one. A window has one value per text and ends
        on a character boundary. Returns a result and the number of bytes consumed, after which the next window
        starts. If no bytes are consumed, the window size is doubled.
    """
    data, offsets = to_flat(texts)
    start, size, is_last = 0, WINDOW_BYTES, False
    while not is_last:
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        is_last = end == len(data)
        result, n_consumed = read_window(
            from_flat(data[start:end], offsets.clip(start, end) - start).view(
                pa.string()
            ),
            is_last,
        )
        if n_consumed or is_last:
            yield start, result
        start = start + int(n_consumed)
        size = WINDOW_BYTES if n_consumed else 2 * size


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    added_ddl: str,
    consume: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` returns for each chunk of ``column``, without a shuffle.

    :param added_ddl: DDL schema of the new columns. They replace input columns of the same names.
    :param consume: drop ``column`` from the result.
    """
    df = df.drop(*StructType.fromDDL(added_ddl).names)
    passthrough_columns = df.drop(column).columns if consume else df.columns
    schema = extended_schema(df, passthrough_columns, added_ddl)
    input_columns = df.columns

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(
            (batch.rename_columns(input_columns) for batch in batches),
            column,
            chunk_bytes,
        ):
            yield pa.record_batch(
                [*chunk.select(passthrough_columns).columns, *compute(chunk[column])],
                names=schema.names,
            )

    # Use positional names because Arrow stages would parse a dot in a column name as struct field access.
    return df.toDF(*(f"c{index}" for index in range(len(input_columns)))).mapInArrow(
        process_batches, schema
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 strings to a flat array of code points with per-string offsets. Nulls are treated as empty."""
    points = np.frombuffer(str(to_flat(texts)[0], "utf-8").encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(to_numpy(pc.utf8_length(texts).fill_null(0)))


def map_characters(
    points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``func`` to every character through a lookup table, calling it once per distinct character."""
    is_present = np.zeros(int(points.max(initial=127)) + 1, bool)
    is_present[:128] = is_present[points[points > 127]] = True
    lookup_table = np.zeros(len(is_present), dtype)
    lookup_table[is_present] = [
        func(chr(point)) for point in np.flatnonzero(is_present).tolist()
    ]
    return lookup_table.take(points)


def iter_word_windows(
    texts: pa.Array, categories: str, lookahead: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the texts' lowercased words as code points with per-text offsets, one window at a time.

    One :data:`WORD_BOUNDARY` starts every text and one follows every word.

    :param categories: first letters of the Unicode categories that count as word characters.
    :param lookahead: number of code points after the last offset. They overlap the next window or are boundary padding.
    """

    def normalize_character(character: str) -> int:
        is_word_char = (
            unicodedata.category(character)[0] in categories and ord(character) < 2**18
        )
        return ord(character.lower()[0]) if is_word_char else WORD_BOUNDARY

    def read_window(
        window: pa.Array, is_last: bool
    ) -> tuple[tuple[np.ndarray, np.ndarray, bool], int]:
        points, offsets = code_points(window)
        return (
            map_characters(points, normalize_character, np.uint32),
            offsets,
            is_last,
        ), len(to_flat(window)[0])

    padded_texts = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    carryover = np.empty(0, np.uint32)
    carryover_offsets = 0
    in_word = False
    for start, (normalized, offsets, is_last) in read_in_windows(
        padded_texts, read_window
    ):
        word_mask = np.append(in_word, normalized != WORD_BOUNDARY)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        keep_mask = word_mask[1:] | word_mask[:-1]
        lengths = np.zeros(len(texts), np.int64)
        keep_mask[
            offsets[non_empty_rows[to_flat(padded_texts)[1][non_empty_rows] >= start]]
        ] = True
        lengths[non_empty_rows] = np.add.reduceat(
            keep_mask, offsets[non_empty_rows], dtype=np.int64
        )
        points = np.concatenate(
            [
                carryover,
                normalized[keep_mask],
                np.full(lookahead * is_last, WORD_BOUNDARY, np.uint32),
            ]
        )
        offsets, n_consumed = carryover_offsets + lengths_to_offsets(lengths), max(
            0, len(points) - lookahead
        )
        if n_consumed:
            yield points, offsets.clip(max=n_consumed)
        carryover = points[n_consumed:]
        carryover_offsets = offsets.clip(min=n_consumed) - n_consumed
        in_word = word_mask[-1]
