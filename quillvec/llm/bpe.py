"""Byte-level byte-pair encoding and decoding with a given vocabulary (Sennrich et al., 2016; Radford et al., 2019).

Token ids are packed into a binary column as little-endian unsigned 32-bit integers. This avoids per-element
serialization in Spark, and training code can map the bytes directly to an array.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quillvec.functions.batches import (
    lengths_to_offsets,
    element_positions,
    to_numpy,
    to_ragged,
)
from quillvec.llm.arrays import from_flat, to_flat
from quillvec.llm.pretokenize import pretokenize
from quillvec.llm.texts import (
    WINDOW_BYTES,
    read_in_windows,
    sanitize_utf8,
    with_computed_columns,
)

PACKED_ID_DTYPE = np.dtype("<u4")
# Bytes of text per batched cache lookup of slices (pre-tokens).
ENCODE_CHUNK_BYTES = 2**21
_SLICE_CACHE_SIZE = 2**17
# Slices up to this many bytes use the vectorized matrix merge; longer ones are merged individually with a heap.
_MAX_MATRIX_SLICE_BYTES = 48
# A merge is packed into one integer: its rank in the high 32 bits and the merged token id in the low 32 bits.
_TOKEN_BITS = 32
_TOKEN_MASK = 2**_TOKEN_BITS - 1
_NO_MERGE = 2**62


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, plus the BPE merge rules. Loaded once, on the driver.

    :param pairs: the left and right token ids of each merge, packed into the high and low halves of an integer.
    :param whole_slices: whether a slice that exactly matches a token is encoded as that token, bypassing the merges.
    :param special_ids: ids of the special tokens, which no merge produces.
    """

    tokens: pa.BinaryArray
    pairs: np.ndarray
    merges: np.ndarray
    whole_slices: bool
    special_ids: tuple[int, ...] = ()

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken file (a Base64 token and its rank per line). Any split of a token into two is a merge."""
        lines = (
            line.split(" ") for line in Path(path).read_text().splitlines() if line
        )
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ids.items()
            for i in range(1, len(token))
        )
        return cls._of(
            ids,
            [merge for merge in splits if merge[0] in ids and merge[1] in ids],
            True,
            {},
        )

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> Vocabulary:
        """Load a plain byte-level BPE model saved by the Hugging Face tokenizers library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        options = (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        if (
            config["normalizer"]
            or options != ("ByteLevel", False, True)
            or config["model"].get("ignore_merges")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        # This format stores printable bytes as is and remaps the rest, including space, to code points from U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in config["model"]["vocab"]
        }
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        return cls._of(
            {
                token_bytes[token]: token_id
                for token, token_id in config["model"]["vocab"].items()
            },
            [
                (token_bytes[left], token_bytes[right], rank)
                for rank, (left, right) in enumerate(merge_pairs)
            ],
            False,
            {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
        )

    @classmethod
    def _of(
        cls,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes, int]],
        whole_slices: bool,
        special_tokens: dict[bytes, int],
    ) -> Vocabulary:
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        tokens = {token_id: token for token, token_id in (ids | special_tokens).items()}
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.binary(),
            ),
            np.array(
                [ids[left] << _TOKEN_BITS | ids[right] for left, right, _ in merges],
                np.int64,
            ),
            np.array(
                [
                    rank << _TOKEN_BITS | ids[left + right]
                    for left, right, rank in merges
                ],
                np.int64,
            ),
            whole_slices,
            tuple(special_tokens.values()),
        )

    def __len__(self) -> int:
        return len(self.tokens)

    def byte_neighbours(self) -> np.ndarray:
        """Return a 256x256 matrix where ``[a, b]`` is true if byte ``b`` directly follows ``a`` in some token."""
        data, offsets = to_flat(self.tokens)
        adjacency = np.zeros((256, 256), bool)
        non_initial = np.flatnonzero(element_positions(offsets))
        adjacency[data[non_initial - 1], data[non_initial]] = True
        return adjacency


def concat_by_offsets(parts: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate each range of ``parts`` delimited by ``offsets`` into a single value."""
    data, byte_offsets = to_flat(parts)
    return from_flat(data, byte_offsets[offsets])


def _pretokenize_window(
    window: pa.Array, is_last: bool
) -> tuple[tuple[pa.BinaryArray, np.ndarray], int]:
    """Return a window's slices with their per-text offsets, and the number of bytes consumed.

    The last two slices are deferred unless this is the final window, since only they can depend on later text.
    """
    slices, offsets = pretokenize(window)
    count = len(slices) if is_last else max(0, len(slices) - 2)
    return (slices[:count], offsets.clip(max=count)), len(to_flat(window)[0]) - len(
        to_flat(slices[count:])[0]
    )


class Encoder:
    """Executor-side BPE encoder that caches the token ids of the most frequent slices.

    :param match_special: encode special token strings as their ids. By default they are treated as ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary, match_special: bool = False) -> None:
        self._vocabulary = vocabulary
        self._special_ids = vocabulary.special_ids if match_special else ()
        self._pairs = pd.Index(vocabulary.pairs)
        self._merges = np.append(vocabulary.merges, _NO_MERGE)
        self._byte_ids = to_numpy(
            pc.index_in([bytes([byte]) for byte in range(256)], vocabulary.tokens)
        )
        self._neighbours = vocabulary.byte_neighbours()
        self._cached_slices = self._cached_ids = pa.array([], pa.binary())
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text, which must be valid UTF-8. Nulls are treated as empty."""
        return self._encode_around(texts.fill_null(""), self._special_ids)

    def _encode_around(
        self, texts: pa.Array, special_ids: tuple[int, ...]
    ) -> pa.BinaryArray:
        if not special_ids:
            return self._encode_ordinary(texts)
        special_token = self._vocabulary.tokens[special_ids[0]].as_py()
        if special_token not in to_flat(texts)[0].tobytes():
            return self._encode_around(texts, special_ids[1:])
        parts, part_offsets = to_ragged(pc.split_pattern(texts, special_token))
        encoded = pa.ListArray.from_arrays(
            part_offsets, self._encode_around(parts, special_ids[1:])
        )
        return pc.binary_join(
            encoded, np.array(special_ids[:1], PACKED_ID_DTYPE).tobytes()
        )

    def _encode_ordinary(self, texts: pa.Array) -> pa.BinaryArray:
        parts, offsets = [], 0
        for windows in batched(
            read_in_windows(texts, _pretokenize_window),
            1 + ENCODE_CHUNK_BYTES // WINDOW_BYTES,
        ):
            slices, slice_offsets = zip(*(pretokenized for _, pretokenized in windows))
            packed, packed_offsets = to_flat(self._encode_slices(slices))
            parts.append(packed)
            offsets += packed_offsets[sum(slice_offsets)]
        return from_flat(np.concatenate(parts), offsets)

    def _encode_slices(self, slices: Iterable[pa.BinaryArray]) -> pa.BinaryArray:
        n_cached = len(self._cached_slices)
        dict_array = pa.concat_arrays(
            [self._cached_slices, *slices]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._cached_ids, self._merge(dict_array.dictionary[n_cached:])]
        )
        slice_indices = dict_array.indices[n_cached:]

        use_counts = np.bincount(to_numpy(slice_indices), minlength=len(ids))
        use_counts[:n_cached] += self._uses
        to_cache = np.argsort(-use_counts, kind="stable")[:_SLICE_CACHE_SIZE]
        to_cache = to_cache[
            to_numpy(pc.binary_length(dict_array.dictionary))[to_cache]
            <= _MAX_MATRIX_SLICE_BYTES
        ]
        self._cached_slices, self._cached_ids = dict_array.dictionary.take(
            to_cache
        ), ids.take(to_cache)
        self._uses = use_counts[to_cache]
        return ids.take(slice_indices)

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << _TOKEN_BITS | right
        return self._merges.take(self._pairs.get_indexer(pairs.ravel())).reshape(
            pairs.shape
        )

    def _independent_parts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split slices between bytes that no token (and so no merge) spans, and return the parts' starts and lengths.

        Scripts without spaces produce long slices, which this usually reduces to word-sized parts.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._neighbours[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return boundaries[:-1], np.diff(boundaries)

    def _merge(self, slices: pa.BinaryArray) -> pa.BinaryArray:
        """Apply the BPE merges to distinct slices and return their packed token ids."""
        data, offsets = to_flat(slices)
        ids, (starts, lengths) = self._byte_ids.take(data), self._independent_parts(
            data, offsets
        )
        merges = np.append(self._merges_of(ids[:-1], ids[1:]), _NO_MERGE)
        merges[offsets[1:] - 1] = _NO_MERGE
        merged = np.full(len(data), -1, np.int32)
        if self._vocabulary.whole_slices:
            exact_match_ids = to_numpy(
                pc.index_in(slices, self._vocabulary.tokens).fill_null(-1)
            )
            merged[offsets[:-1]] = exact_match_ids
            is_unmatched = np.repeat(exact_match_ids < 0, np.diff(offsets))[starts]
            starts = starts[is_unmatched]
            lengths = lengths[is_unmatched]
        is_long = lengths > _MAX_MATRIX_SLICE_BYTES
        for start, end in zip(starts[is_long], starts[is_long] + lengths[is_long]):
            merged[start:end] = self._merge_by_heap(
                ids[start:end].tolist(), merges[start:end].tolist()
            )
        self._merge_as_matrix(ids, merges, starts[~is_long], lengths[~is_long], merged)
        return from_flat(
            merged[merged >= 0].astype(PACKED_ID_DTYPE),
            lengths_to_offsets(merged >= 0)[offsets],
        )

    def _merge_as_matrix(
        self,
        ids: np.ndarray,
        merges: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        """Merge many slices at once, one per matrix row, and write their ids to ``merged`` at their start offsets.

        Each iteration applies every row's best merge, which removes one column. Slices whose length equals the
        new width are then appended as rows.
        """
        max_width = lengths.max(initial=0)
        row_starts = starts[:0]
        row_ids = np.empty((0, max_width), ids.dtype)
        row_merges = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = starts[lengths == width, None] + np.arange(width)
            row_starts = np.append(row_starts, new_indices[:, 0])
            row_ids = np.vstack([row_ids, ids[new_indices]])
            row_merges = np.vstack([row_merges, merges[new_indices]])
            best_cols = row_merges.argmin(axis=1)
            best_merges = row_merges[np.arange(len(row_starts)), best_cols]
            done = best_merges == _NO_MERGE
            merged[row_starts[done, None] + np.arange(width)] = row_ids[done]

            rows = np.flatnonzero(~done)
            columns = np.arange(width - 1)
            row_starts = row_starts[rows]
            best_cols = best_cols[rows]
            keep_indices = (
                rows[:, None] * width + columns + (columns > best_cols[:, None])
            )
            row_ids = row_ids.take(keep_indices)
            row_merges = row_merges.take(keep_indices)
            flat_ids = row_ids.ravel()
            flat_merges = row_merges.ravel()
            merge_pos = np.arange(len(row_starts)) * (width - 1) + best_cols
            flat_ids[merge_pos], flat_merges[merge_pos] = (
                best_merges[rows] & _TOKEN_MASK,
                _NO_MERGE,
            )
            changed = np.append(
                merge_pos[best_cols > 0] - 1, merge_pos[best_cols < width - 2]
            )
            flat_merges[changed] = self._merges_of(
                flat_ids[changed], flat_ids[changed + 1]
            )

    def _merge_by_heap(self, ids: list[int], merges: list[int]) -> list[int]:
        """Merge a single slice in O(n log n). Positions of tokens removed by a merge are set to -1."""
        size, pairs = len(ids), self._pairs
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = [
            merge * size + pos for pos, merge in enumerate(merges) if merge != _NO_MERGE
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = divmod(heapq.heappop(heap), size)
            if merges[pos] != merge:
                continue
            removed = next_pos[pos]
            ids[pos], ids[removed], merges[pos], merges[removed] = (
                merge & _TOKEN_MASK,
                -1,
                _NO_MERGE,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = ids[left] << _TOKEN_BITS | ids[next_pos[left]]
                    merges[left] = (
                        self._merges.item(pairs.get_loc(pair))
                        if pair in pairs
                        else _NO_MERGE
                    )
                    if merges[left] != _NO_MERGE:
                        heapq.heappush(heap, merges[left] * size + left)
        return ids


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, match_special: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full, replacing it with packed token ``ids`` and their packed byte ``offsets``.

    Null or empty texts produce no tokens. Rows are encoded independently, so duplicates are preserved and empty
    input gives empty output. Very long texts are read in windows. Existing ``ids`` and ``offsets`` are overwritten.

    :param match_special: encode special token strings as their ids. By default they are treated as ordinary text.
    """
    encoder = Encoder(vocabulary, match_special)
    token_lengths = to_numpy(pc.binary_length(vocabulary.tokens)).astype(
        PACKED_ID_DTYPE
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        packed = encoder.encode(texts)
        ids, offsets = to_flat(packed, PACKED_ID_DTYPE)
        sizes = token_lengths.take(ids)
        text_starts = to_flat(texts)[1][:-1].astype(PACKED_ID_DTYPE)
        starts = (
            np.cumsum(sizes, dtype=PACKED_ID_DTYPE)
            - sizes
            - np.repeat(text_starts, np.diff(offsets))
        )
        return [packed, from_flat(starts, offsets)]

    docs = docs.withColumn("text", sanitize_utf8())
    return with_computed_columns(
        docs,
        "text",
        encode,
        "ids binary, offsets binary",
        consume=True,
        chunk_bytes=ENCODE_CHUNK_BYTES,
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's packed ``ids`` into a binary ``decoded`` column. Null ids decode to empty bytes.

    The output is binary because a token sequence may start or end mid-character. Unknown ids raise an error.
    """
    tokens = vocabulary.tokens

    def decode(packed: pa.Array) -> list[pa.Array]:
        ids, offsets = to_flat(packed, PACKED_ID_DTYPE)
        return [concat_by_offsets(tokens.take(ids), offsets)]

    return with_computed_columns(
        df, "ids", decode, "decoded binary", chunk_bytes=ENCODE_CHUNK_BYTES
    )
