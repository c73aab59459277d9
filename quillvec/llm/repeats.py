"""Exact substring deduplication across documents, using suffix arrays (Lee et al., 2022).

A single suffix array would be many times the size of the corpus. However, only matches of at least ``min_bytes``
matter, and those share an anchor, so suffixes can be partitioned by anchor and sorted independently:

1. Shuffle the anchor hashes to find those that occur in more than one document.
2. Shuffle only the text around those anchors, partitioned by anchor. Each bucket sorts its suffixes and computes
   their longest previous factors (LPF), where "previous" means in a document with a smaller id.
3. Send the matches back to their documents and remove the bytes they cover.

Each document stays in its home bucket throughout, and a home bucket deduplicates its anchor runs (consecutive
windows with the same anchor) before sending them. To mitigate skew, the windows of a hot anchor are partitioned
individually by content hash, which spreads a common passage across all buckets. A hot window is assumed to be a
duplicate unless its home bucket is told that it is the first occurrence. Later copies can therefore be dropped in
transit: if all n home buckets of a large corpus send the same window, its target bucket receives about sqrt(n) copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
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
from quillvec.llm.arrays import (
    from_flat,
    hash_slices,
    concat_ranges,
    run_offsets,
    mix64,
    to_flat,
)
from quillvec.llm.bundles import BUNDLE_SCHEMA, RecordBundler
from quillvec.llm.homes import assign_home_buckets
from quillvec.llm.suffixes import AnchorSelector, AnchorRuns, longest_previous_factors
from quillvec.llm.texts import chunks, unnest_other_columns, nest_other_columns
from quillvec.session import get_max_tasks

# Hot anchors are detected by sampling one in _SAMPLING_INTERVAL occurrences, and capped at _MAX_HOT_ANCHORS.
# Any anchor excluded by the cap accounts for less than 1 / _MAX_HOT_ANCHORS of all occurrences.
_SAMPLING_INTERVAL = 64
_MAX_HOT_ANCHORS = 2**18
_SUFFIXES_PER_SORT = 4096


@dataclass(frozen=True)
class RepeatSettings:
    """Substring deduplication settings. Those after ``whole_characters`` affect only performance, not results.

    :param min_bytes: minimum length of a duplicate substring to remove, at least 16.
    :param whole_characters: keep a character unless all its bytes are duplicated, so that texts stay valid UTF-8.
    :param bucket_bytes: approximate maximum text size per bucket.
    :param hot_anchor_count: occurrence count at which an anchor is hot and its windows are partitioned individually.
    :param max_direct_buckets: see :class:`RecordBundler`.
    """

    min_bytes: int = 50
    whole_characters: bool = True
    bucket_bytes: int = 6 * 2**20
    hot_anchor_count: int = 2048
    max_direct_buckets: int = 2048

    def __post_init__(self) -> None:
        if self.min_bytes < 16:
            raise ValueError(f"min_bytes must be at least 16, not {self.min_bytes}")


def _find_hot_anchors(
    docs: DataFrame, selector: AnchorSelector, min_count: int
) -> np.ndarray:
    def sample_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_seen = 0
        for chunk in chunks(batches, "text"):
            anchors = selector.stretches(*to_flat(chunk["text"])).anchor
            # Sample by hash, since a fixed stride could select the same anchors in every copy of a document.
            is_sampled = (
                mix64(n_seen + np.arange(len(anchors))) % _SAMPLING_INTERVAL == 0
            )
            n_seen += len(anchors)
            yield pa.record_batch({"anchor": anchors[is_sampled].astype(np.int64)})

    counts_df = (
        docs.select("text")
        .mapInArrow(sample_anchors, "anchor bigint")
        .groupBy("anchor")
        .count()
    )
    hot_anchors_df = counts_df.where(
        F.col("count") * _SAMPLING_INTERVAL >= min_count
    ).orderBy(F.desc("count"), "anchor")
    return to_numpy(hot_anchors_df.limit(_MAX_HOT_ANCHORS).toArrow()["anchor"]).astype(
        np.uint64
    )


def _isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    return pd.Index(values).isin(test_values)


def _min_doc_ids(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document id of each element's group. Group ids are zero-based."""
    min_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_ids, doc_ids)
    return min_ids[group_ids]


class _RepeatSearch:
    """The stages of a duplicate substring search. Each stage runs inside a task, on one bucket at a time."""

    def __init__(
        self, settings: RepeatSettings, n_buckets: int, hot_anchors: np.ndarray
    ) -> None:
        self.settings = settings
        self.n_buckets = n_buckets
        self.hot = hot_anchors
        self.anchoring = AnchorSelector(settings.min_bytes)
        make_bundler = partial(
            RecordBundler, n_buckets=n_buckets, max_direct=settings.max_direct_buckets
        )
        # "mark" is a 32-bit fingerprint of an anchor within its bucket. A collision only adds a false candidate.
        self.sightings = make_bundler(
            [("home", "<u4"), ("in_several", "?"), ("mark", "<u4")]
        )
        self.shared = make_bundler([("mark", "<u4")])
        run_fields = [
            ("is_hot", "?"),
            ("n_windows", "u1"),
            ("text", np.uint8, self.anchoring.max_bytes),
        ]
        self.candidates = make_bundler(
            [("home", "<u4"), ("doc_id", "<i8"), ("mark", "<u4"), *run_fields]
        )
        self.matches = make_bundler([("unmatched", "<u4"), ("content", "<u8")])

    def _address(self, anchors: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "bucket": (anchors >> 32) % self.n_buckets,
            "mark": anchors.astype(np.uint32),
        }

    def _read(
        self, docs: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, AnchorRuns]:
        """Return a home bucket's text bytes, document offsets and ids, and the anchor runs of rows with an id."""
        data, offsets = to_flat(docs["text"])
        runs = self.anchoring.stretches(data, offsets)
        if docs["doc_id"].null_count:
            runs = runs.take(to_numpy(docs["doc_id"].is_valid())[runs.row])
        return data, offsets, to_numpy(docs["doc_id"].fill_null(0)), runs

    def _with_contents(
        self, data: np.ndarray, runs: AnchorRuns
    ) -> tuple[AnchorRuns, np.ndarray, np.ndarray]:
        """Split hot runs into windows anchored by content hash. Return all runs, their hashes and an is-hot mask."""
        is_hot = _isin(runs.anchor, self.hot)
        cold_runs = runs.take(~is_hot)
        hot_runs = runs.take(is_hot)
        starts = concat_ranges(hot_runs.start, hot_runs.n_windows)
        anchors = hash_slices(data, starts, self.settings.min_bytes)
        windows = AnchorRuns(
            anchors,
            np.repeat(hot_runs.row, hot_runs.n_windows),
            starts,
            np.ones_like(starts),
        )
        content_hashes = hash_slices(
            data, cold_runs.start, cold_runs.n_windows + self.settings.min_bytes - 1
        )
        is_hot = np.repeat([False, True], [len(content_hashes), len(anchors)])
        return (
            AnchorRuns(*map(np.append, cold_runs, windows)),
            np.append(content_hashes, anchors),
            is_hot,
        )

    def _sent_contents(self, candidates: np.ndarray) -> np.ndarray:
        """Compute the content hash that identifies each candidate in its home bucket."""
        sizes = candidates["n_windows"].astype(np.int64) + self.settings.min_bytes - 1
        return hash_slices(
            candidates["text"].ravel(),
            np.arange(len(candidates)) * self.anchoring.max_bytes,
            sizes,
        )

    def report_anchors(self, docs: pa.Table) -> pa.Table:
        _, _, doc_ids, runs = self._read(docs)
        group_ids, anchors = pd.factorize(runs.anchor)
        doc_ids = doc_ids[runs.row]
        in_multiple_docs = (
            np.bincount(
                group_ids[doc_ids != _min_doc_ids(group_ids, doc_ids)],
                minlength=len(anchors),
            )
            > 0
        )
        is_cold = ~_isin(anchors, self.hot)
        home_bucket = docs["bucket"][0].as_py()
        return self.sightings.pack(
            home_bucket,
            home=home_bucket,
            in_several=in_multiple_docs[is_cold],
            **self._address(anchors[is_cold]),
        )

    def find_shared(self, bundles: pa.Table) -> pa.Table:
        occurrences = self.sightings.unpack(bundles)
        occurrences = occurrences[
            occurrences["in_several"]
            | pd.Index(occurrences["mark"]).duplicated(keep=False)
        ]
        return self.shared.pack(
            bundles["bucket"][0].as_py(),
            bucket=occurrences["home"],
            mark=occurrences["mark"],
        )

    def send_candidates(self, docs: pa.Table, bundles: pa.Table) -> pa.Table:
        data, _, doc_ids, runs = self._read(docs)
        is_shared = _isin(
            runs.anchor.astype(np.uint32), self.shared.unpack(bundles)["mark"]
        )
        runs = runs.take(is_shared | _isin(runs.anchor, self.hot))
        runs, content_hashes, is_hot = self._with_contents(data, runs)
        doc_ids = doc_ids[runs.row]
        first_idx = np.flatnonzero(
            doc_ids == _min_doc_ids(pd.factorize(content_hashes)[0], doc_ids)
        )
        first_idx = first_idx[~pd.Index(content_hashes[first_idx]).duplicated()]
        candidates = runs.take(first_idx)
        width = self.anchoring.max_bytes
        home_bucket = docs["bucket"][0].as_py()
        text = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
            candidates.start
        ]
        text *= (
            np.arange(width)
            < (candidates.n_windows + self.settings.min_bytes - 1)[:, None]
        )
        columns = {
            "home": home_bucket,
            "doc_id": doc_ids[first_idx],
            "n_windows": candidates.n_windows,
            "text": text,
        }
        return self.candidates.pack(
            home_bucket,
            is_hot=is_hot[first_idx],
            **columns,
            **self._address(candidates.anchor),
        )

    def drop_later_copies(self, candidates: np.ndarray) -> np.ndarray:
        """Drop hot windows that duplicate a candidate from an earlier document."""
        min_ids = _min_doc_ids(
            pd.factorize(self._sent_contents(candidates))[0], candidates["doc_id"]
        )
        return candidates[~candidates["is_hot"] | (candidates["doc_id"] == min_ids)]

    def find_factors(self, bundles: pa.Table) -> pa.Table:
        """Emit a bitmask of each candidate's unmatched windows, if it differs from the home bucket's default.

        A window is unmatched if its LPF is below ``min_bytes``. By default only hot windows are considered matched.
        """
        candidates = self.candidates.unpack(bundles)
        candidates = candidates.take(np.argsort(candidates["mark"]))
        width = self.anchoring.max_bytes
        min_bytes = self.settings.min_bytes
        anchor_offsets = run_offsets(candidates["mark"])
        unmatched_bits = np.zeros(len(candidates), np.int64)
        for anchor_range, _, _ in chunk_ranges(
            lengths_to_offsets(candidates["n_windows"])[anchor_offsets],
            _SUFFIXES_PER_SORT,
        ):
            rows = slice(
                anchor_offsets[anchor_range.start], anchor_offsets[anchor_range.stop]
            )
            offsets = lengths_to_offsets(candidates["n_windows"][rows])
            run_idx = parent_indices(offsets)
            window_idx = element_positions(offsets)
            padded = np.zeros(
                (len(offsets) - 1, width + self.anchoring.max_windows), np.uint8
            )
            padded[:, :width] = candidates["text"][rows]
            suffixes = sliding_window_view(padded, width, axis=1)[run_idx, window_idx]
            lpf = longest_previous_factors(
                suffixes, candidates["doc_id"][rows][run_idx], min_bytes
            )
            unmatched_bits[rows] = np.add.reduceat(
                (lpf < min_bytes) << window_idx, offsets[:-1]
            )

        differs_from_default = (
            np.bitwise_count(unmatched_bits) < candidates["n_windows"]
        ) != candidates["is_hot"]
        candidates = candidates[differs_from_default]
        unmatched_bits = unmatched_bits[differs_from_default]
        source_bucket = bundles["bucket"][0].as_py()
        return self.matches.pack(
            source_bucket,
            bucket=candidates["home"],
            content=self._sent_contents(candidates),
            unmatched=unmatched_bits,
        )

    def _repeated(
        self, data: np.ndarray, doc_ids: np.ndarray, runs: AnchorRuns, bundles: pa.Table
    ) -> np.ndarray:
        """Return whether the window starting at each byte of a home bucket occurs in an earlier document."""
        runs, content_hashes, is_hot = self._with_contents(data, runs)
        matches = self.matches.unpack(bundles)
        doc_ids = doc_ids[runs.row]
        group_ids, unique_hashes = pd.factorize(
            np.append(content_hashes, matches["content"])
        )
        group_ids, match_group_ids = np.split(group_ids, [len(content_hashes)])
        unmatched_bits = np.full(len(unique_hashes), -1)
        unmatched_bits[group_ids[is_hot]] = 0
        unmatched_bits[match_group_ids] = matches["unmatched"]
        # Each run was sent only for its earliest document in this bucket. In later ones, all its windows are duplicates.
        unmatched_bits = np.where(
            doc_ids == _min_doc_ids(group_ids, doc_ids), unmatched_bits[group_ids], 0
        )
        runs = runs.take(unmatched_bits != -1)
        unmatched_bits = unmatched_bits[unmatched_bits != -1]
        is_duplicate = np.zeros(len(data), bool)
        for window_idx in range(self.anchoring.max_windows):
            is_duplicate[
                runs.start[
                    (window_idx < runs.n_windows)
                    & (unmatched_bits >> window_idx & 1 == 0)
                ]
                + window_idx
            ] = True
        return is_duplicate

    def cut(self, docs: pa.Table, bundles: pa.Table) -> pa.Table:
        data, offsets, doc_ids, runs = self._read(docs)
        is_duplicate = self._repeated(data, doc_ids, runs, bundles)
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] + self.settings.min_bytes - 1
        rows = offsets.searchsorted(starts, "right") - 1
        is_span_boundary = np.ones(len(starts) + 1, bool)
        is_span_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_span_boundary[:-1]]
        ends = ends[is_span_boundary[1:]]
        rows = rows[is_span_boundary[:-1]]
        if self.settings.whole_characters:
            is_continuation_byte = np.append((data & 0xC0) == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation_byte[starts]
                ends = ends - is_continuation_byte[ends]

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        remaining_text = data[
            np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        ]
        span_offsets = rows.searchsorted(np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        remaining_text = from_flat(
            remaining_text, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        return pa.table(
            {
                "row": docs["row"],
                "text": remaining_text,
                "removed": from_ragged(spans, span_offsets),
            }
        )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove from each ``text`` all substrings of ``min_bytes`` that occur in a document with a smaller ``doc_id``.

    Adds a ``removed`` column listing the maximal removed spans as ``start`` and ``end`` byte offsets into the
    original text. Substrings are matched against the entire input and never cross document boundaries. All rows and
    other columns are preserved, but an existing ``removed`` column is overwritten.

    Duplicates within a document, or between rows with the same id, are kept. Null texts stay null. Rows with a null
    id are neither modified nor treated as earlier documents. Very long texts are processed in full, using memory
    proportional to their length. Empty input gives empty output.
    """
    nested_df = nest_other_columns(docs.drop("removed"), "doc_id").withColumn(
        "doc_id", F.col("doc_id").cast("bigint")
    )
    bucketed_df, n_buckets = assign_home_buckets(nested_df, settings.bucket_bytes)
    n_partitions = get_max_tasks(docs.sparkSession)
    search = _RepeatSearch(
        settings,
        n_buckets,
        _find_hot_anchors(
            nested_df, AnchorSelector(settings.min_bytes), settings.hot_anchor_count
        ),
    )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        # Every partition gets the same number of buckets. All three stages that read the documents reuse one shuffle.
        return (
            df.toDF(*df.columns)
            .repartitionById(n_partitions, "bucket")
            .groupBy("bucket")
        )

    def apply_per_bucket(
        func: Callable[[pa.Table], pa.Table], df: DataFrame
    ) -> DataFrame:
        return group_by_bucket(df).applyInArrow(
            lambda table: func(table), BUNDLE_SCHEMA
        )

    def cogroup_with_docs(
        func: Callable[[pa.Table, pa.Table], pa.Table],
        bundles_df: DataFrame,
        schema: StructType | str,
    ) -> DataFrame:
        return (
            group_by_bucket(bucketed_df)
            .cogroup(group_by_bucket(bundles_df))
            .applyInArrow(lambda left, right: func(left, right), schema)
        )

    occurrences_df = search.sightings.deliver(
        apply_per_bucket(search.report_anchors, bucketed_df)
    )
    shared_anchors_df = search.shared.deliver(
        apply_per_bucket(search.find_shared, occurrences_df)
    )
    candidates_df = search.candidates.deliver(
        cogroup_with_docs(search.send_candidates, shared_anchors_df, BUNDLE_SCHEMA),
        search.drop_later_copies,
    )
    matches_df = search.matches.deliver(
        apply_per_bucket(search.find_factors, candidates_df)
    )
    output_fields = StructType.fromDDL(
        "text binary, removed array<struct<start: bigint, end: bigint>>"
    )
    return unnest_other_columns(
        cogroup_with_docs(
            search.cut,
            matches_df,
            StructType([nested_df.schema["row"], *output_fields]),
        ),
        "removed",
    )
