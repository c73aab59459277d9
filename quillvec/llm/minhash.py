"""Near-duplicate document detection with banded min-max hashing (LSH) and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. Two passes then resolve every pair that shares a
bucket, without enumerating all pairs of a large group:

1. Each document is compared with the leader of its bucket, which connects nearly all true duplicates.
2. Where a bucket still spans several components, cross-component pairs are filtered by signature and then
   verified. A small bucket generates all such pairs. In a large one, typically caused by templated text, only
   documents that share one of their rarest shingles are paired; see :mod:`quillvec.llm.prefixes`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import (
    chunk_ranges,
    lengths_to_offsets,
    parent_indices,
    element_positions,
    to_numpy,
)
from quillvec.llm.arrays import from_flat, run_offsets, to_flat
from quillvec.llm.components import LINKS_SCHEMA, connected_components
from quillvec.llm.joins import filter_by_keys
from quillvec.llm.prefixes import (
    SLIM_BLOCKS,
    max_partner_size,
    prefix_members,
    prefix_tiles,
    set_weight,
)
from quillvec.llm.shingles import jaccard, min_max_signatures, set_digests, shingle_sets
from quillvec.llm.texts import chunks, with_computed_columns
from quillvec.operators.skew import join_aggregates
from quillvec.session import checkpoint, choose_task_count
from quillvec.settings import SEED

# Skip exact verification if a pair's signature similarity is more than this many standard deviations below threshold.
_MAX_STD_DEVIATIONS = 5
_PAIRS_PER_STEP = 4096
_PAIRS_SCHEMA = "tile bigint, doc_id bigint, component bigint, partner bigint, partner_component bigint"


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_size) ** n_bands``. The
    defaults miss five in a million pairs at 0.8, and less than one in 10^13 at 0.9. The second pass also
    skips pairs below :attr:`least_agreement`, which can miss another two in a million at 0.8.

    :param shingle_words: words per shingle.
    :param threshold: minimum Jaccard similarity for two documents to be linked.
    :param n_bands: number of bands. Must be even: half of the bands hold minima and half maxima.
    :param band_size: signature values per band.
    :param crowd: buckets with more sets than this use prefix filtering, which does not reduce recall.
    :param block_shingles: approximate limit on a bucket's shingles held in memory at once. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    band_size: int = 6
    crowd: int = 32
    block_shingles: int = 2_000_000
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_size, self.block_shingles)
            < 1
            or self.n_bands % 2
        ):
            raise ValueError("All sizes must be positive, and n_bands must be even.")
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def signature_size(self) -> int:
        return self.n_bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature values for a pair to qualify for exact verification."""
        expected = self.signature_size * self.threshold
        return expected - _MAX_STD_DEVIATIONS * math.sqrt(
            expected * (1 - self.threshold)
        )


def _compute_sketches(
    texts: pa.Array, settings: MinHashSettings
) -> list[np.ndarray | pa.Array]:
    shingles, offsets = shingle_sets(texts, settings.shingle_words)
    signatures = min_max_signatures(
        shingles, offsets, settings.signature_size // 2, settings.seed
    )
    rows = np.arange(len(offsets))
    packed = [
        from_flat(part.ravel(), rows * part.shape[1])
        for part in (set_digests(shingles, offsets), signatures)
    ]
    return [np.diff(offsets), *packed]


def _shared_buckets(sets: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return one row per shingle set and LSH bucket, excluding each bucket's ``leader``.

    In even bands the leader is an arbitrary set (the lowest id), so it is representative of its bucket. In odd
    bands it is the smallest set, which among variants of a template is the most similar to all the others.
    """
    band_size = settings.band_size
    bands = sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(settings.n_bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_size + 1, band_size)
    )
    bands = bands.select("doc_id", "size", "band", bucket.alias("bucket"))
    size_key = F.shiftleft("size", 32) + F.pmod(F.xxhash64("doc_id"), 2**32)
    buckets = bands.groupBy("bucket").agg(
        F.min_by(
            "doc_id",
            F.when(F.col("band") % 2 == 0, F.col("doc_id")).otherwise(size_key),
        ).alias("leader"),
        F.count("*").alias("n_sets"),
        F.sum(set_weight()).alias("weight"),
    )
    members = join_aggregates(
        bands, buckets.filter("n_sets > 1"), "bucket", ["doc_id"], "inner"
    )
    return checkpoint(members.filter("doc_id != leader"))


def _pairs_with_leaders(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    n_blocks = F.ceil(SLIM_BLOCKS * F.max("weight") / settings.block_shingles)
    pairs = members.groupBy("doc_id", "leader").agg(n_blocks.alias("n_blocks"))
    tile = F.xxhash64("leader", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    pair_cols = {
        "component": F.col("doc_id"),
        "partner": F.col("leader"),
        "partner_component": F.col("leader"),
    }
    return pairs.withColumns({"tile": tile, **pair_cols})


def _unresolved_tiles(
    members: DataFrame,
    components: DataFrame,
    docs: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Build tiles that cover every pair still unresolved, given the ``components`` from the leader comparisons."""
    members = join_aggregates(
        members.filter("n_sets > 2"),
        components.toDF("doc_id", "component"),
        "doc_id",
        ["bucket"],
    )
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    split_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("split"))
        .filter("split")
    )
    members = checkpoint(
        join_aggregates(members, split_buckets, "bucket", ["doc_id"], "inner")
    )

    tiles = members.filter(F.col("n_sets") <= settings.crowd).select(
        F.col("bucket").alias("tile"),
        F.lit(0).alias("side"),
        "doc_id",
        "component",
        "size",
        "band",
    )
    size_cap = max_partner_size(F.col("size"), F.col("size"), settings.threshold).cast(
        "bigint"
    )
    tiles = tiles.withColumns({"cap": size_cap, "previous": F.col("doc_id")})
    large_bucket_docs = checkpoint(
        members.filter(F.col("n_sets") > settings.crowd)
        .select("doc_id", "component")
        .distinct()
    )
    if large_bucket_docs.isEmpty():
        return tiles
    texts = large_bucket_docs.join(_lookup_texts(large_bucket_docs, docs), "doc_id")
    by_prefix = prefix_tiles(
        prefix_members(texts, settings.shingle_words, settings.threshold),
        settings.block_shingles,
    )
    # Prefix filtering covers all pairs of large-bucket documents, so keep a small bucket only if it has other members.
    uncovered_tiles = tiles.join(large_bucket_docs, "doc_id", "left_anti").select(
        "tile"
    )
    return tiles.join(uncovered_tiles, "tile", "left_semi").unionByName(
        by_prefix.withColumn("band", F.lit(-1))
    )


def _lookup_texts(keys: DataFrame, docs: DataFrame) -> DataFrame:
    return filter_by_keys(docs, keys.select("doc_id")).repartition("doc_id").distinct()


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``tile`` so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = run_offsets(to_numpy(rows["tile"]))[-2]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _find_candidate_pairs(
    tiles: pa.RecordBatch, settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the cross-component candidate pairs in a batch of tiles, except those covered by an earlier band or shingle.

    Within a tile, either all side 0 rows are paired with each other, or side 1 rows are paired with side 2 rows.
    """
    columns = "doc_id", "side", "component", "size", "cap", "previous", "band"
    ids, sides, components, sizes, caps, previous, bands = (
        to_numpy(tiles[name]) for name in columns
    )
    signatures = to_flat(tiles["signature"])[0].reshape(len(tiles), -1)
    positions = element_positions(run_offsets(to_numpy(tiles["tile"])))
    side_one_cumsum = lengths_to_offsets(sides == 1)
    tile_starts = np.arange(len(tiles)) - positions
    n_partners = np.choose(
        sides, [positions, 0, side_one_cumsum[:-1] - side_one_cumsum[tile_starts]]
    )
    for row_range, _, offsets in chunk_ranges(
        lengths_to_offsets(n_partners), _PAIRS_PER_STEP
    ):
        a = row_range.start + parent_indices(offsets)
        b = tile_starts[a] + element_positions(offsets)
        within_caps = (sizes[a] <= caps[b]) & (sizes[b] <= caps[a])
        eligible = np.flatnonzero(
            within_caps
            & (components[a] != components[b])
            & (previous[a] != previous[b])
        )
        matches = signatures[a[eligible]] == signatures[b[eligible]]
        candidates = np.flatnonzero(
            np.bitwise_count(np.packbits(matches, axis=1)).sum(axis=1)
            >= settings.least_agreement
        )
        first_band = (
            matches[candidates]
            .reshape(-1, settings.n_bands, settings.band_size)
            .all(axis=2)
            .argmax(axis=1)
        )
        a = a[eligible[candidates]]
        b = b[eligible[candidates]]
        a, b = np.where(ids[a] > ids[b], [a, b], [b, a])[
            :, (bands[a] < 0) | (bands[a] == first_band)
        ]
        pair_cols = {
            "doc_id": ids[a],
            "component": components[a],
            "partner": ids[b],
            "partner_component": components[b],
        }
        if len(a):
            yield pa.record_batch({"tile": tiles["tile"].take(a), **pair_cols})


def _likely_pairs(
    tiles: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def generate_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pairs
            for batch in _rebatch_by_tile(batches)
            for pairs in _find_candidate_pairs(batch, settings)
        )

    with_signatures = tiles.join(
        sets.select("doc_id", "signature"), "doc_id"
    ).repartition(choose_task_count(sets), "tile")
    pairs = with_signatures.sortWithinPartitions("tile", "side").mapInArrow(
        generate_candidates, _PAIRS_SCHEMA
    )
    return pairs.groupBy(pairs.drop("tile").columns).agg(F.min("tile").alias("tile"))


class _Tile:
    """Streaming union-find over one tile. Documents needed as partners must arrive first and are cached."""

    def __init__(self, threshold: float) -> None:
        self.threshold = threshold
        self.held: dict[int, list[tuple[int, np.ndarray]]] = {}
        self.merged_into: dict[int, int] = {}

    def _root(self, component: int) -> int:
        root = component
        while root in self.merged_into:
            root = self.merged_into[root]
        if root != component:
            self.merged_into[component] = root
        return root

    def links(self, row: dict, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the pairs of components that this document merges, skipping partners already connected to it."""
        root = self._root(row["component"])
        for partner in row["partners"]:
            for component, partner_shingles in self.held[partner]:
                partner_root = self._root(component)
                if (
                    partner_root != root
                    and jaccard(shingles, partner_shingles) >= self.threshold
                ):
                    yield root, partner_root
                    self.merged_into[max(root, partner_root)] = root = min(
                        root, partner_root
                    )
        if row["wanted"]:
            self.held.setdefault(row["doc_id"], []).append((root, shingles))


def _confirmed_links(
    pairs: DataFrame, docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_id, tile = None, None
        for chunk in chunks(batches, "text"):
            shingles, offsets = shingle_sets(chunk["text"], settings.shingle_words)
            links = []
            for row, doc_shingles in zip(
                chunk.drop_columns("text").to_pylist(),
                np.split(shingles, offsets[1:-1]),
            ):
                if row["tile"] != tile_id:
                    tile_id = row["tile"]
                    tile = _Tile(settings.threshold)
                if len(doc_shingles):
                    links += tile.links(row, doc_shingles)
            yield pa.record_batch(
                list(np.array(links, np.int64).reshape(-1, 2).T),
                names=["node", "parent"],
            )

    unpivot_expr = F.expr(
        "stack(2, doc_id, component, partner, partner, partner_component, NULL)"
    )
    endpoints = pairs.select(
        "tile", unpivot_expr.alias("doc_id", "component", "partner")
    )
    partner_aggs = F.collect_list("partner").alias("partners"), F.some(
        F.isnull("partner")
    ).alias("wanted")
    tile_docs = checkpoint(
        endpoints.groupBy("tile", "doc_id", "component").agg(*partner_aggs)
    )
    tiles = tile_docs.join(_lookup_texts(tile_docs, docs), "doc_id").repartition(
        choose_task_count(docs), "tile"
    )
    return tiles.sortWithinPartitions("tile", F.desc("wanted"), "doc_id").mapInArrow(
        verify_pairs, LINKS_SCHEMA
    )


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A component is identified by its
    smallest id, which is the document kept. Texts are never truncated; other columns are ignored.

    A null or blank text has no shingles and is never linked. A row with a null id is not linked either:
    it is kept, with a null component. Rows that share an id share a component, which combines the links
    of all their texts. Empty input gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "n_shingles bigint, digest binary, signature binary"
    sketches = checkpoint(
        with_computed_columns(
            docs,
            "text",
            partial(_compute_sketches, settings=settings),
            schema,
            consume=True,
        )
    )
    sets = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "digest", "n_shingles", "signature"
    )
    sets = sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"))
    sets = checkpoint(sets.withColumnRenamed("n_shingles", "size"))

    members = _shared_buckets(sets, settings)
    leader_links = _confirmed_links(
        _pairs_with_leaders(members, settings), docs, settings
    )
    leader_components = checkpoint(connected_components(leader_links))
    tiles = _unresolved_tiles(members, leader_components, docs, settings)
    remaining_links = _confirmed_links(
        _likely_pairs(tiles, sets, settings), docs, settings
    )
    roots = connected_components(leader_components.union(remaining_links)).toDF(
        "doc_id", "root"
    )

    grouped = sets.join(roots, "doc_id", "left").filter(
        "n_rows > 1 OR root IS NOT NULL"
    )
    grouped = grouped.select("digest", F.coalesce("root", "doc_id").alias("root"))
    component = F.when(F.isnotnull("doc_id"), F.coalesce("root", "doc_id"))
    return join_aggregates(sketches, grouped, "digest", ["doc_id"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as kept, with all their columns."""
    duplicate_ids = checkpoint(
        near_duplicate_groups(docs, settings).filter("NOT kept").select("doc_id")
    )
    return filter_by_keys(docs, duplicate_ids, listed=False)
