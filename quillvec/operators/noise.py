"""Drawing noise words inside a task.

Words are named by their rank: their place from 0 by descending count. Every draw is a hash of the
document's seed, the position and the epoch, so retries and partitioning change nothing.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from quillvec.functions.batches import (
    lengths_to_offsets,
    parent_indices,
    element_positions,
)
from quillvec.functions.draws import bits_to_index, random_bits_at
from quillvec.settings import NOISE_POWER

# All words share a line of about this many integer points, which keeps the interval arithmetic exact.
_SAMPLING_RANGE = 2**40
# The line is indexed in stretches of two to this power, to spare most draws a binary search.
_BUCKET_BITS = 24
# The seams of a cut line are indexed in about this many stretches each.
_BUCKETS_PER_BOUNDARY = 16


def derive_token_keys(seeds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A random stream for every token of documents with these seeds."""
    return random_bits_at(
        np.repeat(seeds, np.diff(offsets)), element_positions(offsets)
    )


class NoiseTable:
    """The noise distribution as a line on which each word owns an interval.

    Words with equal counts form one band of equal intervals. A corpus of n tokens has fewer than
    sqrt(2n) different counts, so the table stays small however large the vocabulary grows.

    :param counts: the different word counts, descending.
    :param n_words: how many words have each count.
    """

    def __init__(self, counts: np.ndarray, n_words: np.ndarray) -> None:
        self.counts, self.n_words = counts, n_words
        weights = counts**NOISE_POWER
        self.total_weight = float(weights @ n_words)
        self.widths = np.ceil(weights / self.total_weight * _SAMPLING_RANGE).astype(
            np.int64
        )
        self.first_ranks = lengths_to_offsets(n_words)
        self.starts = lengths_to_offsets(self.widths * n_words)
        self.length = int(self.starts[-1])
        # Where the line would start if all earlier words were as wide as those of a band.
        self._origins = (self.starts[:-1] - self.first_ranks[:-1] * self.widths).astype(
            np.float64
        )
        self._divisors = self.widths.astype(np.float64)

    def intervals(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start and the width of each word's interval."""
        band = np.searchsorted(self.first_ranks, ranks, side="right") - 1
        return (
            self.starts[band] + (ranks - self.first_ranks[band]) * self.widths[band],
            self.widths[band],
        )

    def words_at(self, points: np.ndarray) -> np.ndarray:
        """The word that owns each point of the line."""
        band = self._band_of_stretch.take(points >> _BUCKET_BITS).astype(np.intp)
        mixed = np.flatnonzero(band < 0)
        band.put(mixed, self._band_at(points.take(mixed)))
        # Doubles divide far faster than integers, and have the same whole quotient for numbers this small.
        ranks = points - self._origins.take(band)
        ranks /= self._divisors.take(band)
        return ranks.astype(np.int64)

    def _band_at(self, points: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, points, side="right") - 1

    @cached_property
    def _band_of_stretch(self) -> np.ndarray:
        edges = self._band_at(
            np.arange((self.length >> _BUCKET_BITS) + 2) << _BUCKET_BITS
        )
        return np.where(edges[:-1] == edges[1:], edges[:-1], -1).astype(
            np.min_scalar_type(-len(self.starts))
        )


class ExcludeWordSampler:
    """Draws noise for tokens from all words but the token's own.

    The word's interval is cut out of the line, so no draw is ever rejected and repeated.
    ``possible`` tells for each token whether any word is left; if not, its draws mean nothing.
    """

    def __init__(self, table: NoiseTable, words: np.ndarray) -> None:
        self._table = table
        self._starts, self._widths = table.intervals(words)
        self.possible = self._widths < table.length

    def draw(self, tokens: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """A word for every element of ``bits``, which has one row per index in ``tokens``."""
        starts = self._starts[tokens]
        widths = self._widths[tokens]
        points = bits_to_index(np.moveaxis(bits, -1, 0), self._table.length - widths)
        points += (points >= starts) * (widths * self.possible[tokens])
        return np.moveaxis(self._table.words_at(points), 0, -1)


class BoundaryIndex:
    """Sorted points on a line of this ``length``, indexed in equal stretches to spare most look-ups a search."""

    def __init__(self, seams: np.ndarray, length: int) -> None:
        self._seams = seams
        self._bits = (length // (_BUCKETS_PER_BOUNDARY * (len(seams) + 1))).bit_length()
        stretches = seams >> self._bits
        spans = np.diff(stretches, prepend=0, append=(length >> self._bits) + 1)
        self._n_before = np.arange(len(seams) + 1, dtype=np.int32).repeat(spans)
        self._n_before[stretches] = -1

    def up_to(self, points: np.ndarray) -> np.ndarray:
        """The number of seams at or before each point."""
        found = self._n_before.take(points >> self._bits)
        mixed = np.flatnonzero(found < 0)
        found.put(mixed, self._seams.searchsorted(points.take(mixed), side="right"))
        return found


class ExcludeDocumentSampler:
    """As :class:`OtherWordNoise`, but from the words that occur nowhere in the token's document.

    One copy of the line per document is laid end to end, and the documents' own words are cut out.
    """

    def __init__(
        self, table: NoiseTable, words: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._table = table
        self._documents = parent_indices(offsets)
        word_bits = int(table.first_ranks[-1]).bit_length()
        pairs = np.sort(self._documents << word_bits | words)
        pairs = pairs.compress(np.diff(pairs, prepend=-1) > 0)
        cut_from, (starts, widths) = pairs >> word_bits, table.intervals(
            pairs & (2**word_bits - 1)
        )
        self._removed = lengths_to_offsets(widths)
        numbers = np.arange(len(offsets))
        self._edges = (
            numbers * table.length - self._removed[cut_from.searchsorted(numbers)]
        )
        self._seams = BoundaryIndex(
            cut_from * table.length + starts - self._removed[:-1], int(self._edges[-1])
        )
        self.possible = (np.diff(self._edges) > 0)[self._documents]

    def draw(self, tokens: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """A word for every element of ``bits``, which has one row per index in ``tokens``."""
        documents = self._documents[tokens]
        starts = self._edges[documents]
        points = bits_to_index(
            np.moveaxis(bits, -1, 0), self._edges[documents + 1] - starts
        )
        points += starts
        points += self._removed.take(self._seams.up_to(points))
        points -= documents * self._table.length
        points[:, ~self.possible[tokens]] = 0
        return np.moveaxis(self._table.words_at(points), 0, -1)


def make_noise_sampler(
    table: NoiseTable, words: np.ndarray, offsets: np.ndarray, exclusive: bool
) -> ExcludeWordSampler | ExcludeDocumentSampler:
    """The noise of documents whose ``words`` lie end to end at these ``offsets``."""
    return (
        ExcludeDocumentSampler(table, words, offsets)
        if exclusive
        else ExcludeWordSampler(table, words)
    )


def generate_noise_bits(keys: np.ndarray, epoch: int, n_noise: int) -> np.ndarray:
    """The random bits behind an epoch's ``n_noise`` draws for the tokens with these keys.

    In memory all first draws come first, so that arithmetic runs along the tokens and not along a few draws.
    """
    draws = np.arange(n_noise).reshape(-1, *[1] * keys.ndim)
    return np.moveaxis(random_bits_at(random_bits_at(keys, epoch), draws), 0, -1)
