"""Training inputs derived from a corpus, as DataFrames: context windows and noise words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.functions.batches import (
    split_batch,
    from_ragged,
    lengths_to_offsets,
    parent_indices,
    element_positions,
    to_numpy,
    to_ragged,
)
from quillvec.functions.draws import random_bits, random_index
from quillvec.operators.lexicon import encode, build_noise_table, estimate_tail_lookups
from quillvec.operators.noise import (
    generate_noise_bits,
    make_noise_sampler,
    derive_token_keys,
)
from quillvec.operators.side_table import SideTable, find_rank_indices
from quillvec.session import choose_task_count
from quillvec.settings import N_NOISE, SEED, WINDOW_SIZE

# Approximate number of tokens per chunk when sampling noise words.
_TOKENS_PER_DRAW = 16_384


def build_context_windows(
    corpus_df: DataFrame,
    lexicon: SideTable,
    window_size: int = WINDOW_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per in-vocabulary token with a random ``radius`` up to ``window_size`` and the ``context`` within it."""
    docs_df = encode(corpus_df, ["doc_id"], lexicon, "word")
    words_df = docs_df.select(
        "doc_id", "tokens", F.posexplode("tokens").alias("pos", "word")
    )
    words_df = words_df.withColumn(
        "radius", random_index(window_size, seed, "radius", "doc_id", "pos") + 1
    )
    n_left = F.least("radius", "pos")
    left_context = F.slice("tokens", F.col("pos") - n_left + 1, n_left)
    right_context = F.slice("tokens", F.col("pos") + 2, "radius")
    return words_df.select(
        "doc_id",
        "pos",
        "word",
        "radius",
        F.concat(left_context, right_context).alias("context"),
    )


def count_context_pairs(
    corpus_df: DataFrame, lexicon: SideTable, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Return the co-occurrence count and expected count per epoch for each ordered pair of in-vocabulary words.

    Each co-occurrence within the window is counted once, keyed by the sorted pair, and mirrored after the shuffle.
    """
    docs_df = encode(corpus_df, ["doc_id"], lexicon, "word")
    words_df = docs_df.select("tokens", F.posexplode("tokens").alias("pos", "word"))
    right_context = F.slice("tokens", F.col("pos") + 2, window_size)
    cooccurrences_df = words_df.select(
        "word", F.posexplode(right_context).alias("between", "other")
    )
    counts_df = cooccurrences_df.groupBy(
        F.least("word", "other").alias("low"), F.greatest("word", "other").alias("high")
    ).agg(
        F.count("*").alias("n_meetings"),
        F.sum(window_size - F.col("between")).alias("n_radii"),
    )
    is_self_pair = F.col("low") == F.col("high")
    mirror_flags = F.when(is_self_pair, F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    multiplicity = F.when(is_self_pair, 2).otherwise(1)
    return counts_df.withColumn("mirrored", F.explode(mirror_flags)).select(
        F.when(F.col("mirrored"), F.col("high")).otherwise(F.col("low")).alias("word"),
        F.when(F.col("mirrored"), F.col("low"))
        .otherwise(F.col("high"))
        .alias("context_word"),
        (F.col("n_meetings") * multiplicity).alias("n_pairs"),
        (F.col("n_radii") * multiplicity / window_size).alias("expected_pairs"),
    )


def sample_noise_words(
    corpus_df: DataFrame,
    lexicon: SideTable,
    exclusive: bool,
    n_noise: int = N_NOISE,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per in-vocabulary token with its ``word_id`` and ``n_noise`` independent draws as ``noise_ids``.

    The draws match the first epoch of training with frozen weights. They exclude the token's own word and,
    if ``exclusive``, every word in its document. ``noise_ids`` is empty when no candidate word remains.
    """
    noise_table = build_noise_table(lexicon)
    docs_df = encode(corpus_df, ["doc_id"], lexicon).repartition(
        choose_task_count(corpus_df), "doc_id"
    )
    docs_df = docs_df.withColumn("seed", random_bits(seed, "noise", "doc_id"))

    def sample_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for chunk in split_batch(batch, "tokens", _TOKENS_PER_DRAW):
            flat_tokens, offsets = to_ragged(chunk["tokens"])
            word_ranks = to_numpy(flat_tokens)
            sampler = make_noise_sampler(noise_table, word_ranks, offsets, exclusive)
            token_indices = np.flatnonzero(sampler.possible)
            bits = generate_noise_bits(
                derive_token_keys(to_numpy(chunk["seed"]), offsets)[token_indices],
                0,
                n_noise,
            )
            yield chunk["doc_id"], offsets, word_ranks, sampler.draw(
                token_indices, bits
            ).ravel(), sampler.possible

    def get_required_ranks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, word_ranks, noise_ranks, _ in sample_batch(batch):
            yield from (word_ranks, noise_ranks)

    def resolve_word_ids(
        batches: Iterable[pa.RecordBatch], entries: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        word_ids = to_numpy(entries["word_id"])
        for batch in batches:
            for (
                doc_ids,
                offsets,
                word_ranks,
                noise_ranks,
                has_candidates,
            ) in sample_batch(batch):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(parent_indices(offsets)),
                        "pos": element_positions(offsets).astype(np.int32),
                        "word_id": word_ids[find_rank_indices(word_ranks, entries)],
                        "noise_ids": from_ragged(
                            word_ids[find_rank_indices(noise_ranks, entries)],
                            lengths_to_offsets(has_candidates * n_noise),
                        ),
                    }
                )

    schema = "doc_id bigint, pos int, word_id bigint, noise_ids array<bigint>"
    expected_lookups = estimate_tail_lookups(
        F.col("tokens"), lexicon, noise_table, n_noise
    )
    return lexicon.select("word_id").fetch_for_rows(
        docs_df, expected_lookups, get_required_ranks, resolve_word_ids, schema
    )
