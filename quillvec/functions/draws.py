"""Deterministic random values generated by hashing a seed with a row's key.

Unlike ``rand()``, they do not depend on row order, partitioning or task retries. The ``salt``
keeps values generated from the same key for different purposes independent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quillvec.functions.batches import ArrowColumn, from_matrix, to_numpy
from quillvec.settings import SEED, VECTOR_SIZE

# The increment, shifts and multipliers of the SplitMix64 generator (Steele et al., 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SHIFTS = 30, 27, 31
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return 64 pseudorandom bits derived from the seed, salt and key columns."""
    return F.xxhash64(F.lit(f"{seed} {salt}"), *key_cols)


def random_fraction(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform random value in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, salt, *key_cols), 11) * 2.0**-53


def random_index(
    bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniform random integer in ``[0, bound)``."""
    return F.pmod(random_bits(seed, salt, *key_cols), bound).cast("int")


def random_bits_at(keys: np.ndarray, index: np.ndarray | int) -> np.ndarray:
    """Return the 64-bit output at ``index`` of the random stream seeded by each 64-bit key. Runs on executors."""
    bits = (
        keys.view(np.uint64) + (np.atleast_1d(index) + 1).astype(np.uint64) * _INCREMENT
    )
    for shift, multiplier in zip(_SHIFTS, _MULTIPLIERS):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> _SHIFTS[-1]
    return bits


def advance_streams(keys: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return keys for the same random streams, advanced by ``steps`` outputs. Runs on executors."""
    return (keys.view(np.uint64) + steps.astype(np.uint64) * _INCREMENT).view(
        keys.dtype
    )


def bits_to_uniform(bits: np.ndarray, bound: np.ndarray | float = 1.0) -> np.ndarray:
    """Convert random bits to uniform floats in ``[0, bound)``."""
    return (bits >> 11).view(np.int64) * (bound * 2.0**-53)


def bits_to_index(bits: np.ndarray, bound: np.ndarray | int) -> np.ndarray:
    """Convert random bits to uniform integers in ``[0, bound)``."""
    return bits_to_uniform(bits, bound).astype(np.int64)


def initial_vectors(keys: ArrowColumn, size: int) -> np.ndarray:
    """Initialise one vector per 64-bit key, with values uniform within ``0.5 / size`` of 0. Runs on executors."""
    return (
        (
            bits_to_uniform(random_bits_at(to_numpy(keys)[:, None], np.arange(size)))
            - 0.5
        )
        / size
    ).astype(np.float32)


def initial_vector_column(
    matrix_name: str, *key_cols: Column | str, size: int = VECTOR_SIZE, seed: int = SEED
) -> Column:
    """Return the randomly initialised vector for a key in the ``doc`` or ``word`` embedding matrix."""

    @F.arrow_udf("array<float>")
    def init_vectors_udf(keys: pa.Array) -> pa.Array:
        return from_matrix(initial_vectors(keys, size))

    return init_vectors_udf(random_bits(seed, matrix_name, *key_cols))
