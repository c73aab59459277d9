"""Exact in-memory integer matrix multiplication using BLAS (after Ozaki et al., 2012).

Doubles represent every integer below 2^53 exactly. Integers are split into limbs small enough that any sum of limb
products stays below that bound. The limbs are multiplied as float64 matrices, and the results are shifted and summed.
"""

from __future__ import annotations

from itertools import product

import numpy as np

_EXACT_BITS = 53


def max_abs(values: np.ndarray) -> int:
    """Return the largest absolute value, or 0 for an empty array."""
    return int(np.abs(values).max(initial=0))


def integer_type(bound: int) -> type:
    """Return ``np.int64`` if it can hold values up to ``bound``, otherwise ``object`` (slower Python integers)."""
    return np.int64 if bound < 2**63 else object


def _split_limbs(values: np.ndarray, limb_bits: int) -> list[tuple[int, np.ndarray]]:
    """Split ``values`` into (shift, limb) pairs of float64 limbs below ``2 ** limb_bits`` whose shifted sum is ``values``."""
    magnitudes = np.abs(values)
    signs = np.sign(values).astype(np.float64)
    return [
        (shift, (magnitudes >> shift) % 2**limb_bits * signs)
        for shift in range(0, max_abs(values).bit_length(), limb_bits)
    ]


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` exactly for matrices, or equal-sized batches of them, of integers between -2^63 and 2^63."""
    n_terms = left.shape[-1]
    limb_bits = (_EXACT_BITS - n_terms.bit_length()) // 2
    dtype = integer_type(n_terms * max_abs(left) * max_abs(right))
    result = np.zeros((*left.shape[:-1], right.shape[-1]), dtype)
    for (left_shift, left_limb), (right_shift, right_limb) in product(
        _split_limbs(left, limb_bits), _split_limbs(right, limb_bits)
    ):
        result += (left_limb @ right_limb).astype(np.int64).astype(
            dtype, copy=False
        ) << (left_shift + right_shift)
    return result
