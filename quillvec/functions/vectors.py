"""Column expressions for vectors stored as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillvec.settings import VECTOR_SIZE


def is_valid_vector(vector_col: str, size: int = VECTOR_SIZE) -> Column:
    """Check that ``vector_col`` contains exactly ``size`` values, all finite. Never returns null.

    Avoids higher-order functions so the check is included in the scan's whole-stage codegen. It relies on NaN
    sorting above infinity, and on ``array_contains`` returning null rather than false for an array with a null.
    """
    all_finite_sql = f"array_max(`{vector_col}`) < float('inf') AND NOT array_contains(`{vector_col}`, float('-inf'))"
    return F.expr(
        f"coalesce(array_size(`{vector_col}`) = {size} AND {all_finite_sql}, false)"
    )


def is_nonzero(vector_col: str) -> Column:
    """Check that ``vector_col`` has at least one non-zero value. Assumes the vector is valid."""
    return F.expr(f"array_max(`{vector_col}`) > 0 OR array_min(`{vector_col}`) < 0")


def vector_status(vector_col: str, size: int = VECTOR_SIZE) -> Column:
    """Return ``ok`` for a valid vector, or the first failed check: ``missing``, ``wrong_size`` or ``not_finite``."""
    return (
        F.when(F.isnull(vector_col), "missing")
        .when(F.array_size(vector_col) != size, "wrong_size")
        .when(is_valid_vector(vector_col, size), "ok")
        .otherwise("not_finite")
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def add_vectors(vector: Column | str, delta: Column | str) -> Column:
    """Add two vectors element-wise in double precision, treating a null ``delta`` as zero."""
    delta_or_empty = F.coalesce(delta, F.array().cast("array<double>"))
    return F.zip_with(
        vector, delta_or_empty, lambda a, b: a + F.coalesce(b, F.lit(0.0))
    )


def subtract_vectors(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left`` element-wise in double precision."""
    return F.zip_with(left, right, lambda a, b: a.cast("double") - b)


def scale_vector(vector: Column | str, factor: Column | float) -> Column:
    """Multiply each element by ``factor`` in double precision."""
    return F.transform(vector, lambda x: x.cast("double") * factor)


def divide_vector(vector: Column | str, divisor: Column | float) -> Column:
    """Divide each element by ``divisor`` in double precision."""
    return F.transform(vector, lambda x: x / divisor)


def zeros(size: int = VECTOR_SIZE) -> Column:
    """Return a single-precision zero vector."""
    return F.array_repeat(F.lit(0.0).cast("float"), size)


def sigmoid(margin: Column | str) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(F.negative(margin)))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
