"""Column expressions for token lists and other nullable arrays."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def length(array_col: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def literal_list(values: list, element_type: str) -> Column:
    """Build an array column from a single literal, since ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def once_per_exploded_list(value: Column, position_col: str = "pos") -> Column:
    """Return ``value`` on the first ``posexplode_outer`` row of each array, and null on the other rows.

    This lets a single aggregation compute both per-array and per-element metrics.
    """
    return F.when(F.coalesce(position_col, F.lit(0)) == 0, value)


def total(value: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no rows."""
    return F.coalesce(F.sum(value), F.lit(0))
