"""Data-based table size estimates, for decisions where Spark's own estimates are too coarse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from quillvec.functions.lists import total
from quillvec.session import BROADCAST_BYTES

# For narrow rows, a broadcast join's hash table takes up to roughly this multiple of the data size.
_HASH_TABLE_FACTOR = 8


def _fixed_width_bytes(data_type: DataType) -> int:
    """Return the fixed bytes per value of a type: the value itself, or the offset to its variable-width data."""
    if isinstance(data_type, StructType):
        return sum(_fixed_width_bytes(field.dataType) for field in data_type)
    return 16 if isinstance(data_type, DecimalType) else 8


def _variable_width_bytes(value: Column, data_type: DataType) -> list[Column]:
    """Return nullable expressions that sum to the size of a value's variable-width data."""
    match data_type:
        case StringType() | BinaryType():
            return [F.octet_length(value)]
        case StructType():
            return [
                term
                for field in data_type
                for term in _variable_width_bytes(value[field.name], field.dataType)
            ]
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _variable_width_bytes(F.map_entries(value), ArrayType(entry_type))
        case ArrayType(elementType=element_type):
            fixed_bytes = F.array_size(value).cast("bigint") * (
                4 if element_type == FloatType() else _fixed_width_bytes(element_type)
            )
            if isinstance(element_type, NumericType):
                return [fixed_bytes]
            return [
                F.aggregate(
                    value,
                    fixed_bytes,
                    lambda acc, x: _null_safe_sum(
                        acc, _variable_width_bytes(x, element_type)
                    ),
                )
            ]
    return []


def _null_safe_sum(start: Column, terms: list[Column]) -> Column:
    return sum((F.coalesce(term, F.lit(0)) for term in terms), start)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in Arrow memory, including string, binary, array, map and struct contents."""
    return _null_safe_sum(
        F.lit(_fixed_width_bytes(df.schema)).cast("bigint"),
        _variable_width_bytes(_row_as_struct(df), df.schema),
    )


def _row_as_struct(df: DataFrame) -> Column:
    return F.struct(*(f"`{name}`" for name in df.columns))


def estimate_table_bytes(df: DataFrame) -> int:
    """Return the sum of :func:`estimate_row_bytes` over all rows."""
    return df.agg(total(estimate_row_bytes(df))).first()[0]


def fits_broadcast_join(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to be the broadcast side of a join. Triggers one full scan."""
    return estimate_table_bytes(df) * _HASH_TABLE_FACTOR <= BROADCAST_BYTES.get(
        df.sparkSession
    )
