"""Helpers for stages that run NumPy on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillvec.session import choose_task_count


def extended_schema(
    df: DataFrame, keep_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Build a nullable schema from the ``keep_cols`` of ``df``, followed by the columns in ``added_ddl``."""
    return StructType(
        [df.schema[name] for name in keep_cols] + StructType.fromDDL(added_ddl).fields
    ).toNullable()


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply a compute-bound ``func`` to each bounded-size group of ``left`` and the ``right`` rows with its key."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_to_cogroup(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        batches = func(left_rows, right_rows) if len(left_rows) else []
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in batches], arrow_schema
        )

    n_partitions = choose_task_count(left)
    # toDF assigns new attribute ids, which avoids ambiguous columns when both sides derive from the same source.
    left, right = (
        side.toDF(*side.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(apply_to_cogroup, schema)
