"""Helpers for comparing query results with DuckDB and with each other, ignoring row order."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from quillvec.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _is_floating_type(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(
        data_type.value_type if pa.types.is_list(data_type) else data_type
    )


def _sort_by_scalar_columns(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: _is_floating_type(field.type))
    return table.sort_by([(field.name, "ascending") for field in scalar_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match. Floating-point values may differ within ``tolerance``."""
    actual, expected = (
        _sort_by_scalar_columns(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
        ), name
        if pa.types.is_list(expected_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        assert actual_col.type == expected_col.type, name
        if _is_floating_type(expected_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop join, row-at-a-time Python UDF or unpartitioned window."""
    plan = get_query_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


def assert_beats_majority_baseline(metrics: Row, by: float) -> None:
    """Assert that holdout metrics are consistent, cover about 30% of the examples and beat the majority-class baseline."""
    n_test = metrics.tp + metrics.fp + metrics.fn + metrics.tn
    positive_fraction = metrics.n_positive / metrics.n_docs
    assert abs(n_test - 0.3 * metrics.n_docs) < 5 * np.sqrt(0.21 * metrics.n_docs)
    assert (metrics.fpr, metrics.fnr) == (
        metrics.fp / (metrics.fp + metrics.tn),
        metrics.fn / (metrics.fn + metrics.tp),
    )
    assert (
        metrics.error_rate
        == (metrics.fp + metrics.fn) / n_test
        < min(positive_fraction, 1 - positive_fraction) - by
    )
