from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from quillvec.session import BROADCAST_BYTES, HOT_KEY_ROWS, build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Dates must be computed in UTC regardless of the session time zone, so test in a zone where they differ.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("quillvec tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_standard_tables_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_standard_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_standard_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_standard_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.awkward_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory in which only the fixed-size tables have rows."""
    fixed_size_tables = {
        name: tables.awkward_rows()[name]
        for name in ("word_model", "linear_models", "probe_vectors")
    }
    return tables.write_tables(tmp_path_factory.mktemp("empty"), fixed_size_tables)


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(settings: dict[str, object]) -> Iterator[None]:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_huge(configured):
    """Return a context manager that lowers the size thresholds so the edge-case tables take the large-data code paths."""
    limits = {HOT_KEY_ROWS.key: 3, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    return lambda broadcast_bytes=6000: configured(
        limits | {BROADCAST_BYTES.key: broadcast_bytes}
    )
