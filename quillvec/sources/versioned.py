"""Versioned Parquet output with atomic commits.

Each numbered version is written to its own directory and committed by writing a completion marker. Nothing
is overwritten, renamed or deleted: an interrupted write leaves earlier versions readable, and writing an
already committed version is a no-op. Concurrent writers to the same path are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quillvec.session import create_local_df
from quillvec.sources import files
from quillvec.sources.tables import write_table

_COMPLETION_MARKER = "_COMPLETE"
_VERSION_DIR_PATTERN = re.compile(r"(\d{10})-(full|changes)-[0-9a-f]+")


class Version(NamedTuple):
    """A committed version: a full snapshot if ``is_full``, otherwise a delta from the previous version."""

    number: int
    is_full: bool
    path: str


def iter_versions(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield the committed versions under ``root``, newest first."""
    for name in files.iter_names_descending(spark, f"{root}/[0-9]*"):
        match = _VERSION_DIR_PATTERN.fullmatch(name)
        if match and files.exists(spark, f"{root}/{name}/{_COMPLETION_MARKER}"):
            yield Version(int(match[1]), match[2] == "full", f"{root}/{name}")


def list_complete_version_paths(spark: SparkSession, root_glob: str) -> list[str]:
    """Return the committed version paths under all roots matching ``root_glob``, using a single listing."""
    return files.list_parent_dirs(spark, f"{root_glob}/*/{_COMPLETION_MARKER}")


def scan_versions(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read the versions at ``paths``, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def get_latest_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest committed version under ``root``, or ``None`` if there is none."""
    return next(iter_versions(spark, root), None)


@contextmanager
def new_version(
    spark: SparkSession, root: str, number: int, is_full: bool = True
) -> Iterator[str]:
    """Yield the output path for a new version, and commit it if the block exits without an error."""
    path = f"{root}/{number:010d}-{'full' if is_full else 'changes'}-{uuid.uuid4().hex[:12]}"
    yield path
    files.write_json(spark, f"{path}/{_COMPLETION_MARKER}", {})


class VersionedTable:
    """A table in which every append, upsert or replacement creates a new version.

    :param schema: the table schema as a DDL string.
    :param merge: reduces the rows of several versions to the current rows, such as the latest per
        key. If provided, :meth:`add` upserts; otherwise it appends.
    :param compact_every: the number of delta versions after which a table with ``merge`` is compacted
        into a full snapshot, which bounds the number of versions merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.compact_every = compact_every

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were before version ``before``."""
        versions = self._live_versions(before)
        df = self._scan(versions)
        return self.merge(df) if self.merge and len(versions) > 1 else df

    def read_keys(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but filter to the rows matching ``keys`` before merging."""
        df = self._scan(self._live_versions(before)).join(
            keys, keys.columns, "left_semi"
        )
        return self.merge(df) if self.merge else df

    def next_number(self) -> int:
        """Return the next version number, or 0 if no version has been committed."""
        latest = get_latest_version(self.spark, self.path)
        return latest.number + 1 if latest else 0

    def add(self, df: DataFrame, number: int) -> None:
        """Idempotently write ``df`` as version ``number``. Its rows must already be merged with each other."""
        if number < self.next_number():
            return
        versions = self._live_versions() if self.merge else []
        should_compact = len(versions) > self.compact_every
        if should_compact:
            df = self.merge(
                self._scan(versions).unionByName(df, allowMissingColumns=True)
            )
        with new_version(self.spark, self.path, number, is_full=should_compact) as path:
            write_table(df, path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new full snapshot and return it read back from storage."""
        with new_version(self.spark, self.path, self.next_number()) as path:
            return write_table(df, path)

    def _live_versions(self, before: int | None = None) -> list[Version]:
        versions = []
        for version in iter_versions(self.spark, self.path):
            if before is None or version.number < before:
                versions.append(version)
                if version.is_full:
                    break
        return versions

    def _scan(self, versions: list[Version]) -> DataFrame:
        return scan_versions(
            self.spark, [version.path for version in versions], self.schema
        )
