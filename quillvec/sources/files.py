"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from __future__ import annotations

import json
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists. Jobs never overwrite output, so they check this up front."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; choose a new output path")


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def iter_names_descending(spark: SparkSession, glob: str) -> Iterator[str]:
    """Iterate over the names matching a glob pattern in descending order, fetching each name lazily."""
    file_system, pattern = _resolve_hadoop_path(spark, glob)
    return (
        status.getPath().getName()
        for status in reversed(file_system.globStatus(pattern))
    )


def list_parent_dirs(spark: SparkSession, glob: str) -> list[str]:
    """Return the parent directory of each file matching a glob pattern."""
    file_system, pattern = _resolve_hadoop_path(spark, glob)
    return [
        status.getPath().getParent().toString()
        for status in file_system.globStatus(pattern)
    ]


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
