"""Spark session utilities for shared storage, checkpointing, size limits and parallelism."""

from __future__ import annotations

import math
import operator
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


class ConfigurableLimit(NamedTuple):
    """A size limit whose default can be overridden in the Spark session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a single collect or broadcast. Every Python worker holds its own copy.
BROADCAST_BYTES = ConfigurableLimit("spark.quillvec.broadcastBytes", 256 * 2**20)
# Join keys with more rows than this are salted across several tasks to reduce skew.
HOT_KEY_ROWS = ConfigurableLimit("spark.quillvec.hotKeyRows", 10_000)
# Frozen training aggregates a tag with up to this many tokens into one row; larger tags are streamed.
GATHERED_TOKENS = ConfigurableLimit("spark.quillvec.gatheredTokens", 50_000)
# Minimum token count for running training steps in the JVM, which is much faster after warm-up.
JVM_TOKENS = ConfigurableLimit("spark.quillvec.jvmTokens", 2**20)

_BYTES_PER_COMPUTE_TASK = 8 * 2**20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str = "quillvec", master: str | None = None, conf: dict | None = None
) -> SparkSession:
    """Get or create a Spark session with the library's default config, overridden by ``conf``."""
    session_conf = {
        # The streaming queries have no watermark, so use RocksDB to let their state grow beyond the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName(app_name).config(map=session_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    limit_arrow_batches(spark)
    return spark


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless the session already sets a byte limit.

    Spark's default of 10,000 rows per batch is far too large for long documents. Called by :func:`build_session`.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="quillvec-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory to avoid recomputation on reuse or executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Uses far less storage than :func:`checkpoint` for text."""
    path = new_shared_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that later scans do not need Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum tasks per stage: the larger of the default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def choose_task_count(df: DataFrame) -> int:
    """Choose a task count for CPU-bound work on ``df``: one per core, up to :func:`get_max_tasks` for large inputs.

    Adaptive query execution sizes partitions by bytes alone, which would leave most cores idle on such work.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    max_tasks = get_max_tasks(df.sparkSession)
    if max_tasks == n_cores:
        return n_cores
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return max(n_cores, min(max_tasks, estimated_bytes // _BYTES_PER_COMPUTE_TASK))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` without running a job. Returns a very large value if it is unknown."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def tree_merge_key(spark: SparkSession) -> Column:
    """Return a key that groups partitions for two-level tree aggregation, so no single task merges every sketch."""
    return (F.spark_partition_id() % math.isqrt(get_max_tasks(spark))).alias(
        "merge_group"
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, operator.call, actions)
