"""Run negative sampling on large corpora as a ``mapPartitions`` function in the executor JVMs.

Steps are sequential and take only a few thousand multiplications each, so call overhead dominates in NumPy.
The sources in ``java`` run them as plain loops, on the same rows and with the same random draws. They are built with
the Janino compiler bundled with Spark and added to the session as a jar, so nothing has to be installed on any node.
"""

from __future__ import annotations

import tempfile
import threading
import zipfile
from collections.abc import Sequence
from functools import lru_cache
from importlib import resources
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

from py4j.java_gateway import JavaObject
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quillvec.functions.batches import to_matrix
from quillvec.functions.matrices import row_ranges
from quillvec.operators.noise import NoiseTable
from quillvec.operators.side_table import SideTable
from quillvec.settings import ModelSettings, TrainingSettings

_LOCK = threading.Lock()
_SESSIONS_WITH_JAR: WeakSet[SparkSession] = WeakSet()
_HEAD_BROADCASTS: WeakKeyDictionary[SideTable, dict[str, JavaObject]] = (
    WeakKeyDictionary()
)


@lru_cache(maxsize=1)
def _get_jar_uri(context: SparkContext) -> str:
    """Compile the Java sources and return the jar's URI. Spark removes the jar's directory on shutdown."""
    jvm = context._jvm
    source_dir = resources.files("quillvec.training").joinpath("java")
    janino = jvm.org.codehaus.janino
    resource_package = jvm.org.codehaus.commons.compiler.util.resource
    sources = {
        source.name: source.read_text("utf-8")
        for source in source_dir.iterdir()
        if source.name.endswith(".java")
    }
    compilation_units = context._gateway.new_array(
        resource_package.Resource, len(sources)
    )
    classes = jvm.java.util.HashMap()
    for index, (name, text) in enumerate(sources.items()):
        compilation_units[index] = resource_package.StringResource(name, text)
    compiler = janino.Compiler()
    compiler.setIClassLoader(
        janino.ClassLoaderIClassLoader(context._jsc.getClass().getClassLoader())
    )
    compiler.setClassFileCreator(resource_package.MapResourceCreator(classes))
    compiler.setDebugLines(True)
    compiler.setDebugSource(True)
    compiler.compile(compilation_units)
    path = Path(
        tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), "quillvec-training.jar"
    )
    with zipfile.ZipFile(path, "w") as jar:
        for name, bytecode in classes.items():
            jar.writestr(name, bytecode)
    return path.as_uri()


def _create_jvm_pass(spark: SparkSession) -> JavaObject:
    with _LOCK:
        if spark not in _SESSIONS_WITH_JAR:
            spark.sql(f"ADD JAR '{_get_jar_uri(spark.sparkContext)}'")
            _SESSIONS_WITH_JAR.add(spark)
    return (
        spark._jsparkSession.sharedState()
        .jarClassLoader()
        .loadClass("quillvec.Pass")
        .newInstance()
    )


def _broadcast_head(
    jvm_pass: JavaObject, weights: SideTable, vector_size: int
) -> dict[str, JavaObject]:
    """Broadcast each matrix in the head. Data is sent to the JVM in blocks, since Py4J calls copy their arguments."""
    context = weights.spark.sparkContext
    head = weights.head

    def broadcast_matrix(name: str) -> JavaObject:
        matrix = to_matrix(head[name]).reshape(len(head), vector_size)
        blocks = context._jvm.java.util.ArrayList()
        for row_range in row_ranges(*matrix.shape):
            blocks.add(matrix[row_range].astype("<f4").tobytes())
        return jvm_pass.share(context._jsc, blocks, *matrix.shape)

    if weights not in _HEAD_BROADCASTS:
        _HEAD_BROADCASTS[weights] = {
            name: broadcast_matrix(name) for name in head.schema.names if name != "rank"
        }
    return _HEAD_BROADCASTS[weights]


def release(weights: SideTable) -> None:
    """Unpersist the executors' copies of the weights. A task that is rerun fetches them again."""
    for broadcast in _HEAD_BROADCASTS.pop(weights, {}).values():
        broadcast.unpersist()


def train(
    rows: DataFrame,
    weights: SideTable,
    noise_table: NoiseTable,
    shape: ModelSettings,
    settings: TrainingSettings,
    keep: Sequence[str],
    schema: StructType,
    **task_options: int | bool,
) -> DataFrame:
    """Stream each partition of ``rows`` through training.

    :param rows: input rows, in the format :meth:`SideTable.map_groups` expects.
    :param schema: the output schema: the ``keep`` columns, the trained tag columns, and any ``rank`` and delta columns.
    :param task_options: ``learn_hidden``, which selects ``ShardTask`` over ``FrozenTask``, plus that task's options.
    """
    spark = rows.sparkSession
    jvm_pass = _create_jvm_pass(rows.sparkSession)
    matrices = _broadcast_head(jvm_pass, weights, shape.vector_size)
    noise_arrays = {
        name: getattr(noise_table, name).astype("<i8").tobytes()
        for name in ("first_ranks", "starts", "widths")
    }
    common_options = {
        "columns": rows.columns,
        "kept": [rows.columns.index(name) for name in keep],
        "n_results": len(schema),
        "matrices": list(matrices),
        "vector_size": shape.vector_size,
        "n_noise": shape.n_noise,
        "window_size": shape.window_size,
        "rates": [
            float(settings.rate_in(epoch))
            for epoch in range(max(settings.epochs, task_options.get("epoch", 0) + 1))
        ],
        "learn_words": bool(settings.learn_words),
        "exclusive_noise": bool(settings.exclusive_noise),
    }
    sql = spark._jvm.org.apache.spark.sql
    encoder = sql.Encoders.row(sql.types.DataType.fromJson(schema.toNullable().json()))
    return DataFrame(
        rows._jdf.mapPartitions(
            jvm_pass.configure(common_options | matrices | noise_arrays | task_options),
            encoder,
        ),
        spark,
    )
