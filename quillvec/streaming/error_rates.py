"""Daily error rates of stored classifiers, updated incrementally as labels and label corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillvec.operators.metrics import (
    OUTCOMES,
    confusion_counts,
    predictions,
    with_rates,
)
from quillvec.operators.sizes import fits_broadcast_join
from quillvec.session import checkpoint, new_shared_path
from quillvec.streaming.common import KeyedTable, start, utc_day

_RATE_KEYS = ["model_id", "day"]
# Approximate number of tags per predictions partition, so that small batches benefit from partition pruning.
_TAGS_PER_PARTITION = 250_000
_MAX_PARTITIONS = 10_000


def _compute_label_changes(latest: DataFrame, previous: DataFrame) -> DataFrame:
    """Return a changelog per tag: each newer ``judgement`` with ``sign`` 1, and any that it supersedes with -1.

    ``judgement`` is ``2 * timestamp_micros + label``, so the maximum is the latest, with ties going to label 1.
    """
    changed = latest.join(previous.toDF("tag", "earlier"), "tag", "left").filter(
        "earlier IS NULL OR judgement > earlier"
    )
    return changed.selectExpr(
        "tag", "stack(2, judgement, 1, earlier, -1) AS (judgement, sign)"
    ).dropna()


def _get_rates_table(spark: SparkSession, output_path: str) -> KeyedTable:
    schema = (
        "model_id bigint, day date, tp bigint, fp bigint, fn bigint, tn bigint, "
        "error_rate double, fpr double, fnr double"
    )
    return KeyedTable(spark, f"{output_path}/rates", schema, _RATE_KEYS)


def read_daily_rates(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the rates written by :func:`track_error_rates`, excluding days whose labels were all retracted."""
    return (
        _get_rates_table(spark, output_path)
        .read()
        .filter(F.col("error_rate").isNotNull())
    )


def track_error_rates(
    labels: DataFrame,
    vectors: DataFrame,
    classifiers: DataFrame,
    output_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily error rates, counting each valid vector once per classifier on the UTC day of its latest label.

    The vectors are scored once, and each tag's latest label is stored in a table alongside the rates. A batch
    updates only the tags whose label it changes: it retracts the previous labels from the counts and adds
    the new ones. ``vectors`` and ``classifiers`` must therefore stay the same across restarts.
    """
    spark = labels.sparkSession
    n_partitions = min(_MAX_PARTITIONS, 1 + vectors.count() // _TAGS_PER_PARTITION)
    rates_table = _get_rates_table(spark, output_path)
    predictions_path = new_shared_path(spark, "predictions")
    partition_col = F.pmod(F.hash("tag"), n_partitions).alias("folder")
    scored = predictions(vectors.select("tag", "vector"), classifiers).select(
        "tag", "model_id", "prediction", partition_col
    )
    scored.repartition("folder").write.partitionBy("folder").parquet(predictions_path)
    stored_predictions = spark.read.schema(scored.schema).parquet(predictions_path)
    labels_table = KeyedTable(
        spark, f"{output_path}/winners", "tag string, judgement bigint", ["tag"]
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        latest = checkpoint(
            batch.groupBy("tag").agg(F.max("judgement").alias("judgement"))
        )
        changelog = checkpoint(
            _compute_label_changes(
                latest, labels_table.before_batch(batch_id, latest.select("tag"))
            )
        )
        labels_table.upsert(changelog.filter("sign = 1").drop("sign"), batch_id)
        label = F.pmod("judgement", 2).cast("double")
        labelled_at = F.timestamp_micros(F.shiftright("judgement", 1))
        changelog = changelog.select(
            "tag", "sign", label.alias("label"), labelled_at.alias("labelled_at")
        )
        affected_partitions = [
            row.folder for row in changelog.select(partition_col).distinct().collect()
        ]
        pruned_predictions = stored_predictions.filter(
            F.col("folder").isin(affected_partitions)
        )
        outcomes = pruned_predictions.join(
            F.broadcast(changelog) if fits_broadcast_join(changelog) else changelog,
            "tag",
        )
        outcomes = outcomes.groupBy("model_id", utc_day("labelled_at").alias("day"))
        deltas = checkpoint(outcomes.agg(*confusion_counts("sign")))
        counts = deltas.unionByName(
            rates_table.before_batch(batch_id, deltas.select(_RATE_KEYS)).select(
                deltas.columns
            )
        )
        rates_table.upsert(
            with_rates(
                counts.groupBy(_RATE_KEYS).agg(
                    *(F.sum(name).alias(name) for name in OUTCOMES)
                )
            ),
            batch_id,
        )

    valid_labels = labels.filter("label IN (0, 1) AND labelled_at IS NOT NULL")
    encoded_labels = valid_labels.selectExpr(
        "tag", "2 * unix_micros(labelled_at) + bigint(label) AS judgement"
    )
    return start(
        encoded_labels.writeStream.foreachBatch(upsert_batch),
        checkpoint_path,
        interval,
        output_path,
    )
