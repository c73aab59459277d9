from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillvec.functions.batches import to_matrix
from quillvec.settings import WORDS_ONLY
from quillvec.training.documents import with_shard
from quillvec.training.epochs import ShardedCorpus

LOW_RATE_EPOCH_SETTINGS = replace(WORDS_ONLY, epochs=1, rate=0.001)


def get_weight_matrices(model):
    return np.array(
        [
            to_matrix(model.lexicon.head[column])
            for column in ("word_vector", "output_weights")
        ],
        float,
    )


def make_encoded_documents_df(spark, n_docs):
    return spark.range(n_docs).selectExpr(
        "xxhash64(id) AS key", "id AS tag", "id AS seed", "sequence(1, 10) AS tokens"
    )


def test_default_shards_fill_all_shuffle_partitions_without_skew(spark, configured):
    with configured({"spark.sql.shuffle.partitions": 32}):
        corpus = ShardedCorpus(
            with_shard(make_encoded_documents_df(spark, 20_000), WORDS_ONLY.shards),
            WORDS_ONLY.shards,
        )
        partition_sizes = [
            row["count"]
            for row in corpus.docs.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        WORDS_ONLY.shards >= 200
        and len(partition_sizes) >= 32
        and max(partition_sizes) < 2 * np.mean(partition_sizes)
    )
