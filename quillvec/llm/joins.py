"""Semi and anti joins against a set of keys with minimal shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillvec.operators.sizes import fits_broadcast_join
from quillvec.session import BROADCAST_BYTES

# Size of the bitmaps produced by Spark's bitmap_construct_agg.
_BITMAP_BYTES = 4096
_BITMAP_BITS = 8 * _BITMAP_BYTES


def _flag_possible_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a ``suspect`` flag that is true for every row whose ``key`` is in ``keys``, plus some false positives.

    This is a Bloom filter with a single hash function. Its size is capped at a quarter of the broadcast
    limit regardless of the number of keys; more keys only increase the false positive rate.
    """
    n_bitmaps = max(1, BROADCAST_BYTES.get(df.sparkSession) // 4 // _BITMAP_BYTES)
    key_hash = F.xxhash64("key")
    bit_address = {
        "part": F.pmod(F.shiftright(key_hash, 32), n_bitmaps),
        "bit": F.pmod(key_hash, _BITMAP_BITS),
    }
    bitmaps = keys.withColumns(bit_address).repartition("part").groupBy("part")
    bitmaps = bitmaps.agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    is_set = F.expr(
        "getbit(int(conv(hex(substring(bitmap, int(bit DIV 8) + 1, 1)), 16, 10)), int(bit % 8)) <=> 1"
    )
    probed = df.withColumns(bit_address).join(F.broadcast(bitmaps), "part", "left")
    return probed.select(*df.columns, (F.isnotnull("key") & is_set).alias("suspect"))


def filter_by_keys(df: DataFrame, keys: DataFrame, listed: bool = True) -> DataFrame:
    """Semi join ``df`` with the single-column ``keys``, or anti join if ``listed`` is false. Nulls never match.

    The keys are broadcast if they are small enough. Otherwise a Bloom filter of bounded size rules out most rows
    without a shuffle, and only the rest are shuffled for an exact join. Both inputs are read more than once.
    """
    if fits_broadcast_join(keys):
        return df.join(
            F.broadcast(keys), keys.columns, "left_semi" if listed else "left_anti"
        ).to(df.schema)
    (key_field,) = keys.schema
    keys = keys.toDF("key").distinct()
    keyed = df.select(
        F.struct("*").alias("row"),
        F.col(key_field.name).cast(key_field.dataType).alias("key"),
    )
    keyed = _flag_possible_matches(keyed, keys)
    # Use a left join: the optimiser would push a semi or anti join below the Bloom filter and shuffle every row.
    candidates = keyed.filter("suspect").join(
        keys.withColumn("listed", F.lit(True)), "key", "left"
    )
    if listed:
        return candidates.filter("listed").select("row.*")
    return (
        candidates.filter("listed IS NULL")
        .select("row.*")
        .union(keyed.filter("NOT suspect").select("row.*"))
    )
