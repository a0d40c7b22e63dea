"""A reproducible shuffle of all rows into shards of equal row counts.

Every row gets a global number, and a Feistel network permutes the numbers.
From the permuted number the shard and the slot within it follow by arithmetic,
so a reader can compute where row ``n`` lies, and the same seed gives the same
order on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Hash buckets in which rows are numbered; their sizes alone are summed up in one place.
BUCKETS = 8192
ROUNDS = 6
MOST_STEPS = 64


def permuted(number: Column, count: int, seed: int = 0) -> Column:
    """The place of ``number`` (0 to ``count`` - 1) in a shuffle of all of them.

    The network permutes the numbers below side * side.  Where it leaves the
    range it is applied again (cycle walking) until it comes back.
    """
    side = max(1, math.isqrt(max(count, 1) - 1) + 1)

    def network(x: Column) -> Column:
        halves = F.struct((x / side).cast("long").alias("a"), (x % side).alias("b"))
        halves = F.aggregate(
            F.array(*[F.lit(r) for r in range(ROUNDS)]), halves,
            lambda h, r: F.struct(
                h["b"].alias("a"),
                ((h["a"] + F.pmod(F.xxhash64(h["b"], r, F.lit(seed)), F.lit(side))) % side)
                .alias("b")),
            lambda h: h["a"] * side + h["b"])
        return halves

    # no walk is longer than the number of places outside, and each step leaves
    # the range with a chance of at most 2 / side
    steps = min(side * side - count, MOST_STEPS)
    first = network(number)
    if steps <= 0:
        return first
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), first,
                         lambda x, _: F.when(x < count, x).otherwise(network(x)))
    return F.when(first < count, first).otherwise(walked)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``row_number`` from 0 without a gap, by the values of ``order`` alone.

    Rows are numbered within hash buckets, and each bucket starts where the
    buckets before it end; rows equal in all of ``order`` may change places.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)))
    sizes = rows.groupBy("bucket").count()
    starts = sizes.select("bucket", (F.sum("count").over(Window.orderBy("bucket"))
                                     - F.col("count")).alias("start"))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy(*order))
    return rows.withColumn("within", within).join(F.broadcast(starts), "bucket") \
        .withColumn("row_number", F.col("start") + F.col("within") - 1) \
        .drop("bucket", "within", "start")


def deal(rows: DataFrame, shards: int, *order: str, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Shard sizes differ by one row at most.  ``order`` names columns that tell
    the rows apart; NULLs are values like any other.  No rows give no rows.
    """
    count = rows.count()
    place = permuted(F.col("row_number"), count, seed)
    return numbered(rows, *order).withColumn("place", place) \
        .withColumn("shard", (F.col("place") % shards).cast("int")) \
        .withColumn("slot", F.floor(F.col("place") / shards).cast("long")) \
        .drop("place", "row_number")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return deal(rows, 40, "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
