"""The shuffle is a permutation at any size, and shards are even, gapless and repeatable."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickerscope.llm import shards


@pytest.mark.parametrize("count", [1, 2, 3, 5, 17, 100, 1000, 5041])
def test_permutation(spark, count):
    got = [r[0] for r in spark.range(count).select(shards.permuted(F.col("id"), count, 7)).collect()]
    assert sorted(got) == list(range(count))
    assert count < 100 or sum(a < b for a, b in zip(got, got[1:])) < 0.6 * count


def test_shards(spark):
    rows = [(i, "x" * (i % 7)) for i in range(1003)] + [(None, None)] * 3 + [(5, "xxxxx")] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first = shards.deal(docs, 7, "doc_id", "text", seed=3).collect()
    again = shards.deal(docs.repartition(5), 7, "doc_id", "text", seed=3).collect()
    key = lambda r: (r["shard"], r["slot"])
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    slots = defaultdict(list)
    for row in first:
        slots[row["shard"]].append(row["slot"])
    assert len(first) == len(rows) == len(set(map(key, first)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    assert shards.deal(docs.limit(0), 7, "doc_id").count() == 0


def test_fewer_rows_than_shards(spark):
    got = shards.deal(spark.range(3), 40, "id").collect()
    assert len({r["shard"] for r in got}) == 3 and {r["slot"] for r in got} == {0}


def test_documents(spark, sf_mid):
    got = shards.document_shards(spark, sf_mid)
    assert got.count() == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    assert got.groupBy("shard").count().count() == 40
