"""Importance resampling: draw documents that look like a target set.

Documents and target texts are described by how often each hashed word n-gram
occurs in them.  An n-gram's gain is the logarithm of how much more frequent its
bucket is in the target; a document weighs the mean gain of its n-grams.  Random
noise of the Gumbel kind, made from a seed and the document's id, turns the
highest scores into a draw without replacement in proportion to the weights.

Each text is scanned once.  Its separators are collapsed to single blanks, so
that every n-gram is one unbroken span, and an overlapping regex search yields
the spans of all sizes, whose checksums give the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.llm import units
from tickerscope.session import scratch_path

#: Letters A-Z count as a-z; digits and all bytes beyond ASCII are kept, anything else separates.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
              for b in range(256))
BLANKS = regex.compile(b"  +")


@dataclass(frozen=True)
class Draw:
    """N-grams of ``shortest`` to ``longest`` words fall into ``buckets``; of the documents with
    ``least_words`` words, ``percent`` in a hundred are drawn."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000
    percent: int = 10
    least_words: int = 20
    seed: int = 2024


def _spans(rule: Draw) -> list[regex.Pattern]:
    """One pattern for each n-gram size; a blank stands before each word of the text."""
    return [regex.compile(rb"(?<= )[^ ]++(?: [^ ]++){%d}" % (size - 1))
            for size in range(rule.shortest, rule.longest + 1)]


def _scan(rule: Draw):
    """(doc_id, text) -> (doc_id, n_words, buckets): the bucket of each n-gram, repeats included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = _spans(rule)
        for batch in batches:
            for part in units.slices(batch, "text", 1 << 20):
                words, found, ends = [], [], [0]
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    flat = BLANKS.sub(b" ", b" " + (text or b"").translate(PLAIN)).rstrip()
                    words.append(flat.count(b" "))
                    for pattern in patterns:
                        found += [crc32(span[0]) for span in pattern.finditer(flat, overlapped=True)]
                    ends.append(len(found))
                buckets = (np.array(found, dtype=np.uint32) % rule.buckets).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets))],
                    ["doc_id", "n_words", "buckets"])
    return run


def scanned(texts: DataFrame, rule: Draw) -> DataFrame:
    """(doc_id, n_words, buckets) of ``texts`` (doc_id, text), stored so that each is scanned once."""
    path = scratch_path(texts.sparkSession, "ngrams")
    texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(_scan(rule), "doc_id long, n_words long, buckets array<int>").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def bucket_gains(raw: DataFrame, target: DataFrame, rule: Draw) -> np.ndarray:
    """The gain of each bucket: a thousand times the logarithm of how much more frequent it is in
    ``target``, rounded down; each count is raised by one."""
    def counts(scan: DataFrame) -> np.ndarray:
        out = np.zeros(rule.buckets)
        # as many rows as there are buckets, whatever the input
        for bucket, n in scan.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
            out[bucket] = n
        return out

    s, t = counts(raw), counts(target)
    odds = (t + 1) * (s.sum() + rule.buckets) / ((s + 1) * (t.sum() + rule.buckets))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def _weigh(gains: np.ndarray):
    """(doc_id, n_words, buckets) -> (doc_id, n_words, n_features, weight)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            ends = lists.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(gains[lists.values.to_numpy()])])
            size = np.diff(ends).astype(np.int64)
            weight = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(size, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(size), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])
    return run


def importance_draw(docs: DataFrame, target: DataFrame, rule: Draw = Draw()) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each row of ``docs`` (doc_id, text).

    ``target`` holds the texts to resemble (text).  ``rank`` counts the drawn
    documents from 1 on, highest score first, ties by smaller doc_id; the others
    have none.  A NULL or empty text has no n-grams and weight 0.  A NULL doc_id
    comes last among equal scores; repeated rows are ranked one by one.
    """
    scans = scanned(docs, rule)
    target = scanned(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), rule)
    gains = bucket_gains(scans, target, rule)
    digits = F.sha2(F.concat(F.lit(f"{rule.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    path = scratch_path(docs.sparkSession, "scores")
    scans.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long") \
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))) \
        .write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)

    # scores are whole numbers in a narrow range, so counting each of them places every document
    # without sorting all of them in one task
    able = F.col("n_words") >= rule.least_words
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    places = counts.select(
        "score", F.lit(True).alias("able"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(Window.partitionBy()) * rule.percent / 100).alias("drawn")) \
        .where("before < drawn")
    placed = scored.withColumn("able", able).join(F.broadcast(places), ["score", "able"], "left")
    out = ["doc_id", "n_features", "weight", "score"]
    within = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    place = F.col("before") + F.row_number().over(within)
    ranked = placed.where("before IS NOT NULL") \
        .select(*out, F.when(place <= F.col("drawn"), place).cast("long").alias("rank"))
    return ranked.union(placed.where("before IS NULL").select(*out, F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by likeness to the benchmark texts, and the tenth that is drawn."""
    return importance_draw(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
