"""Removal of lines that many documents share, with an index that grows batch by batch.

The index is kept as sorted runs in levels.  A run holds a hash of each line,
how many documents have it and the last of them.  A new batch of documents makes
its own run, leaves out by a merge join what older runs have settled already,
and is added to the lowest level.  When a level is full, its runs are merged into
one run of the next level, so there are never many runs to look through.

Runs are bucketed by hash, hence joining or merging them moves none of their rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm import units
from tickerscope.session import scratch_path

#: White space that does not count at either end of a line.
BLANK = b" \t\n\v\f\r"
FIRST_ID = -2**63


@dataclass(frozen=True)
class Rule:
    """Lines of ``least_chars`` characters go if ``copies`` documents have them."""

    least_chars: int = 20
    copies: int = 3
    batches: int = 4
    runs_per_level: int = 2


def _line_keys(rule: Rule):
    """(place, text_key, text) -> (place, text_key, at, key) for every line that is long enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in units.slices(batch, "text", 1 << 20):
                row, at, keys = [], [], []
                for i, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                    for k, line in enumerate((text or b"").split(b"\n")):
                        line = line.strip(BLANK).lower()
                        if len(line) >= rule.least_chars and len(line.decode()) >= rule.least_chars:
                            row.append(i)
                            at.append(k)
                            keys.append(blake2b(line, digest_size=16).digest())
                row = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("place").take(row), part.column("text_key").take(row),
                     pa.array(at, pa.int32()), pa.array(keys, pa.binary())],
                    ["place", "text_key", "at", "key"])
    return run


class LineRuns:
    """Levels of sorted runs (key, n, last): a line, its documents' number and the last of them."""

    def __init__(self, spark: SparkSession, rule: Rule):
        self.spark, self.rule = spark, rule
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def _stored(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        rows.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key") \
            .option("path", scratch_path(self.spark, "line-run")).saveAsTable(name)
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # the files stay and are read by their path
        return run

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("key").agg(
            F.sum("n").alias("n"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Index a batch (place, key); all lines of a document belong to the same batch."""
        run = lines.groupBy("key").agg(F.count_distinct("place").alias("n"), F.max("place").alias("last"))
        for older in (r for level in self.levels for r in level):
            settled = older.where(F.col("n") >= self.rule.copies) \
                .select(F.col("key").alias("known"), F.col("last").alias("until"))
            run = run.join(settled, (F.col("key") == F.col("known")) & (F.col("last") <= F.col("until")),
                           "left_anti")
        self._put(self._stored(run), 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.rule.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._put(self._stored(self._merged(full)), level + 1)

    def common(self) -> DataFrame:
        """(key, last) of the lines that enough documents have."""
        runs = [r for level in self.levels for r in level]
        return self._merged(runs).where(F.col("n") >= self.rule.copies).select("key", "last")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, dropped) -> (doc_id, n_lines, n_dropped, text) without the dropped lines."""
    for batch in batches:
        for part in units.slices(batch, "text", 1 << 20):
            n_lines, n_dropped, kept = [], [], []
            for text, gone in zip(part.column("text").cast(pa.binary()).to_pylist(),
                                  part.column("dropped").to_pylist()):
                lines = (text or b"").split(b"\n")
                gone = set(gone or ())
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
                kept.append(b"\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text or b"")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])


def without_common_lines(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) for each row of ``docs`` (doc_id, text).

    A line that enough documents have stays only in the one with the largest
    doc_id; white space at its ends and the case of A-Z don't count.  A NULL or
    empty text is one empty line.  Rows with equal doc_ids count as one document,
    and so do all rows without one, which come before any other.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("place"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    path = scratch_path(spark, "lines")
    rows.select("place", "text_key", "text").mapInArrow(
        _line_keys(rule), "place long, text_key long, at int, key binary").write.parquet(path)
    lines = spark.read.parquet(path)

    # the newest documents come first: they settle most common lines, which later runs then leave out
    shares = [k / rule.batches for k in range(1, rule.batches)]
    cuts = lines.approxQuantile("place", shares, 0.01) if shares else []
    batch = reduce(lambda n, cut: n + F.when(F.col("place") <= F.lit(cut), 1).otherwise(0), cuts, F.lit(0))
    runs = LineRuns(spark, rule)
    for k in range(rule.batches):
        runs.add(lines.where(batch == k).select("place", "key"))

    dropped = lines.join(runs.common(), "key").where("place < last") \
        .groupBy("place", "text_key").agg(F.collect_set("at").alias("dropped"))
    return rows.join(dropped, ["place", "text_key"], "left").select("doc_id", "text", "dropped") \
        .mapInArrow(_cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                          "n_lines long, n_dropped long, text string")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and a digest of what is left."""
    return without_common_lines(spark.read.parquet(f"{folder}/documents.parquet")) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
