"""Cleans a document table for training: toxic texts, near duplicates and leaked benchmark
items go, secrets are masked, and what is left is encoded as tokens.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
and read again before the next one, so that no stage repeats an earlier one's
work when executors are lost.  A NULL or empty text passes every stage, though only one of
exactly repeated rows is kept; rows may lack a doc_id or share one.  Extra columns stay until the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm import bpe, decontamination, near_duplicates, secrets, toxicity
from tickerscope.session import scratch_path

NEAR = near_duplicates.Likeness(shingle=5)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier chain takes for toxic."""
    chain = toxicity.train(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(docs, chain).where(F.col("toxic") <= toxicity.LEAST_PROBABILITY) \
        .select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, NEAR)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; texts decide, not ids."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    key = F.xxhash64("text")
    leaks = decontamination.contaminated(docs.select(key.alias("doc_id"), "text"), benchmark) \
        .select(F.col("doc_id").alias("key")).distinct()
    return docs.join(leaks, key == leaks["key"], "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of each secret; the documents stay."""
    clean = secrets.masked(F.col("text"), F.col("secrets"))
    return secrets.find_secrets(docs).withColumn("text", clean) \
        .withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long"))
                    .otherwise(F.col("n_chars"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and how many there are."""
    return bpe.encode_texts(docs, bpe.read_vocabulary()).select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
