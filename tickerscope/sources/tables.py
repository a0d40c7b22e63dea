"""Access to the stored tables of a data folder.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``):
the company list, the stored company-to-ticker map, the news watchlist and
source blacklist, and what the data providers hold (security master, daily
bars, article corpus) plus the raw replies they sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerscope.session import use_utc

TABLES = ("companies", "symbols", "watchlist", "blacklist", "listings", "bars", "articles",
          "responses")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table; filters and projections reach the Parquet scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
