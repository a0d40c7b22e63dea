"""Match watched companies against articles as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tickerscope.operators.mentions import company_aliases, match_mentions
from tickerscope.streaming.common import batch_writer, read_table, start_file_stream

MENTION_SCHEMA = StructType([
    StructField("Company_Name", StringType()),
    StructField("article_id", LongType()),
    StructField("in_title", BooleanType()),
    StructField("in_body", BooleanType()),
])


def start_article_mentions(spark: SparkSession, landing_dir: str, article_schema: StructType,
                           watchlist: DataFrame, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Stream landed articles through the mention join against the fixed watchlist."""
    aliases = company_aliases(watchlist).cache()

    def build(batch: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
        m = match_mentions(batch.select("article_id", "title", "body"), aliases)
        return {"mentions": m.select("Company_Name", "article_id", "in_title", "in_body")}

    return start_file_stream(spark, landing_dir, article_schema, batch_writer(out_dir, build),
                             checkpoint_dir, available_now)


def article_mentions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current mention table: one row per (company, article), repeats across batches merged."""
    rows = read_table(spark, out_dir, "mentions", MENTION_SCHEMA)
    return rows.groupBy("Company_Name", "article_id").agg(
        F.bool_or("in_title").alias("in_title"), F.bool_or("in_body").alias("in_body"))
