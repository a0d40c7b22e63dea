"""Build quotes and news incrementally from replies as they land.

Each micro-batch records an index row per landed reply (kind, run, key,
received_at, response_id, batch) and the rows its payload yields, tagged with
the same reply identity.  Reading applies the refresh rule: per (kind, run,
key) only the latest-received reply counts (ties: higher response_id), and a
reply landed twice counts once (its first batch), so a retry replaces the
rows of an earlier reply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, \
    StructType, TimestampType

from tickerscope.operators import replies as rp
from tickerscope.operators.ranking import top_n_per_group
from tickerscope.plans.schemas import RESPONSES_SCHEMA
from tickerscope.streaming.common import batch_writer, read_table, start_file_stream

INDEX_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("kind", StringType()),
    StructField("run_date", DateType()),
    StructField("request_key", StringType()),
    StructField("requested_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("status", StringType()),
    StructField("late", BooleanType()),
    StructField("batch_id", LongType()),
])


def _status(replies: DataFrame) -> DataFrame:
    payload = F.col("payload")
    status = F.when(F.col("kind") == rp.SYMBOL_SEARCH, rp.symbol_search_shape(payload)[0]) \
        .when(F.col("kind") == rp.DAILY_SERIES, rp.daily_series_shape(payload)[0]) \
        .when(F.col("kind") == rp.ARTICLE_SEARCH, rp.article_search_shape(payload)[0])
    late = F.col("received_at") > F.col("requested_at") + F.expr("INTERVAL 1 HOUR")
    return replies.withColumn("status", status).withColumn("late", late)


def start_reply_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Index every landed reply and keep the quotes and news it yields."""

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        distinct = batch.dropDuplicates(["response_id"]).withColumn("batch_id",
                                                                    F.lit(batch_id).cast("long"))
        ident = ["response_id", "batch_id"]
        index = _status(distinct).select(*[f.name for f in INDEX_SCHEMA.fields])
        bars = rp.series_bars(distinct.where(F.col("kind") == rp.DAILY_SERIES)) \
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        arts = rp.article_elements(distinct.where(F.col("kind") == rp.ARTICLE_SEARCH)) \
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        return {
            "index": index,
            "bars": bars.where(F.col("accepted")).select(
                *ident, "Date", F.abs("adjusted_close").alias("price"), "volume"),
            "articles": arts.select(*ident, "position", "title", "lang", "url", "date", "time",
                                    "published_at", "image", "sentiment", "shares", "wgt",
                                    "source_title", "source_rank", "source_country"),
        }

    return start_file_stream(spark, landing_dir, RESPONSES_SCHEMA, batch_writer(out_dir, build),
                             checkpoint_dir, available_now)


def reply_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every landed reply once (first batch it arrived in)."""
    idx = read_table(spark, out_dir, "index", INDEX_SCHEMA)
    return top_n_per_group(idx, ["response_id"], [F.col("batch_id").asc()], 1, "_r").drop("_r")


def counting_replies(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """(response_id, batch_id, run_date, request_key) of the replies that count."""
    idx = reply_index(spark, out_dir).where(F.col("kind") == kind)
    order = [F.col("received_at").desc(), F.col("response_id").desc()]
    chosen = top_n_per_group(idx, ["kind", "run_date", "request_key"], order, 1, "_r")
    return chosen.select("response_id", "batch_id", "run_date", "request_key")


def reply_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts of landed replies by kind, run and status."""
    idx = reply_index(spark, out_dir)
    return idx.groupBy("kind", "run_date", "status").agg(
        F.count("*").alias("n_replies"),
        F.count_distinct("request_key").alias("n_keys"),
        F.count_if("late").alias("n_late"))


def _rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    path = f"{out_dir}/{table}"
    return spark.read.parquet(path)


def streamed_quotes(spark: SparkSession, out_dir: str, symbols: DataFrame) -> DataFrame:
    """Quote rows of every run from the replies landed so far, with run_date."""
    from tickerscope.plans.quotes import valid_symbol_rows
    chosen = counting_replies(spark, out_dir, rp.DAILY_SERIES)
    bars = _rows(spark, out_dir, "bars").join(chosen, ["response_id", "batch_id"])
    rows = valid_symbol_rows(symbols)
    joined = rows.join(bars, rows["Stock_Symbol"] == bars["request_key"])
    return joined.select("run_date", "Company_Name", "Company_ID", "Stock_Symbol", "Date",
                         F.col("price").alias("Stock_price"), F.col("volume").alias("Volume"),
                         "Stock_Region", "Stock_Currency")


def streamed_news(spark: SparkSession, out_dir: str, watchlist: DataFrame) -> DataFrame:
    """Scrubbed news rows of every run from the replies landed so far, with run_date."""
    from tickerscope.plans.news import scrub_string_columns
    chosen = counting_replies(spark, out_dir, rp.ARTICLE_SEARCH)
    chosen = chosen.join(watchlist.select("Company_Name").distinct(),
                         chosen["request_key"] == F.col("Company_Name"), "left_semi")
    arts = _rows(spark, out_dir, "articles").join(chosen, ["response_id", "batch_id"])
    rows = arts.select(
        "run_date", F.col("request_key").alias("Company_Name"), F.col("title").alias("Title"),
        F.col("lang").alias("Language"), F.col("url").alias("URL"), F.col("date").alias("Date"),
        F.col("time").alias("Time"), F.col("published_at").alias("publishedAt"),
        F.col("image").alias("Image"), F.col("sentiment").alias("Sentiment"),
        F.col("shares").alias("Shares"), F.col("wgt").alias("Article_Weight"),
        F.col("source_title").alias("Source"), F.col("source_rank").alias("Source_Rank"),
        F.col("source_country").alias("Source_Location"))
    return scrub_string_columns(rows, [c for c in rows.columns if c not in (
        "run_date", "Date", "publishedAt", "Sentiment", "Article_Weight", "Source_Rank")])
