"""News refresh from landed article-search replies, and the lasting news history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.functions.text import is_valid_key
from tickerscope.operators import merge
from tickerscope.operators import replies as rp
from tickerscope.plans.news import scrub_string_columns
from tickerscope.session import checkpoint_root

DEFAULT_RUN = dt.date(2024, 3, 1)
NEWS_RUNS = (dt.date(2024, 2, 29), dt.date(2024, 3, 1))

REPLY_ROW_COLUMNS = ("run_date", "request_key", "position", "uri", "title", "body", "lang", "url",
                     "image", "date", "published_at", "sentiment", "wgt", "source_title",
                     "source_rank", "source_country")


def article_reply_rows(responses: DataFrame) -> DataFrame:
    """Every object element of every chosen article-search reply, unscrubbed."""
    chosen = rp.chosen_replies(responses, rp.ARTICLE_SEARCH)
    return rp.article_elements(chosen).select(*REPLY_ROW_COLUMNS)


def _watched_names(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("Company_Name").distinct()


def news_rows_from_replies(watchlist: DataFrame, responses: DataFrame,
                           run_date=DEFAULT_RUN) -> DataFrame:
    """The 14 news columns (plus run_date) from one run's chosen replies, unscrubbed."""
    chosen = rp.chosen_replies(responses, rp.ARTICLE_SEARCH, run_date)
    chosen = chosen.join(_watched_names(watchlist),
                         chosen["request_key"] == F.col("Company_Name"), "left_semi")
    el = rp.article_elements(chosen)
    return el.select(
        "run_date",
        F.col("request_key").alias("Company_Name"),
        F.col("title").alias("Title"),
        F.col("lang").alias("Language"),
        F.col("url").alias("URL"),
        F.col("date").alias("Date"),
        F.col("time").alias("Time"),
        F.col("published_at").alias("publishedAt"),
        F.col("image").alias("Image"),
        F.col("sentiment").alias("Sentiment"),
        F.col("shares").alias("Shares"),
        F.col("wgt").alias("Article_Weight"),
        F.col("source_title").alias("Source"),
        F.col("source_rank").alias("Source_Rank"),
        F.col("source_country").alias("Source_Location"),
    )


def refresh_news_from_replies(watchlist: DataFrame, responses: DataFrame,
                              run_date=DEFAULT_RUN) -> DataFrame:
    """The scrubbed 14-column news snapshot of one run's replies."""
    rows = news_rows_from_replies(watchlist, responses, run_date).drop("run_date")
    return scrub_string_columns(rows)


def news_refresh_report(watchlist: DataFrame, responses: DataFrame,
                        run_date=DEFAULT_RUN) -> DataFrame:
    """Per watched company: reply status and usable/rejected element counts."""
    names = _watched_names(watchlist)
    counts = rp.chosen_counts(responses, rp.ARTICLE_SEARCH, run_date)
    joined = names.join(counts, names["Company_Name"] == counts["request_key"], "left")
    status = F.when(~is_valid_key("Company_Name"), "skipped") \
        .when(F.col("status").isNull(), "no_response").otherwise(F.col("status"))
    ok = status == "ok"
    return joined.select(
        "Company_Name", status.alias("status"),
        F.when(ok, F.col("n_rows")).otherwise(0).cast("bigint").alias("n_rows"),
        F.when(ok, F.col("n_rejected")).otherwise(0).cast("bigint").alias("n_rejected"))


HISTORY_KEY = ("Company_Name", "uri")


def news_history_by_run(watchlist: DataFrame, responses: DataFrame, runs=None) -> DataFrame:
    """(run_date, Company_Name, uri, ...) rows of the chosen replies of ``runs``.

    Within a reply the later element of a repeated uri wins.  All runs are
    chosen and parsed in one pass.
    """
    chosen = rp.chosen_replies(responses, rp.ARTICLE_SEARCH)
    if runs is not None:
        chosen = chosen.where(F.col("run_date").isin([F.lit(r).cast("date") for r in runs]))
    chosen = chosen.join(_watched_names(watchlist),
                         chosen["request_key"] == F.col("Company_Name"), "left_semi")
    el = rp.article_elements(chosen).where(F.col("uri").isNotNull())
    last = el.groupBy("run_date", "request_key", "uri").agg(
        F.max(F.struct("position", "title", "date", "source_title")).alias("e"))
    return last.select("run_date", F.col("request_key").alias("Company_Name"), "uri",
                       F.col("e.title").alias("title"), F.col("e.date").alias("date"),
                       F.col("e.source_title").alias("source_title"))



def merge_news_batch(spark: SparkSession, table_dir: str, batch: DataFrame, run_date) -> str:
    """Upsert one run into the stored history, keeping each key's first run."""
    run = F.lit(run_date).cast("date")
    updates = batch.withColumn("first_run", run).withColumn("last_run", run)
    return merge.upsert(spark, table_dir, updates, HISTORY_KEY, "last_run", "first_run")


def merge_news_history(spark: SparkSession, watchlist: DataFrame, responses: DataFrame,
                       table_dir: str, runs=NEWS_RUNS) -> DataFrame:
    """Apply the runs in order to the stored history and return its final rows.

    The replies of all runs are parsed once (checkpointed), then applied run by run.
    """
    checkpoint_root(spark)
    by_run = news_history_by_run(watchlist, responses, runs).checkpoint()
    for run in runs:
        batch = by_run.where(F.col("run_date") == F.lit(run).cast("date")).drop("run_date")
        merge_news_batch(spark, table_dir, batch, run)
    return merge.read_latest(spark, table_dir).select(
        "Company_Name", "uri", "title", "date", "source_title", "first_run", "last_run")
