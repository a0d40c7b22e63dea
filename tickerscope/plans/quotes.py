"""Quote refresh: stored tickers to clean daily adjusted prices and volumes.

From the provider-side history (latest corrected version of each bar, the
100 most recent per ticker) or from landed daily-series replies (each bar
parsed on its own, bad bars rejected one by one).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.functions.text import is_valid_key, percent_encode
from tickerscope.operators import history
from tickerscope.operators import replies as rp
from tickerscope.operators.ranking import latest_versions_top_n
from tickerscope.plans.schemas import QUOTE_HISTORY_SCHEMA

#: Bars kept per ticker ("compact" history).
COMPACT_BARS = 100
DEFAULT_RUN = dt.date(2024, 3, 1)
QUOTE_RUNS = (dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1))

QUOTE_COLUMNS = ("Company_Name", "Company_ID", "Stock_Symbol", "Date", "Stock_price", "Volume",
                 "Stock_Region", "Stock_Currency")
QUOTE_KEY = ("Company_Name", "Company_ID", "Stock_Symbol", "Stock_Region", "Stock_Currency", "Date")
BAR_VALUES = ("open", "high", "low", "close", "adjusted_close", "volume", "dividend_amount",
              "split_coefficient")


def valid_symbol_rows(symbols: DataFrame) -> DataFrame:
    """Distinct stored map rows whose ticker is usable (exact test; 'NA' is valid)."""
    return symbols.where(is_valid_key("Stock_Symbol")).distinct()



def latest_bars(bars: DataFrame, n: int | None = COMPACT_BARS,
                values=("close", "adjusted_close", "volume")) -> DataFrame:
    """Corrected bars ranked per ticker, newest first; bar_rank 1..n (``None``: all).

    Only ``values`` (and the keys) are read from the scan.
    """
    cols = ["Stock_Symbol", "Date", "updated_at", *values]
    out = latest_versions_top_n(bars.select(*cols), "Stock_Symbol", "Date", "updated_at", n)
    return out.withColumnRenamed("item_rank", "bar_rank")


def latest_bars_per_ticker(bars: DataFrame, n: int = COMPACT_BARS) -> DataFrame:
    return latest_bars(bars, n).select("Stock_Symbol", "Date", F.col("bar_rank").cast("int"),
                                       "close", "adjusted_close", "volume", "updated_at")


def refresh_quotes_from_bars(symbols: DataFrame, bars: DataFrame,
                             n: int | None = COMPACT_BARS) -> DataFrame:
    """Quotes snapshot from the provider history; prices made positive.

    Bars are ranked before they meet the stored map, so that each ticker is
    down to its newest days when rows are joined, however long its history;
    ``n=None`` takes the whole history.
    Bars with NULL adjusted close or volume are rejected.
    """
    rows = valid_symbol_rows(symbols)
    kept = latest_bars(bars, n, values=("adjusted_close", "volume")) \
        .where(F.col("adjusted_close").isNotNull() & F.col("volume").isNotNull())
    joined = rows.join(kept.select("Stock_Symbol", "Date", "adjusted_close", "volume"),
                       "Stock_Symbol")
    return joined.select("Company_Name", "Company_ID", "Stock_Symbol", "Date",
                         F.abs("adjusted_close").alias("Stock_price"),
                         F.col("volume").alias("Volume"), "Stock_Region", "Stock_Currency")


def quotes_of_map(stored_map: DataFrame, bars: DataFrame) -> DataFrame:
    """Quotes snapshot for a freshly resolved map, whose rows may differ in the listing's name only."""
    return refresh_quotes_from_bars(stored_map.drop("Stock_Name"), bars)


def daily_series_requests(symbols: DataFrame) -> DataFrame:
    """Request manifest: one compact daily-series query per distinct valid ticker."""
    valid = symbols.where(is_valid_key("Stock_Symbol"))
    per = valid.groupBy("Stock_Symbol").agg(F.count_distinct("Company_ID").alias("n_companies"))
    query = F.concat(F.lit("function=TIME_SERIES_DAILY_ADJUSTED&symbol="),
                     percent_encode(F.col("Stock_Symbol")), F.lit("&outputsize=compact"))
    return per.select("Stock_Symbol", query.alias("query"), "n_companies")


def daily_series_rows(responses: DataFrame) -> DataFrame:
    """Every entry of every chosen daily-series reply of every run."""
    chosen = rp.chosen_replies(responses, rp.DAILY_SERIES)
    return rp.series_bars(chosen).select("run_date", "request_key", "Date",
                                         "adjusted_close_text", "volume_text", "adjusted_close",
                                         "volume")


def accepted_series_bars(responses: DataFrame, run_date=None) -> DataFrame:
    """(run_date, request_key, Date, price, volume) of accepted bars of chosen replies."""
    chosen = rp.chosen_replies(responses, rp.DAILY_SERIES, run_date)
    bars = rp.series_bars(chosen).where(F.col("accepted"))
    return bars.select("run_date", "request_key", "Date",
                       F.abs("adjusted_close").alias("price"), F.col("volume"))


def refresh_quotes_from_replies(symbols: DataFrame, responses: DataFrame,
                                run_date=DEFAULT_RUN) -> DataFrame:
    """Quotes snapshot of one run from landed daily-series replies."""
    bars = accepted_series_bars(responses, run_date)
    rows = valid_symbol_rows(symbols)
    joined = rows.join(bars, rows["Stock_Symbol"] == bars["request_key"])
    return joined.select("Company_Name", "Company_ID", "Stock_Symbol", "Date",
                         F.col("price").alias("Stock_price"), F.col("volume").alias("Volume"),
                         "Stock_Region", "Stock_Currency")


def refresh_quotes_by_run(symbols: DataFrame, responses: DataFrame, runs=None) -> DataFrame:
    """refresh_quotes_from_replies for several runs in one pass, with ``run_date``.

    Replies are chosen per (run, ticker) in a single shuffle, so each reply is
    parsed once however many runs are refreshed.
    """
    bars = accepted_series_bars(responses)
    if runs is not None:
        bars = bars.where(F.col("run_date").isin([F.lit(r).cast("date") for r in runs]))
    rows = valid_symbol_rows(symbols)
    joined = rows.join(bars, rows["Stock_Symbol"] == bars["request_key"])
    return joined.select("run_date", "Company_Name", "Company_ID", "Stock_Symbol", "Date",
                         F.col("price").alias("Stock_price"), F.col("volume").alias("Volume"),
                         "Stock_Region", "Stock_Currency")


def load_quote_run(spark: SparkSession, table_dir: str, rows: DataFrame, run=None) -> None:
    """Merge quote rows into the stored history; without a ``run`` they are a backfill, which any
    run's rows replace.  Map rows that differ in names only count once."""
    batch = rows.select(*QUOTE_COLUMNS).dropDuplicates(list(QUOTE_KEY)) \
        .withColumn("last_run", F.lit(run).cast("date"))
    history.apply_run(spark, table_dir, batch, QUOTE_KEY, "Date", "last_run")


def read_quote_history(spark: SparkSession, table_dir: str) -> DataFrame:
    return history.read_history(spark, table_dir, QUOTE_HISTORY_SCHEMA)


def quote_refresh_report(symbols: DataFrame, responses: DataFrame,
                         run_date=DEFAULT_RUN) -> DataFrame:
    """Per distinct ticker of the map (NULL as one key): reply status and bar counts."""
    tickers = symbols.select("Stock_Symbol").distinct()
    per_reply = rp.chosen_counts(responses, rp.DAILY_SERIES, run_date) \
        .select("request_key", "status", F.col("n_rows").alias("n_bars"),
                F.col("n_rejected").alias("n_rej"))
    joined = tickers.join(per_reply, tickers["Stock_Symbol"] == per_reply["request_key"], "left")
    status = F.when(~is_valid_key("Stock_Symbol"), "skipped") \
        .when(F.col("status").isNull(), "no_response").otherwise(F.col("status"))
    ok = status == "ok"
    return joined.select(
        "Stock_Symbol", status.alias("status"),
        F.when(ok, F.coalesce("n_bars", F.lit(0))).otherwise(0).cast("bigint").alias("n_bars"),
        F.when(ok, F.coalesce("n_rej", F.lit(0))).otherwise(0).cast("bigint").alias("n_rejected"))


def rejected_reply_elements(responses: DataFrame) -> DataFrame:
    """Bad single elements of usable symbol and price replies (chosen replies only)."""
    sym = rp.chosen_replies(responses, rp.SYMBOL_SEARCH)
    cand = rp.symbol_candidates(sym).where(~F.col("score_text").rlike(
        r"^[+-]?[0-9]+(\.[0-9]+)?$") | F.col("score_text").isNull())
    sym_rej = cand.select(F.lit(rp.SYMBOL_SEARCH).alias("kind"), "run_date", "request_key",
                          F.col("position").cast("string").alias("element"),
                          F.lit(rp.MATCH_SCORE).alias("field"),
                          F.col("score_text").alias("raw_value"))
    ser = rp.chosen_replies(responses, rp.DAILY_SERIES)
    bars = rp.series_bars(ser).where(~F.col("accepted"))
    bar_rej = bars.select(F.lit(rp.DAILY_SERIES).alias("kind"), "run_date", "request_key",
                          F.col("date_key").alias("element"), F.col("reject_field").alias("field"),
                          "raw_value")
    return sym_rej.unionByName(bar_rej)


def series_revisions(responses: DataFrame) -> DataFrame:
    """Ticker-days whose accepted price or volume differs between the first and last run."""
    bars = accepted_series_bars(responses)
    per = bars.groupBy("request_key", "Date").agg(
        F.count("*").alias("n_runs"),
        F.min(F.struct("run_date", "price", "volume")).alias("first"),
        F.max(F.struct("run_date", "price", "volume")).alias("last"))
    differs = ~F.col("first.price").eqNullSafe(F.col("last.price")) | \
        ~F.col("first.volume").eqNullSafe(F.col("last.volume"))
    return per.where((F.col("n_runs") >= 2) & differs).select(
        "request_key", "Date", F.col("n_runs").cast("bigint"),
        F.col("first.run_date").alias("first_run"), F.col("last.run_date").alias("last_run"),
        F.col("first.price").alias("first_price"), F.col("last.price").alias("last_price"),
        F.col("first.volume").alias("first_volume"), F.col("last.volume").alias("last_volume"))


def bar_corrections(bars: DataFrame) -> DataFrame:
    """Ticker-days with more than one version, with first and kept adjusted close."""
    versions = bars.select("Stock_Symbol", "Date", "updated_at", "adjusted_close") \
        .dropDuplicates(["Stock_Symbol", "Date", "updated_at"])
    per = versions.groupBy("Stock_Symbol", "Date").agg(
        F.count("*").alias("n_versions"),
        F.min(F.struct("updated_at", "adjusted_close")).alias("first"),
        F.max(F.struct("updated_at", "adjusted_close")).alias("kept"))
    return per.where(F.col("n_versions") >= 2).select(
        "Stock_Symbol", "Date", F.col("n_versions").cast("bigint"),
        F.col("first.adjusted_close").alias("first_adjusted_close"),
        F.col("kept.adjusted_close").alias("kept_adjusted_close"),
        F.col("kept.updated_at").alias("kept_updated_at"))
