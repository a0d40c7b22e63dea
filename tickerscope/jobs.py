"""Runnable jobs: each takes (spark, data folder) and returns its result DataFrame.

The data folder holds the stored tables (see :mod:`tickerscope.sources.tables`).
Jobs that publish a snapshot take the folder that keeps it (``snapshot``): each
refresh replaces what the folder held, and exports serve what it holds.  Without
one they use a fresh folder below ``spark.checkpoint.dir``, as histories do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.operators import replies as rp
from tickerscope.operators import merge
from tickerscope.plans import mentions, news, news_replies, quotes, refresh_runs, symbols, validation
from tickerscope.plans.schemas import NEWS_SCHEMA, QUOTES_SCHEMA
from tickerscope.session import checkpoint_root, scratch_path
from tickerscope.sources import csv_files
from tickerscope.sources.tables import Tables

def _materialized(df: DataFrame) -> DataFrame:
    """Compute once into the shared checkpoint folder: the snapshot write and the
    returned rows then read the same result instead of recomputing it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _new_version(spark: SparkSession, snapshot: str | None, name: str) -> str:
    """Where the next version of a stored snapshot goes."""
    return merge.next_path(spark, snapshot or scratch_path(spark, name))


def _stored(spark: SparkSession, snapshot: str, what: str) -> str:
    path = merge.latest_path(spark, snapshot)
    if path is None:
        raise LookupError(f"{what}: not found (nothing stored)")
    return path


# ----------------------------------------------------------------------------- news search


def watchlist_news_top100(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news.watchlist_news_top100(t.watchlist, t.blacklist, t.articles)


def news_without_duplicates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news.news_without_duplicates(t.watchlist, t.blacklist, t.articles)


def news_from_top_sources(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news.news_from_top_sources(t.watchlist, t.blacklist, t.articles)


def article_previews(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news.article_previews(t.watchlist, t.blacklist, t.articles)


def recent_eligible_articles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news.recent_eligible_articles(t.articles, t.blacklist)


def blacklist_uri_list(spark: SparkSession, base: str) -> DataFrame:
    return news.blacklist_uri_list(Tables(spark, base).blacklist)


def news_count_per_company(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news.news_count_per_company(t.watchlist, t.blacklist, t.articles)


def daily_mention_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news.daily_mention_counts(t.watchlist, t.blacklist, t.articles)


def silent_watchlist_companies(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news.silent_watchlist_companies(t.watchlist, t.blacklist, t.articles)


def blacklisted_source_hits(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news.blacklisted_source_hits(t.blacklist, t.articles, t.watchlist)


def copied_event_news(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news.copied_event_news(t.watchlist, t.blacklist, t.articles)


def news_refresh_diff(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news.news_refresh_diff(t.watchlist, t.blacklist, t.articles)


def article_originals(spark: SparkSession, base: str) -> DataFrame:
    return news.article_originals(Tables(spark, base).articles)


def refresh_news_from_articles(spark: SparkSession, base: str,
                               snapshot: str | None = None) -> DataFrame:
    """Build the news snapshot from the corpus and replace the stored CSV with it."""
    t = Tables(spark, base)
    rows = _materialized(news.refresh_news_from_articles(t.watchlist, t.blacklist, t.articles))
    write_news_snapshot(rows, _new_version(spark, snapshot, "news-snapshot"))
    return rows


def write_news_snapshot(rows: DataFrame, path: str) -> None:
    """The comma news snapshot: header, NULL as an empty cell, shortest sentiment text."""
    from tickerscope.functions.numeric import shortest_decimal_text
    out = rows.withColumn("Sentiment", shortest_decimal_text("Sentiment"))
    csv_files.write_csv(out, path, sep=",", null_text="")


def news_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    """Exact lines of the written news snapshot."""
    t = Tables(spark, base)
    rows = news.refresh_news_from_articles(t.watchlist, t.blacklist, t.articles)
    path = scratch_path(spark, "news-snapshot")
    write_news_snapshot(rows, path)
    return csv_files.read_lines(spark, path, ",".join(news.NEWS_COLUMNS))


def export_news_json(spark: SparkSession, base: str, snapshot: str | None = None) -> DataFrame:
    """Serve the stored news snapshot as JSON records; an empty or absent one is not found.

    Without a ``snapshot`` folder the snapshot is built and stored first.
    """
    if snapshot is None:
        snapshot = scratch_path(spark, "news-snapshot")
        t = Tables(spark, base)
        rows = news.refresh_news_from_articles(t.watchlist, t.blacklist, t.articles)
        with suppress(csv_files.EmptySnapshotError):
            write_news_snapshot(rows, merge.next_path(spark, snapshot))
    stored = csv_files.read_csv(spark, _stored(spark, snapshot, "news snapshot"), NEWS_SCHEMA,
                                sep=",", null_text="")
    return csv_files.to_json_records(csv_files.require_rows(stored, "news snapshot"))


# ----------------------------------------------------------------------------- mentions


def company_alias_list(spark: SparkSession, base: str) -> DataFrame:
    return mentions.company_alias_list(Tables(spark, base).watchlist)


def company_mentions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mentions.company_mentions(t.watchlist, t.articles)


def company_co_mentions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mentions.company_co_mentions(t.watchlist, t.articles)


def approx_mention_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mentions.approx_mention_counts(t.watchlist, t.articles)


def news_search_requests(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mentions.news_search_requests(t.watchlist, t.blacklist)


def company_market_snapshot(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mentions.company_market_snapshot(t.symbols, t.bars, t.watchlist, t.blacklist,
                                            t.articles)


def alias_groups(spark: SparkSession, base: str) -> DataFrame:
    return validation.alias_groups(Tables(spark, base).watchlist)


# ----------------------------------------------------------------------------- news replies


def article_reply_rows(spark: SparkSession, base: str) -> DataFrame:
    return news_replies.article_reply_rows(Tables(spark, base).responses)


def refresh_news_from_replies(spark: SparkSession, base: str,
                              snapshot: str | None = None) -> DataFrame:
    """Build the news snapshot from landed replies and replace the stored CSV with it."""
    t = Tables(spark, base)
    rows = _materialized(news_replies.refresh_news_from_replies(t.watchlist, t.responses))
    write_news_snapshot(rows, _new_version(spark, snapshot, "news-snapshot"))
    return rows


def news_refresh_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news_replies.news_refresh_report(t.watchlist, t.responses)


def merge_news_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return news_replies.merge_news_history(spark, t.watchlist, t.responses,
                                           scratch_path(spark, "news-history"))


# ----------------------------------------------------------------------------- quotes


def latest_bars_per_ticker(spark: SparkSession, base: str) -> DataFrame:
    return quotes.latest_bars_per_ticker(Tables(spark, base).bars)


def refresh_quotes_from_bars(spark: SparkSession, base: str,
                             snapshot: str | None = None) -> DataFrame:
    """Build the quotes snapshot from the provider history and replace the stored CSV."""
    t = Tables(spark, base)
    rows = _materialized(quotes.refresh_quotes_from_bars(t.symbols, t.bars))
    csv_files.write_decimal_comma_csv(rows, _new_version(spark, snapshot, "quotes-snapshot"))
    return rows


def refresh_quotes_from_replies(spark: SparkSession, base: str,
                                snapshot: str | None = None) -> DataFrame:
    """Build the quotes snapshot from landed replies and replace the stored CSV."""
    t = Tables(spark, base)
    rows = _materialized(quotes.refresh_quotes_from_replies(t.symbols, t.responses))
    csv_files.write_decimal_comma_csv(rows, _new_version(spark, snapshot, "quotes-snapshot"))
    return rows


def quote_refresh_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quotes.quote_refresh_report(t.symbols, t.responses)


def daily_series_requests(spark: SparkSession, base: str) -> DataFrame:
    return quotes.daily_series_requests(Tables(spark, base).symbols)


def daily_series_rows(spark: SparkSession, base: str) -> DataFrame:
    return quotes.daily_series_rows(Tables(spark, base).responses)


def rejected_reply_elements(spark: SparkSession, base: str) -> DataFrame:
    return quotes.rejected_reply_elements(Tables(spark, base).responses)


def series_revisions(spark: SparkSession, base: str) -> DataFrame:
    return quotes.series_revisions(Tables(spark, base).responses)


def bar_corrections(spark: SparkSession, base: str) -> DataFrame:
    return quotes.bar_corrections(Tables(spark, base).bars)


def _load_quote_runs(spark: SparkSession, t: Tables, table_dir: str) -> DataFrame:
    """Merge every refresh run into the stored history, replies parsed once; return the history."""
    by_run = _materialized(quotes.refresh_quotes_by_run(t.symbols, t.responses, quotes.QUOTE_RUNS))
    for run in quotes.QUOTE_RUNS:
        quotes.load_quote_run(spark, table_dir, by_run.where(F.col("run_date") == F.lit(run).cast("date")), run)
    return quotes.read_quote_history(spark, table_dir)


def merge_quote_history(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Upsert each refresh run's quotes into a stored history; return the final history."""
    return _load_quote_runs(spark, Tables(spark, base), table_dir or scratch_path(spark, "quote-history"))


def backfill_quote_history(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Start the stored history with the provider's whole one, then apply the refresh runs."""
    t = Tables(spark, base)
    table_dir = table_dir or scratch_path(spark, "quote-history")
    quotes.load_quote_run(spark, table_dir, quotes.refresh_quotes_from_bars(t.symbols, t.bars, None))
    return _load_quote_runs(spark, t, table_dir)


def quotes_from_company_list(spark: SparkSession, base: str, map_snapshot: str | None = None,
                             snapshot: str | None = None) -> DataFrame:
    """From company names to prices: resolve and store the map, then build the quotes of its tickers.

    A step that finds nothing gives no quotes and leaves what is stored as it was.
    """
    t = Tables(spark, base)
    map_path = _new_version(spark, map_snapshot, "symbols-snapshot")
    try:
        csv_files.write_csv(symbols.resolve_symbols_from_replies(t.companies, t.responses), map_path)
    except csv_files.EmptySnapshotError:
        return spark.createDataFrame([], QUOTES_SCHEMA)
    stored = csv_files.read_csv(spark, map_path, csv_files.string_schema(symbols.SYMBOL_COLUMNS))
    rows = _materialized(quotes.quotes_of_map(stored, t.bars))
    with suppress(csv_files.EmptySnapshotError):
        csv_files.write_decimal_comma_csv(rows, _new_version(spark, snapshot, "quotes-snapshot"))
    return rows


def quotes_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    """Exact lines of the written ';' quotes snapshot."""
    t = Tables(spark, base)
    rows = quotes.refresh_quotes_from_bars(t.symbols, t.bars)
    path = scratch_path(spark, "quotes-snapshot")
    csv_files.write_decimal_comma_csv(rows, path)
    return csv_files.read_lines(spark, path, ";".join(quotes.QUOTE_COLUMNS))


def load_quotes_snapshot_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the quotes snapshot and read it back into typed columns."""
    t = Tables(spark, base)
    rows = quotes.refresh_quotes_from_bars(t.symbols, t.bars)
    path = scratch_path(spark, "quotes-snapshot")
    csv_files.write_decimal_comma_csv(rows, path)
    return csv_files.read_decimal_comma_csv(spark, path, QUOTES_SCHEMA)


def export_quotes_json(spark: SparkSession, base: str, snapshot: str | None = None) -> DataFrame:
    """Serve the stored quotes snapshot as JSON records; an empty or absent one is not found.

    Without a ``snapshot`` folder the snapshot is built and stored first.
    """
    if snapshot is None:
        snapshot = scratch_path(spark, "quotes-snapshot")
        t = Tables(spark, base)
        with suppress(csv_files.EmptySnapshotError):
            csv_files.write_decimal_comma_csv(quotes.refresh_quotes_from_bars(t.symbols, t.bars),
                                              merge.next_path(spark, snapshot))
    stored = csv_files.read_decimal_comma_csv(spark, _stored(spark, snapshot, "quotes snapshot"),
                                              QUOTES_SCHEMA)
    return csv_files.to_json_records(csv_files.require_rows(stored, "quotes snapshot"))


# ----------------------------------------------------------------------------- runs


REFRESH_DAYS = (dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 2))


def daily_refresh_runs(spark: SparkSession, base: str, folder: str | None = None,
                       runs: Sequence[dt.date] = REFRESH_DAYS) -> DataFrame:
    """Refresh the stored quotes and news from each run's replies; return the log of all runs.

    ``folder`` keeps both snapshots and the log, for later runs and exports to go on with.
    """
    t = Tables(spark, base)
    checkpoint_root(spark)
    folder = folder or scratch_path(spark, "refresh-runs")
    datasets = {
        "quotes": (partial(quotes.refresh_quotes_from_replies, t.symbols), csv_files.write_decimal_comma_csv,
                   partial(csv_files.read_decimal_comma_csv, spark, schema=QUOTES_SCHEMA)),
        "news": (partial(news_replies.refresh_news_from_replies, t.watchlist), write_news_snapshot,
                 partial(csv_files.read_csv, spark, schema=NEWS_SCHEMA, null_text="")),
    }
    for run in runs:
        for name, (refresh, write, read) in datasets.items():
            refresh_runs.refresh_dataset(spark, folder, name, run, refresh(t.responses, run), write, read)
    return refresh_runs.read_log(spark, folder).select("run_date", "dataset", "new_rows", "replaced", "stored_run",
                                                       "stored_rows")


def requests_to_repeat(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return refresh_runs.requests_to_repeat(t.companies, t.symbols, t.watchlist, t.responses)


# ----------------------------------------------------------------------------- symbols


def resolve_symbols_from_replies(spark: SparkSession, base: str,
                                 snapshot: str | None = None) -> DataFrame:
    """Resolve tickers from landed replies and replace the stored symbols CSV."""
    t = Tables(spark, base)
    rows = _materialized(symbols.resolve_symbols_from_replies(t.companies, t.responses))
    csv_files.write_csv(rows, _new_version(spark, snapshot, "symbols-snapshot"))
    return rows


def resolve_symbols_from_listings(spark: SparkSession, base: str,
                                  snapshot: str | None = None) -> DataFrame:
    """Resolve tickers from the security master and replace the stored symbols CSV.

    The matches outgrow both tables by far: the snapshot is compressed, and the returned
    rows are matched again when they are read, which costs less than keeping them.
    """
    t = Tables(spark, base)
    rows = symbols.resolve_symbols_from_listings(t.companies, t.listings)
    csv_files.write_csv(rows, _new_version(spark, snapshot, "symbols-snapshot"), allow_empty=True,
                        compression="gzip")
    return rows


def load_symbols_snapshot_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the symbols snapshot and read it back under the null policy.

    The snapshot is read once only: snappy makes it larger than gzip does, but in far less time.
    """
    t = Tables(spark, base)
    path = scratch_path(spark, "symbols-snapshot")
    csv_files.write_csv_lines(symbols.symbol_snapshot_lines(t.companies, t.listings), path,
                              symbols.SYMBOL_COLUMNS, "snappy")
    return csv_files.read_csv(spark, path, csv_files.string_schema(symbols.SYMBOL_COLUMNS))


def symbol_refresh_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return symbols.symbol_refresh_report(t.companies, t.responses)


def symbol_search_requests(spark: SparkSession, base: str) -> DataFrame:
    return symbols.symbol_search_requests(Tables(spark, base).companies)


def symbol_candidates(spark: SparkSession, base: str) -> DataFrame:
    return symbols.symbol_candidates(Tables(spark, base).responses)


def top_listing_matches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return symbols.top_listing_matches(t.companies, t.listings)


def approx_name_matches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return symbols.approx_name_matches(t.companies, t.listings)


def unresolved_companies(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return symbols.unresolved_companies(t.companies, t.listings, t.responses)


def symbol_map_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return symbols.symbol_map_changes(t.companies, t.responses, t.symbols)


# ----------------------------------------------------------------------------- list checks


def company_list_issues(spark: SparkSession, base: str) -> DataFrame:
    return validation.company_list_issues(Tables(spark, base).companies)


def symbols_not_listed(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return validation.symbols_not_listed(t.symbols, t.listings)


def shared_tickers(spark: SparkSession, base: str) -> DataFrame:
    return validation.shared_tickers(Tables(spark, base).symbols)


def tickers_without_bars(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return validation.tickers_without_bars(t.symbols, t.bars, t.listings)


def ticker_company_groups(spark: SparkSession, base: str) -> DataFrame:
    return validation.ticker_company_groups(Tables(spark, base).symbols)


# ----------------------------------------------------------------------------- replies


def reply_status(spark: SparkSession, base: str) -> DataFrame:
    return rp.reply_status(Tables(spark, base).responses)


def sentiment_for_unscored_articles(spark: SparkSession, base: str) -> DataFrame:
    from tickerscope.plans.sentiment import sentiment_for_unscored_articles as estimate
    return estimate(Tables(spark, base).articles)


def company_news_sentiment(spark: SparkSession, base: str) -> DataFrame:
    from tickerscope.plans.insights import company_news_sentiment as summarize
    t = Tables(spark, base)
    return summarize(t.watchlist, t.blacklist, t.articles)


def quote_daily_returns(spark: SparkSession, base: str) -> DataFrame:
    from tickerscope.plans.insights import quote_daily_returns as returns
    t = Tables(spark, base)
    return returns(t.symbols, t.bars)


def source_news_volume(spark: SparkSession, base: str) -> DataFrame:
    from tickerscope.plans.insights import source_news_volume as volume
    t = Tables(spark, base)
    return volume(t.watchlist, t.blacklist, t.articles)


def news_day_returns(spark: SparkSession, base: str) -> DataFrame:
    from tickerscope.plans.insights import news_day_returns as returns
    t = Tables(spark, base)
    return returns(t.symbols, t.bars, t.watchlist, t.blacklist, t.articles)


def company_news_terms(spark: SparkSession, base: str) -> DataFrame:
    from tickerscope.plans.insights import company_news_terms as terms
    t = Tables(spark, base)
    return terms(t.watchlist, t.blacklist, t.articles)
