"""Derived views over the refreshed news and quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.functions.text import normalize_name, pad_spaces
from tickerscope.operators.asof import next_point
from tickerscope.operators.mentions import company_aliases, match_mentions
from tickerscope.operators.ranking import top_n_per_group
from tickerscope.plans import news
from tickerscope.plans.quotes import QUOTE_KEY, latest_bars, refresh_quotes_from_bars, valid_symbol_rows

#: Rows in the moving average of the daily quotes.
MOVING_DAYS = 20


def company_news_sentiment(watchlist: DataFrame, blacklist: DataFrame, articles: DataFrame,
                           as_of=news.DEFAULT_AS_OF) -> DataFrame:
    """Provider sentiment over each company's current news rows (the 100 newest)."""
    rows = news.watchlist_news(watchlist, blacklist, articles, as_of, carry=("sentiment",))
    return rows.groupBy("Company_Name").agg(
        F.count("*").alias("n_news"),
        F.count("sentiment").alias("n_scored"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.min("sentiment").alias("min_sentiment"),
        F.max("sentiment").alias("max_sentiment"))


def quote_daily_returns(symbols: DataFrame, bars: DataFrame,
                        moving_days: int = MOVING_DAYS) -> DataFrame:
    """Daily return against the previous kept day and a trailing moving average per series.

    A series is one company ticker row of the quotes snapshot (at most 100
    days), so each window partition is small and bounded.
    """
    quotes = refresh_quotes_from_bars(symbols, bars)
    series = [c for c in QUOTE_KEY if c != "Date"]
    w = Window.partitionBy(*series).orderBy("Date")
    prev = F.lag("Stock_price").over(w)
    ret = F.when(prev.isNotNull() & (prev != 0), F.col("Stock_price") / prev - 1)
    ma = F.avg("Stock_price").over(w.rowsBetween(-(moving_days - 1), 0))
    return quotes.select(*series, "Date", "Stock_price", prev.alias("prev_price"),
                         ret.alias("daily_return"), ma.alias("moving_avg"))


def source_news_volume(watchlist: DataFrame, blacklist: DataFrame, articles: DataFrame,
                       as_of=news.DEFAULT_AS_OF) -> DataFrame:
    """Per source and day of the window: eligible articles and those mentioning a company.

    Shows which sources dominate the search results (a wire source may carry
    a large share of all articles); counts are plain aggregates with a
    map-side partial step, so a dominant source does not reach one task whole.
    """
    cols = ["article_id", "title", "body", "source_uri", "date", "lang", "data_type"]
    elig = news.eligible_articles(articles.select(*cols), blacklist, as_of)
    per = elig.select("source_uri", "date", "article_id").distinct() \
        .groupBy("source_uri", "date").agg(F.count("*").alias("n_articles"))
    hit = match_mentions(elig, company_aliases(watchlist), carry=("source_uri", "date")) \
        .select("source_uri", "date", "article_id").distinct() \
        .groupBy("source_uri", "date").agg(F.count("*").alias("n_mentioning"))
    out = per.join(hit, ["source_uri", "date"], "left")
    return out.select("source_uri", "date", "n_articles",
                      F.coalesce("n_mentioning", F.lit(0)).cast("bigint").alias("n_mentioning"))


def priced_days(bars: DataFrame) -> DataFrame:
    """(Stock_Symbol, Date, price, before): the positive price of every day of a ticker's whole
    history, and that of the day before; days without a price are left out."""
    days = latest_bars(bars, None, values=("adjusted_close",)).where("adjusted_close IS NOT NULL") \
        .select("Stock_Symbol", "Date", F.abs("adjusted_close").alias("price"))
    return days.withColumn("before", F.lag("price").over(Window.partitionBy("Stock_Symbol").orderBy("Date")))


def news_day_returns(symbols: DataFrame, bars: DataFrame, watchlist: DataFrame, blacklist: DataFrame,
                     articles: DataFrame) -> DataFrame:
    """Per company ticker and trading day with news: how much news, its tone and the day's return.

    News counts on the first trading day on or after its own date, so that of a
    weekend on Monday.  A series' first day has no return, so news up to it is
    left out, as is news after the last one.  Articles are counted per company and
    calendar day before they meet the prices.
    """
    mentions = news.news_mentions(watchlist, blacklist, articles, None, ("date", "sentiment"))
    scored = ~F.isnan("sentiment")
    per_day = mentions.groupBy("Company_Name", F.col("date").alias("Date")).agg(
        F.count("*").alias("n_articles"),
        F.count_if(scored & (F.col("sentiment") > 0)).alias("n_positive"),
        F.count_if(scored & (F.col("sentiment") < 0)).alias("n_negative"))
    days = priced_days(bars)
    series = valid_symbol_rows(symbols).select("Company_Name", "Stock_Symbol").distinct()
    key = ["Company_Name", "Stock_Symbol"]
    counted = next_point(per_day.join(series, "Company_Name"), days.join(series, "Stock_Symbol").select(*key, "Date"),
                         key, "Date", "day")
    counts = ("n_articles", "n_positive", "n_negative")
    by_day = counted.where("day IS NOT NULL").groupBy(*key, F.col("day").alias("Date")) \
        .agg(*[F.sum(c).alias(c) for c in counts])
    change = F.when(F.col("before") != 0, F.col("price") / F.col("before") - 1)
    return by_day.join(days.where("before IS NOT NULL"), ["Stock_Symbol", "Date"]) \
        .select(*key, "Date", *counts, "price", change.alias("day_return"))


def company_searches(aliases: DataFrame) -> DataFrame:
    """(Company_Name, search, own): the aliases that decide what a company's search finds, and all its alias words.

    An alias that holds another one as whole words finds nothing new: "acme motors" is
    only found where "acme" is.  Companies with equal searches have the same articles.
    """
    def needed(alias: Column) -> Column:
        return ~F.exists("aliases", lambda other: (other != alias) & pad_spaces(alias).contains(pad_spaces(other)))
    words = F.array_distinct(F.flatten(F.transform("aliases", lambda alias: F.split(alias, " "))))
    return aliases.groupBy("Company_Name").agg(F.collect_set("alias").alias("aliases")) \
        .select("Company_Name", F.array_sort(F.filter("aliases", needed)).alias("search"), words.alias("own"))


def company_news_terms(watchlist: DataFrame, blacklist: DataFrame, articles: DataFrame,
                       as_of=news.DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """Per company and language the ``n`` words that set its recent articles apart from all others.

    A word's score is the number of the company's articles that have it, times the
    logarithm of how much more frequent it is there than in all eligible articles of
    the language; the company's own aliases don't count.  Articles are cut into
    words where they are scanned and shuffled once, by id, for all counts.  Words are
    counted once for all companies whose aliases find the same articles.
    """
    texts = ("article_id", "lang", "title", "body")
    eligible = news.eligible_articles(articles.select(*texts, "date", "data_type", "source_uri"), blacklist, as_of)
    text = normalize_name(F.concat_ws(" ", "title", "body"))
    words = eligible.select("article_id", "lang", F.array_remove(F.array_distinct(F.split(text, " ")), "")
                            .alias("words")).dropDuplicates(["article_id"])
    companies = company_searches(company_aliases(watchlist)).withColumn("search", F.concat_ws("|", "search"))
    searches = companies.select(F.col("search").alias("Company_Name"),
                                F.explode(F.split("search", r"\|")).alias("alias")).distinct()
    mentions = match_mentions(eligible, searches).select(F.col("Company_Name").alias("search"), "article_id") \
        .join(words, "article_id")

    of_lang = words.groupBy("lang").agg(F.count("*").alias("all_articles"))
    of_word = words.select("lang", F.explode("words").alias("term")).groupBy("lang", "term") \
        .agg(F.count("*").alias("with_term"))
    of_search = mentions.groupBy("search", "lang").agg(F.count("*").alias("mentioning"))
    found = mentions.select("search", "lang", F.explode("words").alias("term")) \
        .groupBy("search", "lang", "term").agg(F.count("*").alias("n_articles")) \
        .join(of_word, ["lang", "term"]).join(of_search, ["search", "lang"]).join(of_lang, "lang")
    share = (F.col("n_articles") / F.col("mentioning")) / (F.col("with_term") / F.col("all_articles"))
    scored = found.withColumn("score", F.round(F.col("n_articles") * F.log(share), 6))
    order = [F.col("score").desc(), F.col("term").asc()]
    # so many that n are left when a company's own words are taken out
    most = n + (companies.agg(F.max(F.size("own"))).first()[0] or 0)
    best = top_n_per_group(scored, ["search", "lang"], order, most, "place").drop("place")
    others = best.join(companies, "search").where(~F.array_contains("own", F.col("term")))
    ranked = top_n_per_group(others, ["Company_Name", "lang"], order, n, "term_rank")
    return ranked.select("Company_Name", "lang", "term", "term_rank", "n_articles", "score")
