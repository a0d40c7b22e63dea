"""News search over the article corpus.

The article search the watchlist describes (aliases, a trailing 30-day
window, English and German, news and press releases, a source blacklist,
the 100 newest per company) is evaluated here as one Spark plan for all
companies at once: pushed-down scan filters, a broadcast anti join for the
blacklist, the word-keyed mention join, a per-company top-100 with a
partial limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerscope.functions.text import scrub_text, strip_unicode_space
from tickerscope.operators.mentions import company_aliases, match_mentions
from tickerscope.operators.ranking import top_n_per_group
from tickerscope.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small, fits_broadcast

#: Search defaults: look-back days, languages, content types, page size.
LOOKBACK_DAYS = 30
LANGUAGES = ("eng", "deu")
CONTENT_TYPES = ("news", "pr")
PAGE_SIZE = 100
DEFAULT_AS_OF = dt.date(2024, 3, 1)

#: Columns of the stored news snapshot, in file order.
NEWS_COLUMNS = ("Company_Name", "Title", "Language", "URL", "Date", "Time", "publishedAt",
                "Image", "Sentiment", "Shares", "Article_Weight", "Source", "Source_Rank",
                "Source_Location")


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_bounds(as_of, days: int = LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """Inclusive [as_of - days, as_of]."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days), end


def clean_blacklist(blacklist: DataFrame) -> DataFrame:
    """Distinct ``uri``: Source_URI without outer Unicode white space, case kept."""
    uri = strip_unicode_space(F.col("Source_URI"))
    return blacklist.select(uri.alias("uri")).where(F.col("uri").isNotNull() & (F.col("uri") != "")) \
        .distinct()


def blacklist_uri_list(blacklist: DataFrame) -> DataFrame:
    """One row: the sorted distinct cleaned URIs and their number."""
    uris = clean_blacklist(blacklist).agg(F.sort_array(F.collect_list("uri")).alias("uris"))
    return uris.select("uris", F.size("uris").alias("n_uris"))


def window_articles(articles: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS,
                    languages: Sequence[str] = LANGUAGES,
                    content_types: Sequence[str] = CONTENT_TYPES) -> DataFrame:
    """Date window, language and content type; all three reach the Parquet scan.

    Without an ``as_of`` articles of any date pass.
    """
    kept = F.col("lang").isin(*languages) & F.col("data_type").isin(*content_types)
    if as_of is not None:
        start, end = window_bounds(as_of, days)
        kept = F.col("date").between(F.lit(start), F.lit(end)) & kept
    return articles.where(kept)


def without_sources(articles: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop articles whose source_uri equals a cleaned blacklist value (exact)."""
    uris = broadcast_if_small(clean_blacklist(blacklist))
    return articles.join(uris, articles["source_uri"] == uris["uri"], "left_anti")


def eligible_articles(articles: DataFrame, blacklist: DataFrame, as_of=DEFAULT_AS_OF,
                      days: int = LOOKBACK_DAYS, is_duplicate: bool | None = None,
                      has_duplicate: bool | None = None, has_event: bool | None = None,
                      rank_band: tuple[int, int] | None = None) -> DataFrame:
    """Articles any company search may return.

    The three flags (``None`` keeps all, True/False selects) filter on
    is_duplicate, has_duplicate and has_event; ``rank_band`` (lo, hi) keeps
    source rank percentiles in [lo, hi], an unranked source then being
    ineligible.  Identical repeats are not yet removed; the mention
    aggregation does that.
    """
    out = window_articles(articles, as_of, days)
    for flag, value in (("is_duplicate", is_duplicate), ("has_duplicate", has_duplicate),
                        ("has_event", has_event)):
        if value is not None:
            out = out.where(F.col(flag) == F.lit(value))
    if rank_band is not None:
        lo, hi = rank_band
        out = out.where(F.col("source_rank_percentile").between(lo, hi))
    return without_sources(out, blacklist)


def recent_eligible_articles(articles: DataFrame, blacklist: DataFrame,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per eligible article_id with its key attributes."""
    cols = ["article_id", "date", "date_time", "lang", "data_type", "source_uri", "is_duplicate"]
    return eligible_articles(articles.select(*cols), blacklist, as_of) \
        .dropDuplicates(["article_id"])


def news_mentions(watchlist: DataFrame, blacklist: DataFrame, articles: DataFrame,
                  as_of=DEFAULT_AS_OF, carry: Sequence[str] = (), **eligibility) -> DataFrame:
    """Mentions of watched companies among eligible articles, uncapped; see :func:`eligible_articles`
    for what ``as_of`` and ``eligibility`` allow."""
    carry = tuple(dict.fromkeys(("date_time", *carry)))
    needed = ["article_id", "title", "body", "date", "lang", "data_type", "source_uri",
              *[f for f in ("is_duplicate", "has_duplicate", "has_event") if eligibility.get(f)
                is not None],
              *(["source_rank_percentile"] if eligibility.get("rank_band") else []), *carry]
    elig = eligible_articles(articles.select(*dict.fromkeys(needed)), blacklist, as_of,
                             **eligibility)
    return match_mentions(elig, company_aliases(watchlist), carry=carry)


def rank_news(mentions: DataFrame, n: int | None = PAGE_SIZE, page: int = 1) -> DataFrame:
    """news_rank per company: newest date_time first (NULL last), then article_id.

    Keeps page ``page`` of ``n`` ranks per company (``n=None``: all ranks).
    """
    order = [F.col("date_time").desc_nulls_last(), F.col("article_id").asc()]
    if n is None:
        return top_n_per_group(mentions, ["Company_Name"], order, None, "news_rank")
    ranked = top_n_per_group(mentions, ["Company_Name"], order, n * page, "news_rank")
    return ranked.where(F.col("news_rank") > n * (page - 1)) if page > 1 else ranked


def watchlist_news(watchlist: DataFrame, blacklist: DataFrame, articles: DataFrame,
                   as_of=DEFAULT_AS_OF, n: int = PAGE_SIZE, carry: Sequence[str] = (),
                   page: int = 1, **eligibility) -> DataFrame:
    """Per company the ``n`` newest eligible articles mentioning it (page ``page``)."""
    mentions = news_mentions(watchlist, blacklist, articles, as_of, carry, **eligibility)
    return rank_news(mentions, n, page)


def attach_articles(ranked: DataFrame, articles: DataFrame, cols: Sequence[str],
                    watchlist: DataFrame, per_company: int = PAGE_SIZE) -> DataFrame:
    """Article columns for ranked (Company_Name, article_id) rows.

    The ranked rows are at most ``per_company`` per watched company, so
    their number is bounded by the (small) count of watched names, checked
    without computing the ranking; within the bound they are broadcast into
    the article scan and article text is never shuffled.  Identical landed
    copies of an article give one row.
    """
    arts = articles.select("article_id", *cols)
    names = watchlist.select("Company_Name").distinct()
    bounded = fits_broadcast(names, BROADCAST_MAX_ROWS // max(1, per_company))
    side = F.broadcast(ranked) if bounded else ranked
    return arts.join(side, "article_id").dropDuplicates(["Company_Name", "article_id"])


def watchlist_news_top100(watchlist, blacklist, articles, as_of=DEFAULT_AS_OF) -> DataFrame:
    return watchlist_news(watchlist, blacklist, articles, as_of) \
        .select("Company_Name", "article_id", "news_rank")


def news_without_duplicates(watchlist, blacklist, articles, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The search with copies (is_duplicate) excluded before ranking."""
    return watchlist_news(watchlist, blacklist, articles, as_of, is_duplicate=False) \
        .select("Company_Name", "article_id", "news_rank")


def news_from_top_sources(watchlist, blacklist, articles, as_of=DEFAULT_AS_OF,
                          lo: int = 0, hi: int = 20) -> DataFrame:
    """The search restricted to a source-rank percentile band before ranking."""
    return watchlist_news(watchlist, blacklist, articles, as_of, rank_band=(lo, hi)) \
        .select("Company_Name", "article_id", "news_rank")


def article_previews(watchlist, blacklist, articles, as_of=DEFAULT_AS_OF,
                     n: int = 200) -> DataFrame:
    """Flagship rows with the body cut to ``n`` code points (-1: whole body)."""
    ranked = watchlist_news(watchlist, blacklist, articles, as_of) \
        .select("Company_Name", "article_id")
    body = F.col("body")
    # cut where the articles are scanned, so that whole bodies are never shuffled
    cut = window_articles(articles, as_of).select(
        "article_id", "title", (body if n < 0 else F.substring(body, 1, n)).alias("preview"),
        F.char_length(body).cast("int").alias("body_chars"))
    return attach_articles(ranked, cut, ("title", "preview", "body_chars"), watchlist) \
        .select("Company_Name", "article_id", "title", "preview", "body_chars")


#: Article field groups a search can include, and the columns each brings.
FIELD_GROUPS = {
    "title": ("title",),
    "basic_info": ("url", "lang", "date_time"),
    "body": ("body",),
    "social_score": ("shares",),
    "sentiment": ("sentiment",),
    "image": ("image",),
    "duplicates": ("is_duplicate", "has_duplicate"),
    "event": ("has_event",),
    "source": ("source_title", "source_rank", "source_country"),
    "weight": ("wgt",),
}


def select_article_fields(articles: DataFrame, include=tuple(FIELD_GROUPS),
                          body_len: int = -1) -> DataFrame:
    """article_id plus the columns of the chosen field groups.

    ``body_len`` >= 0 cuts the body to that many code points; -1 keeps it whole.
    """
    cols = ["article_id"]
    for group in include:
        cols += [c for c in FIELD_GROUPS[group] if c not in cols]
    out = articles.select(*cols)
    if "body" in cols and body_len >= 0:
        out = out.withColumn("body", F.substring("body", 1, body_len))
    return out


def search_news(watchlist, blacklist, articles, as_of=DEFAULT_AS_OF, include=("title", "basic_info"),
                is_duplicate: bool | None = None, has_duplicate: bool | None = None,
                has_event: bool | None = None, body_len: int = -1) -> DataFrame:
    """The search with all its switches: per company the newest articles, with chosen field groups.

    Each flag keeps all articles (``None``) or only those where it is true or
    false; flags decide which articles compete for a company's places, field
    groups only which columns come back.
    """
    ranked = watchlist_news(watchlist, blacklist, articles, as_of, is_duplicate=is_duplicate,
                            has_duplicate=has_duplicate, has_event=has_event) \
        .select("Company_Name", "article_id", "news_rank")
    fields = select_article_fields(window_articles(articles, as_of), include, body_len)
    cols = [c for c in fields.columns if c != "article_id"]
    return attach_articles(ranked, fields, cols, watchlist) \
        .select("Company_Name", "article_id", "news_rank", *cols)


def copied_event_news(watchlist, blacklist, articles, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per company the newest articles on events that other outlets copied."""
    groups = ("title", "basic_info", "social_score", "sentiment", "source")
    return search_news(watchlist, blacklist, articles, as_of, groups, has_duplicate=True, has_event=True)


def news_refresh_diff(watchlist, blacklist, articles, earlier=DEFAULT_AS_OF - dt.timedelta(days=1),
                      later=DEFAULT_AS_OF) -> DataFrame:
    """The articles that the later of two searches added for each company, and those it dropped.

    Articles are scanned and matched once, over both searches' windows; each match
    then competes in every search whose window holds its date.
    """
    runs = [(name, *window_bounds(day)) for name, day in (("earlier", earlier), ("later", later))]
    first, last = min(start for _, start, _ in runs), max(end for _, _, end in runs)
    mentions = news_mentions(watchlist, blacklist, articles, last, ("date",), days=(last - first).days)
    within = F.array_compact(F.array(*[F.when(F.col("date").between(F.lit(start), F.lit(end)), name)
                                       for name, start, end in runs]))
    order = [F.col("date_time").desc_nulls_last(), F.col("article_id").asc()]
    ranked = top_n_per_group(mentions.withColumn("run", F.explode(within)), ["run", "Company_Name"], order,
                             PAGE_SIZE, "news_rank")
    changed = ranked.groupBy("Company_Name", "article_id").agg(
        F.count("*").alias("runs"), F.min("run").alias("run")).where("runs = 1") \
        .select("Company_Name", "article_id", F.when(F.col("run") == "later", "added")
                .otherwise("dropped").alias("change"))
    fields = window_articles(articles, last, (last - first).days)
    return attach_articles(changed, fields, ("title", "date"), watchlist, 2 * PAGE_SIZE) \
        .select("Company_Name", "article_id", "change", "title", "date")


def _content_key() -> Column:
    """A digest that only articles with the same title and body share; NULL is not the empty text."""
    part = lambda c: F.coalesce(F.concat(F.char_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(part("title"), part("body")), 256)


def article_originals(articles: DataFrame) -> DataFrame:
    """The original of each article that is marked as a copy, or NULL.

    The original has exactly the same title and body and is no copy itself; of
    several the one collected first counts, then the one with the lowest id.  Texts
    are digested where they are scanned, so only digests are shuffled, and each
    task sends one original per digest.
    """
    keyed = articles.select("article_id", "source_uri", "collected_at", "is_duplicate",
                            _content_key().alias("content"))
    copies = keyed.where("is_duplicate").select("article_id", "source_uri", "content").distinct()
    originals = keyed.where("NOT is_duplicate").groupBy("content").agg(
        F.min(F.struct("collected_at", "article_id", "source_uri")).alias("first"))
    return copies.join(originals, "content", "left").select(
        "article_id", F.col("first.article_id").alias("original_id"), "source_uri",
        F.col("first.source_uri").alias("original_source_uri"))


def news_snapshot_rows(watchlist, blacklist, articles, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 14 news columns for the ranked pairs, before scrubbing."""
    cols = ("title", "lang", "url", "date", "date_time", "image", "sentiment", "shares", "wgt",
            "source_title", "source_rank", "source_country")
    ranked = watchlist_news(watchlist, blacklist, articles, as_of) \
        .select("Company_Name", "article_id")
    ranked = attach_articles(ranked, window_articles(articles, as_of), cols, watchlist)
    return ranked.select(
        F.col("Company_Name"),
        F.col("title").alias("Title"),
        F.col("lang").alias("Language"),
        F.col("url").alias("URL"),
        F.col("date").alias("Date"),
        F.date_format("date_time", "HH:mm:ss").alias("Time"),
        F.col("date_time").alias("publishedAt"),
        F.col("image").alias("Image"),
        F.col("sentiment").alias("Sentiment"),
        F.col("shares").alias("Shares"),
        F.col("wgt").alias("Article_Weight"),
        F.col("source_title").alias("Source"),
        F.col("source_rank").alias("Source_Rank"),
        F.col("source_country").alias("Source_Location"),
    )


def scrub_string_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Apply :func:`scrub_text` to every string column (or to ``cols``)."""
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(*[scrub_text(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def refresh_news_from_articles(watchlist, blacklist, articles, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The scrubbed 14-column news snapshot built from the article corpus."""
    return scrub_string_columns(news_snapshot_rows(watchlist, blacklist, articles, as_of))


def news_count_per_company(watchlist, blacklist, articles, as_of=DEFAULT_AS_OF) -> DataFrame:
    """n_matches (uncapped eligible mentions) and n_news (capped at 100)."""
    counts = news_mentions(watchlist, blacklist, articles, as_of).groupBy("Company_Name") \
        .agg(F.count("*").alias("n_matches"))
    return counts.select("Company_Name", F.least(F.col("n_matches"), F.lit(PAGE_SIZE))
                         .cast("bigint").alias("n_news"), "n_matches")


def daily_mention_counts(watchlist, blacklist, articles, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per company and day of the window: mentioning articles, and title mentions."""
    m = news_mentions(watchlist, blacklist, articles, as_of, carry=("date",))
    return m.groupBy("Company_Name", "date").agg(
        F.count("*").alias("n_articles"),
        F.count_if(F.col("in_title")).alias("n_titles"))


def silent_watchlist_companies(watchlist, blacklist, articles, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Watched companies without news, and whether they lack usable aliases."""
    names = watchlist.select("Company_Name").distinct()
    alias_counts = company_aliases(watchlist).groupBy("Company_Name") \
        .agg(F.count("*").alias("n_aliases"))
    with_news = watchlist_news_top100(watchlist, blacklist, articles, as_of) \
        .select("Company_Name").distinct()
    silent = names.join(with_news, "Company_Name", "left_anti") \
        .join(alias_counts, "Company_Name", "left")
    n = F.coalesce(F.col("n_aliases"), F.lit(0)).cast("bigint")
    return silent.select("Company_Name", n.alias("n_aliases"),
                         F.when(n == 0, "no_alias").otherwise("no_match").alias("reason"))


def blacklisted_source_hits(blacklist, articles, watchlist, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per cleaned blacklist URI: window articles it drops, and those mentioning a company."""
    uris = broadcast_if_small(clean_blacklist(blacklist))
    cols = ["article_id", "title", "body", "source_uri", "date", "lang", "data_type"]
    window = window_articles(articles.select(*cols), as_of)
    hit = window.join(uris, window["source_uri"] == uris["uri"], "left_semi")
    mentioned = match_mentions(hit, company_aliases(watchlist), carry=("source_uri",)) \
        .select("source_uri", "article_id").distinct()
    n_window = hit.select("source_uri", "article_id").distinct().groupBy("source_uri") \
        .agg(F.count("*").alias("n_window"))
    n_ment = mentioned.groupBy("source_uri").agg(F.count("*").alias("n_mentioning"))
    out = clean_blacklist(blacklist) \
        .join(n_window, F.col("uri") == n_window["source_uri"], "left").drop("source_uri") \
        .join(n_ment, F.col("uri") == n_ment["source_uri"], "left")
    return out.select(F.col("uri").alias("Source_URI"),
                      F.coalesce("n_window", F.lit(0)).cast("bigint").alias("n_window"),
                      F.coalesce("n_mentioning", F.lit(0)).cast("bigint").alias("n_mentioning"))
