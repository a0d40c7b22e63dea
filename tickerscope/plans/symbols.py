"""Symbol resolution: company names to stock tickers.

Two sources: the provider's symbol-search replies as landed (the provider's
own match score, kept above 0.299), or the security master itself, matched
by trigram name similarity with the same threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.functions.text import is_valid_key, percent_encode
from tickerscope.operators import replies as rp
from tickerscope.operators.ranking import top_n_per_group
from tickerscope.operators.similarity import lsh_name_pairs, similar_name_pairs, trigram_set
from tickerscope.sources.csv_files import csv_fields

#: Candidates must score strictly above this to be kept.
MATCH_THRESHOLD = 0.299
DEFAULT_RUN = dt.date(2024, 2, 27)

SYMBOL_COLUMNS = ("Company_Name", "Company_ID", "Stock_Name", "Stock_Symbol", "Stock_Region",
                  "Stock_Currency")


def valid_company_rows(companies: DataFrame) -> DataFrame:
    """Distinct (Company_Name, Company_ID) with a usable name (exact test)."""
    return companies.where(is_valid_key("Company_Name")) \
        .select("Company_Name", "Company_ID").distinct()


def symbol_search_requests(companies: DataFrame) -> DataFrame:
    """Request manifest: one percent-encoded keyword per valid company."""
    rows = valid_company_rows(companies)
    keyword = percent_encode(F.col("Company_Name"))
    return rows.select("Company_ID", "Company_Name", keyword.alias("keyword"),
                       F.concat(F.lit("function=SYMBOL_SEARCH&keywords="), keyword).alias("query"))


def symbol_candidates(responses: DataFrame, run_date=DEFAULT_RUN) -> DataFrame:
    """Every candidate of the chosen symbol-search replies of a run."""
    chosen = rp.chosen_replies(responses, rp.SYMBOL_SEARCH, run_date)
    cand = rp.symbol_candidates(chosen)
    return cand.select("request_key", "position", "Stock_Symbol", "Stock_Name", "Stock_Type",
                       "Stock_Region", "Stock_Currency", "score_text", "match_score")


def resolve_symbols_from_replies(companies: DataFrame, responses: DataFrame,
                                 run_date=DEFAULT_RUN) -> DataFrame:
    """Company-to-ticker rows for every candidate scoring above the threshold."""
    cand = symbol_candidates(responses, run_date).where(F.col("match_score") > MATCH_THRESHOLD)
    rows = valid_company_rows(companies)
    joined = rows.join(cand, rows["Company_ID"] == cand["request_key"])
    return joined.select(*SYMBOL_COLUMNS)


def symbol_refresh_report(companies: DataFrame, responses: DataFrame,
                          run_date=DEFAULT_RUN) -> DataFrame:
    """Per Company_ID: skipped / no_response / malformed / missing_root / empty / ok."""
    ids = companies.groupBy("Company_ID").agg(
        F.bool_or(is_valid_key("Company_Name")).alias("has_valid_name"))
    counts = rp.chosen_counts(responses, rp.SYMBOL_SEARCH, run_date)
    joined = ids.join(counts, ids["Company_ID"] == counts["request_key"], "left")
    status = F.when(~F.col("has_valid_name"), "skipped") \
        .when(F.col("status").isNull(), "no_response").otherwise(F.col("status"))
    reported = F.col("status").isNotNull() & F.col("has_valid_name")
    return joined.select(
        "Company_ID", status.alias("status"),
        F.when(reported, F.col("n_rows")).otherwise(0).cast("bigint").alias("n_rows"),
        F.when(reported, F.col("n_rejected")).otherwise(0).cast("bigint").alias("n_rejected"))


# --------------------------------------------------------------------------- listings

def _company_sets(companies: DataFrame) -> DataFrame:
    """Valid company rows with the trigrams of their names."""
    return valid_company_rows(companies).withColumn("grams", trigram_set(F.col("Company_Name")))


def _listing_sets(listings: DataFrame, *columns: str) -> DataFrame:
    """The given columns of named listings, with the trigrams of their names."""
    return listings.where(F.col("Stock_Name").isNotNull()) \
        .select(*columns, trigram_set(F.col("Stock_Name")).alias("grams"))


def name_matches(companies: DataFrame, listings: DataFrame,
                 threshold: float = MATCH_THRESHOLD, best: int | None = None) -> DataFrame:
    """(company row, listing, match_score) for scores strictly above ``threshold``.

    With ``best``, see :func:`similar_name_pairs`, weaker matches of a company may be left out.
    """
    pairs = similar_name_pairs(_company_sets(companies), _listing_sets(listings, *SYMBOL_COLUMNS[2:]), threshold,
                               best=best)
    return pairs.withColumnRenamed("score", "match_score")


def resolve_symbols_from_listings(companies: DataFrame, listings: DataFrame,
                                  threshold: float = MATCH_THRESHOLD, best: int | None = None) -> DataFrame:
    """Company-to-ticker rows from the security master, every listing above the threshold.

    With ``best``, weaker matches may be left out, but no company that has one.
    """
    return name_matches(companies, listings, threshold, best).select(*SYMBOL_COLUMNS)


def symbol_snapshot_lines(companies: DataFrame, listings: DataFrame,
                          threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """The rows of :func:`resolve_symbols_from_listings` as comma CSV lines.

    Matches outnumber companies and listings by far, so those are formatted before they meet.
    """
    ours, theirs = SYMBOL_COLUMNS[:2], SYMBOL_COLUMNS[2:]
    left = _company_sets(companies).select(csv_fields(*ours).alias("company"), "grams")
    right = _listing_sets(listings, *theirs).select(csv_fields(*theirs, start=False).alias("listing"), "grams")
    pairs = similar_name_pairs(left, right, threshold)
    return pairs.select(F.concat("company", "listing").alias("line"))


def top_listing_matches(companies: DataFrame, listings: DataFrame, k: int = 5) -> DataFrame:
    """The k best-scoring listings per company row (score > 0), ranked.

    The join keeps the k best of each block of listings where they are found, so
    the ranking gets few rows per company, however many listings share a trigram.
    """
    pairs = similar_name_pairs(_company_sets(companies), _listing_sets(listings, "Stock_Symbol", "Stock_Name"),
                               0.0, best=k, ties="Stock_Symbol")
    ranked = top_n_per_group(pairs, ["Company_Name", "Company_ID"],
                             [F.col("score").desc(), F.col("Stock_Symbol").asc()], k, "match_rank")
    return ranked.select("Company_Name", "Company_ID", "match_rank", "Stock_Symbol", "Stock_Name",
                         F.col("score").alias("match_score"))


def approx_name_matches(companies: DataFrame, listings: DataFrame,
                        threshold: float = MATCH_THRESHOLD, bands: int = 30,
                        rows: int = 2) -> DataFrame:
    """Approximate name match with banded MinHash, exact scores on the returned pairs.

    A pair of Jaccard s is proposed with probability 1 - (1 - s^rows)^bands
    (30 bands of 2: about 0.94 at s = 0.3 and 0.998 at s = 0.5).  Proposed
    pairs are scored exactly from the trigram sets, so every returned
    pair is a true match; only recall is approximate.
    """
    pairs = lsh_name_pairs(_company_sets(companies), _listing_sets(listings, "Stock_Symbol"),
                           threshold, bands, rows)
    return pairs.withColumnRenamed("score", "match_score")


def unresolved_companies(companies: DataFrame, listings: DataFrame, responses: DataFrame,
                         run_date=DEFAULT_RUN) -> DataFrame:
    """Valid company rows that neither source resolves, with their reply status."""
    rows = valid_company_rows(companies)
    keys = ["Company_Name", "Company_ID"]
    # whether a company has a match shows in its best one
    by_listings = resolve_symbols_from_listings(companies, listings, best=1).select(*keys).distinct()
    by_replies = resolve_symbols_from_replies(companies, responses, run_date).select(*keys) \
        .distinct()
    left = rows.join(by_listings, keys, "left_anti").join(by_replies, keys, "left_anti")
    report = symbol_refresh_report(companies, responses, run_date) \
        .select("Company_ID", F.col("status").alias("reply_status"))
    return left.join(report, "Company_ID", "left").select("Company_Name", "Company_ID",
                                                          "reply_status")


def symbol_map_changes(companies: DataFrame, responses: DataFrame, symbols: DataFrame,
                       run_date=DEFAULT_RUN) -> DataFrame:
    """Pairs added by a fresh resolution, and stored pairs it no longer returns."""
    keys = ["Company_ID", "Stock_Symbol"]
    fresh = resolve_symbols_from_replies(companies, responses, run_date).select(*keys).distinct()
    stored = symbols.where(is_valid_key("Stock_Symbol")).select(*keys).distinct()
    added = fresh.join(stored, keys, "left_anti").withColumn("change", F.lit("added"))
    answered = symbol_refresh_report(companies, responses, run_date) \
        .where(F.col("status").isin("ok", "empty")).select("Company_ID")
    dropped = stored.join(fresh, keys, "left_anti").join(answered, "Company_ID", "left_semi") \
        .withColumn("change", F.lit("dropped"))
    return added.unionByName(dropped)
