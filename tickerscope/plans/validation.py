"""Checks of the hand-kept lists: company list, stored ticker map, groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.functions.text import is_valid_key
from tickerscope.operators.components import bipartite_components
from tickerscope.operators.mentions import company_aliases

WS_RUN = r"(?U)\s+"
OUTER_WS = r"(?U)^\s|\s$"
DOUBLE_WS = r"(?U)\s\s"


def company_list_issues(companies: DataFrame) -> DataFrame:
    """(Company_ID, issue, n_rows) for invalid, padded, repeated and shared names."""
    name = F.col("Company_Name")
    per_row = companies.groupBy("Company_Name", "Company_ID").agg(F.count("*").alias("n"))
    canon = F.lower(F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), WS_RUN, " "))
    per_id = per_row.groupBy("Company_ID").agg(
        F.sum("n").alias("n_rows"),
        F.bool_or(~is_valid_key(name)).alias("invalid_name"),
        F.bool_or(F.coalesce(name.rlike(OUTER_WS) | name.rlike(DOUBLE_WS), F.lit(False)))
        .alias("padded_name"),
        F.bool_or(F.col("n") > 1).alias("repeated_row"))
    keys = per_row.where(is_valid_key(name)).select("Company_ID", canon.alias("canon")).distinct()
    shared_canon = keys.groupBy("canon").agg(F.count("*").alias("n_ids")) \
        .where(F.col("n_ids") > 1)
    shared_ids = keys.join(shared_canon, "canon", "left_semi").select("Company_ID").distinct() \
        .withColumn("shared_name", F.lit(True))
    flags = per_id.join(shared_ids, "Company_ID", "left")
    issues = F.array(
        F.when(F.col("invalid_name"), F.lit("invalid_name")),
        F.when(F.col("padded_name"), F.lit("padded_name")),
        F.when(F.col("repeated_row"), F.lit("repeated_row")),
        F.when(F.col("shared_name"), F.lit("shared_name")))
    out = flags.select("Company_ID", "n_rows", F.explode(issues).alias("issue"))
    return out.where(F.col("issue").isNotNull()) \
        .select("Company_ID", "issue", F.col("n_rows").cast("bigint"))


def symbols_not_listed(symbols: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct map rows with a valid ticker that the security master does not list."""
    valid = symbols.where(is_valid_key("Stock_Symbol")).distinct()
    return valid.join(listings.select("Stock_Symbol"), "Stock_Symbol", "left_anti") \
        .select("Company_Name", "Company_ID", "Stock_Name", "Stock_Symbol", "Stock_Region",
                "Stock_Currency")


def shared_tickers(symbols: DataFrame) -> DataFrame:
    """Valid tickers held by two or more Company_IDs."""
    valid = symbols.where(is_valid_key("Stock_Symbol"))
    per = valid.groupBy("Stock_Symbol").agg(
        F.sort_array(F.collect_set("Company_ID")).alias("company_ids"))
    return per.select("Stock_Symbol", F.size("company_ids").cast("bigint").alias("n_companies"),
                      "company_ids").where(F.col("n_companies") >= 2)


def tickers_without_bars(symbols: DataFrame, bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Valid map tickers with no price history, and whether they are still listed."""
    valid = symbols.where(is_valid_key("Stock_Symbol"))
    per = valid.groupBy("Stock_Symbol").agg(F.count_distinct("Company_ID").alias("n_companies"))
    # one row per ticker before the join: a long history must not become its build side
    known = bars.select("Stock_Symbol").distinct()
    missing = per.join(known, "Stock_Symbol", "left_anti")
    listed = listings.select("Stock_Symbol").withColumn("listed", F.lit(True))
    return missing.join(listed, "Stock_Symbol", "left").select(
        "Stock_Symbol", F.coalesce("listed", F.lit(False)).alias("listed"),
        F.col("n_companies").cast("bigint"))


def ticker_company_groups(symbols: DataFrame) -> DataFrame:
    """Companies linked through shared tickers, as connected components."""
    edges = symbols.where(is_valid_key("Stock_Symbol")).select("Company_ID", "Stock_Symbol")
    groups = bipartite_components(edges, "Company_ID", "Stock_Symbol")
    sizes = edges.join(groups, "Company_ID").groupBy("group_id").agg(
        F.count_distinct("Company_ID").alias("n_companies"),
        F.count_distinct("Stock_Symbol").alias("n_tickers"))
    return groups.join(sizes, "group_id").select(
        "Company_ID", "group_id", F.col("n_companies").cast("bigint"),
        F.col("n_tickers").cast("bigint"))


def alias_groups(watchlist: DataFrame) -> DataFrame:
    """Watched companies linked through shared normalized aliases."""
    edges = company_aliases(watchlist)
    groups = bipartite_components(edges, "Company_Name", "alias")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n_companies"))
    return groups.join(sizes, "group_id").select("Company_Name", "group_id",
                                                 F.col("n_companies").cast("bigint"))


__all__ = ["company_list_issues", "symbols_not_listed", "shared_tickers", "tickers_without_bars",
           "ticker_company_groups", "alias_groups"]
