"""Company market intelligence on Spark.

Resolve company names to stock tickers, build clean daily quote tables and
find each company's recent news, either from provider-side tables (security
master, daily bars, article corpus) or from landed JSON replies, and publish
the results as CSV snapshots or JSON records.  Every job is a DataFrame plan
built from Spark's own expressions.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
