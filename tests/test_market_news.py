"""News joined with prices and with itself, on rows that are made up for the test."""

import datetime as dt

from tickerscope.operators.asof import next_point
from tickerscope.plans import news
from tickerscope.plans.insights import news_day_returns
from tickerscope.sources.tables import Tables

FRIDAY, SATURDAY, MONDAY, TUESDAY = (dt.date(2024, 2, d) for d in (2, 3, 5, 6))


def test_next_point_takes_the_first_day_on_or_after(spark):
    days = spark.createDataFrame([("a", FRIDAY), ("a", MONDAY), (None, TUESDAY)], "k string, day date")
    events = spark.createDataFrame([("a", FRIDAY, 1), ("a", SATURDAY, 2), ("a", SATURDAY, 3), ("a", TUESDAY, 4),
                                    ("b", FRIDAY, 5), (None, FRIDAY, 6)], "k string, day date, n int")
    got = {r.n: r.next_point for r in next_point(events, days, ["k"], "day").collect()}
    assert got == {1: FRIDAY, 2: MONDAY, 3: MONDAY, 4: None, 5: None, 6: TUESDAY}


def test_weekend_news_counts_on_monday(spark):
    t0 = dt.datetime(2024, 2, 1)
    bars = spark.createDataFrame(
        [("ACM", FRIDAY, 10.0, t0), ("ACM", MONDAY, -11.0, t0), ("ACM", MONDAY, -12.0, t0 + dt.timedelta(1)),
         ("ACM", TUESDAY, None, t0)], "Stock_Symbol string, Date date, adjusted_close double, updated_at timestamp")
    symbols = spark.createDataFrame(
        [("Acme", "1", "ACM"), ("Acme", "2", "ACM"), ("Acme", "1", "N/A"), ("acme", "3", "ACM")],
        "Company_Name string, Company_ID string, Stock_Symbol string")
    watch = spark.createDataFrame([("Acme", None, None)], "Company_Name string, "
                                  "Alternative_Company_Name_1 string, Alternative_Company_Name_2 string")
    black = spark.createDataFrame([(None,)], "Source_URI string")
    articles = spark.createDataFrame(
        [(i, "Acme", None, "eng", "news", "x", day, None, tone) for i, day, tone in (
            (1, FRIDAY, 1.0), (2, SATURDAY, 0.5), (2, SATURDAY, 0.5), (3, MONDAY, -0.1), (4, MONDAY, None),
            (5, SATURDAY, float("nan")), (6, TUESDAY, 1.0))],
        "article_id long, title string, body string, lang string, data_type string, source_uri string, date date, "
        "date_time timestamp, sentiment double")
    got = [tuple(r) for r in news_day_returns(symbols, bars, watch, black, articles).collect()]
    assert got == [("Acme", "ACM", MONDAY, 4, 1, 1, 12.0, 12.0 / 10.0 - 1)]


def test_originals_tell_null_from_empty_text(spark):
    at = lambda day: dt.datetime(2024, 2, day)
    rows = [(1, "A", "x", at(3), False), (2, "A", "x", at(2), False), (3, "A", "x", at(2), False),
            (4, "A", "x", at(1), True), (5, "A", None, at(1), False), (6, "A", "", at(9), True),
            (7, "A", None, at(9), True), (7, "A", None, at(9), True), (8, None, None, at(9), True),
            (9, "A1:x", "", at(1), False), (10, "A", "1:x", at(2), True)]
    articles = spark.createDataFrame([(*r, f"s{r[0]}") for r in rows],
                                     "article_id long, title string, body string, collected_at timestamp, "
                                     "is_duplicate boolean, source_uri string")
    got = {r.article_id: (r.original_id, r.original_source_uri) for r in news.article_originals(articles).collect()}
    assert got == {4: (2, "s2"), 6: (None, None), 7: (5, "s5"), 8: (None, None), 10: (None, None)}


def test_search_switches(spark, sf_small):
    t = Tables(spark, sf_small)
    tables = (t.watchlist, t.blacklist, t.articles)
    flagship = {tuple(r) for r in news.watchlist_news_top100(*tables).collect()}
    for groups in ((), ("image", "body")):
        found = news.search_news(*tables, include=groups)
        assert {tuple(r)[:3] for r in found.collect()} == flagship
    assert found.columns == ["Company_Name", "article_id", "news_rank", "image", "body"]
    assert news.news_refresh_diff(*tables, later="2024-02-29", earlier="2024-02-29").count() == 0
    there = news.news_refresh_diff(*tables, "2024-02-20", "2024-03-01").collect()
    back = news.news_refresh_diff(*tables, "2024-03-01", "2024-02-20").collect()
    swap = {"added": "dropped", "dropped": "added"}
    assert {(r[0], r[1], swap[r[2]]) for r in there} == {tuple(r)[:3] for r in back} and there
