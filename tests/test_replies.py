"""Reply parsing on hand-built replies (all payloads here are made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tickerscope.operators import replies as rp
from tickerscope.plans import news_replies, quotes, symbols

RUN = dt.date(2024, 2, 27)
T0 = dt.datetime(2024, 2, 27, 5, 0, 0)

SYMBOL_OK = json.dumps({"bestMatches": [
    {"1. symbol": "ACM", "2. name": "Acme Motors, Inc.", "4. region": "United States",
     "8. currency": "USD", "9. matchScore": "0.8571"},
    {"1. symbol": "NA", "2. name": "Acme Motors", "4. region": "Germany", "8. currency": "EUR",
     "9. matchScore": "0.2991"},
    {"1. symbol": "ACX", "2. name": "Acx", "4. region": "Germany", "8. currency": "EUR",
     "9. matchScore": "0.2990"},
    {"1. symbol": "ACN", "2. name": "Acn", "4. region": "Germany", "8. currency": "EUR",
     "9. matchScore": "NaN"}]})

SERIES_OK = json.dumps({"Time Series (Daily)": {
    "2024-03-01": {"5. adjusted close": "1234.5000", "6. volume": "1000"},
    "2024-02-29": {"5. adjusted close": "-2.6750", "6. volume": "0"},
    "2024-02-28": {"6. volume": "7"},
    "2024-02-27": {"5. adjusted close": "0.1250", "6. volume": "3000000000"}}})


def responses(spark, rows):
    ddl = ("response_id bigint, kind string, request_key string, run_date date, "
           "requested_at timestamp, received_at timestamp, payload string")
    return spark.createDataFrame(rows, ddl)


def test_symbol_replies_statuses_and_rows(spark):
    companies = spark.createDataFrame(
        [("Acme Motors", "1"), ("Müller & Söhne", "2"), ("N/A", "3"), ("", "4"), (None, "5"),
         ("Globex", "6"), ("Initech", "7")], "Company_Name string, Company_ID string")
    resp = responses(spark, [
        (1, "symbol_search", "1", RUN, T0, T0, SYMBOL_OK),
        (1, "symbol_search", "1", RUN, T0, T0, SYMBOL_OK),  # landed twice
        (2, "symbol_search", "2", RUN, T0, T0, '{"Note": "limit reached"}'),
        (3, "symbol_search", "6", RUN, T0, T0, "<html>"),
        (4, "symbol_search", "6", RUN, T0, T0 + dt.timedelta(minutes=1), '{"bestMatches": []}'),
    ])
    rows = symbols.resolve_symbols_from_replies(companies, resp, RUN).collect()
    assert sorted((r.Stock_Symbol, r.Stock_Name) for r in rows) == [
        ("ACM", "Acme Motors, Inc."), ("NA", "Acme Motors")]
    report = {r.Company_ID: (r.status, r.n_rows, r.n_rejected)
              for r in symbols.symbol_refresh_report(companies, resp, RUN).collect()}
    assert report == {"1": ("ok", 2, 1), "2": ("missing_root", 0, 0), "3": ("skipped", 0, 0),
                      "4": ("skipped", 0, 0), "5": ("skipped", 0, 0), "6": ("empty", 0, 0),
                      "7": ("no_response", 0, 0)}


def test_quote_replies_reject_single_bars(spark):
    syms = spark.createDataFrame(
        [("Acme Motors", "1", "Acme Motors", "ACM", "United States", "USD"),
         ("Acme Motors", "1", "Acme Motors", "NA", "Germany", "EUR"),
         ("Other", "9", "Other", "N/A", None, None)],
        "Company_Name string, Company_ID string, Stock_Name string, Stock_Symbol string, "
        "Stock_Region string, Stock_Currency string")
    run = dt.date(2024, 3, 1)
    resp = responses(spark, [(10, "daily_series", "ACM", run, T0, T0, SERIES_OK),
                             (11, "daily_series", "NA", run, T0, T0, "<html>")])
    rows = quotes.refresh_quotes_from_replies(syms, resp, run).orderBy(F.col("Date").desc()).collect()
    assert [(r.Date.isoformat(), r.Stock_price, r.Volume) for r in rows] == [
        ("2024-03-01", 1234.5, 1000), ("2024-02-29", 2.675, 0), ("2024-02-27", 0.125, 3000000000)]
    report = {r.Stock_Symbol: (r.status, r.n_bars, r.n_rejected)
              for r in quotes.quote_refresh_report(syms, resp, run).collect()}
    assert report == {"ACM": ("ok", 3, 1), "NA": ("malformed", 0, 0), "N/A": ("skipped", 0, 0)}


def test_article_replies_keep_rows_with_missing_fields(spark):
    payload = json.dumps({"articles": {"results": [
        {"title": "Acme rises, again;\nshares up", "body": "Long text", "lang": "eng",
         "url": "https://news.example.com/a,1", "date": "2024-03-01", "time": "08:30:00",
         "dateTime": "2024-03-01T08:30:00Z", "image": "https://news.example.com/a.png",
         "sentiment": 0.25, "shares": {}, "wgt": 42,
         "source": {"title": "Example News", "ranking": {"importanceRank": 1200},
                    "location": {"country": {"label": {"eng": "Germany"}}}}},
        {"title": "Acme wächst", "lang": "deu", "date": "2024-02-28", "sentiment": None,
         "source": {"title": "Beispiel", "location": None}},
        "not an article"]}})
    run = dt.date(2024, 3, 1)
    watch = spark.createDataFrame([("Acme Motors", "Acme", "ACM Group")],
                                  "Company_Name string, Alternative_Company_Name_1 string, "
                                  "Alternative_Company_Name_2 string")
    resp = responses(spark, [(20, "article_search", "Acme Motors", run, T0, T0, payload)])
    rows = news_replies.refresh_news_from_replies(watch, resp, run).orderBy("Title").collect()
    assert len(rows) == 2
    a, b = rows
    assert a.Title == "Acme rises again shares up" and a.URL == "https://news.example.com/a1"
    assert a.publishedAt == dt.datetime(2024, 3, 1, 8, 30) and a.Sentiment == 0.25
    assert a.Shares == "{}" and a.Article_Weight == 42 and a.Source_Rank == 1200
    assert a.Source_Location == "Germany" and a.Time == "08:30:00"
    assert b.Title == "Acme wächst" and b.Sentiment is None and b.Source == "Beispiel"
    assert b.URL is None and b.Source_Location is None and b.Date == dt.date(2024, 2, 28)
    report = news_replies.news_refresh_report(watch, resp, run).first()
    assert (report.status, report.n_rows, report.n_rejected) == ("ok", 2, 1)


def test_reply_status_shapes(spark):
    run = dt.date(2024, 3, 1)
    late = T0 + dt.timedelta(hours=2)
    resp = responses(spark, [
        (1, "article_search", "A", run, T0, T0, '{"articles": {"results": "not available"}}'),
        (2, "article_search", "B", run, T0, T0, '{"articles": {"totalResults": 0}}'),
        (3, "article_search", "C", run, T0, T0, "null"),
        (4, "daily_series", "X", run, T0, late, '{"Time Series (Daily)": {}}'),
        (5, "daily_series", "Y", run, T0, T0, None),
        (6, "symbol_search", "1", run, T0, T0, '{"bestMatches": {"a": 1}}'),
        (7, "symbol_search", "1", run, T0, T0 + dt.timedelta(minutes=1), SYMBOL_OK),
    ])
    got = {r.response_id: (r.status, r.n_elements, r.chosen, r.late)
           for r in rp.reply_status(resp).collect()}
    assert got == {1: ("malformed", 0, True, False), 2: ("missing_root", 0, True, False),
                   3: ("malformed", 0, True, False), 4: ("empty", 0, True, True),
                   5: ("no_response", 0, True, False), 6: ("malformed", 0, False, False),
                   7: ("ok", 4, True, False)}


def test_reports_agree_with_flattened_rows(spark, sf_mid):
    from tickerscope.sources.tables import Tables
    t = Tables(spark, sf_mid)
    run = dt.date(2024, 3, 1)
    report = {r.Stock_Symbol: (r.n_bars, r.n_rejected)
              for r in quotes.quote_refresh_report(t.symbols, t.responses, run).collect()
              if r.status == "ok"}
    chosen = rp.chosen_replies(t.responses, rp.DAILY_SERIES, run)
    bars = rp.series_bars(chosen).groupBy("request_key").agg(
        F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r")).collect()
    flat = {r.request_key: (r.a, r.r) for r in bars}
    assert report and all(flat[k] == v for k, v in report.items())
    news_report = {r.Company_Name: r.n_rows
                   for r in news_replies.news_refresh_report(t.watchlist, t.responses, run).collect()
                   if r.status == "ok"}
    rows = news_replies.refresh_news_from_replies(t.watchlist, t.responses, run) \
        .groupBy("Company_Name").count().collect()
    assert news_report == {r.Company_Name: r["count"] for r in rows}


def test_only_strict_json_is_usable(spark):
    payloads = ['{"bestMatches": []} trailing', "{'bestMatches': []}", '{"bestMatches": [NaN]}',
                '{"bestMatches": []}]', '{"bestMatches": []}, {}', "", " ", "[]", '{"bestMatches": [',
                '{"bestMatches": []},{}]', '{"bestMatches": []},"end":"!"}',
                ' {"bestMatches": []} \n', '{"bestMatches": [{"9. matchScore": "1"}]}']
    resp = responses(spark, [(i, "symbol_search", str(i), RUN, T0, T0, p) for i, p in enumerate(payloads)])
    got = {r.response_id: r.status for r in rp.reply_status(resp).collect()}
    assert [got[i] for i in range(len(payloads))] == ["malformed"] * 11 + ["empty", "ok"]


def test_text_of_an_object_is_no_article(spark):
    payload = json.dumps({"articles": {"results": ['{"title": "x"}', {"title": "y"}, 3, None]}})
    resp = responses(spark, [(1, "article_search", "A", RUN, T0, T0, payload)])
    assert [(r.position, r.title) for r in rp.article_elements(resp).collect()] == [(2, "y")]
    count = rp.element_counts(resp, "article_search").first()
    assert (count.n_rows, count.n_rejected) == (1, 3)


def test_volume_that_does_not_fit_is_named(spark):
    bar = {"5. adjusted close": "1.0", "6. volume": "9" * 20}
    resp = responses(spark, [(1, "daily_series", "A", RUN, T0, T0,
                              json.dumps({"Time Series (Daily)": {"2024-03-01": bar}}))])
    row = rp.series_bars(resp).first()
    assert (row.accepted, row.reject_field, row.raw_value) == (False, "6. volume", "9" * 20)
