"""Refreshes and streams over several runs, on rows that are made up for the test."""

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from tickerscope.operators.mentions import match_mentions
from tickerscope.operators.similarity import candidate_pairs, gram_rarity, jaccard, name_sets, similar_name_pairs
from tickerscope.plans import insights
from tickerscope.plans.insights import company_news_terms
from tickerscope.plans.refresh_runs import read_log, refresh_dataset, requests_to_repeat
from tickerscope.plans.schemas import RESPONSES_SCHEMA
from tickerscope.sources.csv_files import read_csv, string_schema, write_csv
from tickerscope.streaming.symbols import start_symbol_snapshot, stored_symbols

RUN = dt.date(2024, 2, 27)


def _reply(number, key, payload, hour, kind="symbol_search", run=RUN):
    at = dt.datetime.combine(run, dt.time(hour))
    return (number, kind, key, run, at, at, payload)


def _symbols(*names):
    return json.dumps({"bestMatches": [{"1. symbol": n, "9. matchScore": "0.9"} for n in names]})


def test_an_empty_run_leaves_the_snapshot_and_the_log_says_so(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    days = [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]
    batches = [[], [("a\n\"b\"", "x"), ("c", "y")], [], [(None, None), ("c", "y"), ("c", "y")]]

    def run(k):
        refresh_dataset(spark, str(tmp_path), "names", days[k],
                        spark.createDataFrame(batches[k], "name string, place string"), write_csv,
                        lambda path: read_csv(spark, path, string_schema(["name", "place"])))

    for k in range(4):
        run(k)
    want = [(days[0], 0, False, None, 0), (days[1], 2, True, days[1], 2), (days[2], 0, False, days[1], 2),
            (days[3], 3, True, days[3], 3)]

    def log():
        return sorted((r.run_date, r.new_rows, r.replaced, r.stored_run, r.stored_rows)
                      for r in read_log(spark, str(tmp_path)).collect())
    assert log() == want
    run(3)
    assert log() == want


def test_streamed_snapshot_is_right_after_each_stop(spark, tmp_path):
    companies = spark.createDataFrame([("Acme", "1"), ("Acme", "1"), ("Bolt", "2"), ("N/A", "3"), ("Twin", "1")],
                                      "Company_Name string, Company_ID string")
    landed = [
        [_reply(1, "1", _symbols("ACM", "ACN"), 9), _reply(2, "2", _symbols("BLT"), 12), _reply(9, "3", _symbols("X"), 9)],
        [_reply(3, "1", _symbols("ACX"), 10), _reply(4, "2", _symbols("OLD"), 8), _reply(3, "1", _symbols("ACX"), 10)],
        [_reply(5, "2", "{}", 13), _reply(6, "1", _symbols("NEXT"), 9, run=RUN + dt.timedelta(1))],
        [_reply(1, "1", _symbols("ACM", "ACN"), 9)],
    ]
    want = [{("Acme", "ACM"), ("Acme", "ACN"), ("Twin", "ACM"), ("Twin", "ACN"), ("Bolt", "BLT")},
            {("Acme", "ACX"), ("Twin", "ACX"), ("Bolt", "BLT")}, {("Acme", "ACX"), ("Twin", "ACX")}]
    want.append(want[-1])
    snapshot = str(tmp_path / "symbols")
    assert stored_symbols(spark, snapshot).count() == 0
    for k, rows in enumerate(landed):
        spark.createDataFrame(rows, RESPONSES_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"landing/part={k}"))
        start_symbol_snapshot(spark, str(tmp_path / "landing/*"), companies, RUN, snapshot,
                              str(tmp_path / "progress")).awaitTermination()
        rows = stored_symbols(spark, snapshot).collect()
        assert {(r.Company_Name, r.Stock_Symbol) for r in rows} == want[k] and len(rows) == len(want[k])


def test_a_long_stream_keeps_its_last_versions_only(spark, tmp_path):
    companies = spark.createDataFrame([("Acme", "1")], "Company_Name string, Company_ID string")
    for k in range(4):
        spark.createDataFrame([_reply(k, "1", _symbols(f"T{k}"), k)], RESPONSES_SCHEMA).coalesce(1) \
            .write.parquet(str(tmp_path / f"landing/part={k}"))
    kept = tmp_path / "symbols"
    (kept / "v000000").mkdir(parents=True)

    def one_file_at_a_time(*args):
        from tickerscope.streaming import common, symbols
        start = common.start_file_stream
        symbols.start_file_stream = lambda *a: start(*a, max_files_per_trigger=1)
        try:
            return start_symbol_snapshot(*args)
        finally:
            symbols.start_file_stream = start
    one_file_at_a_time(spark, str(tmp_path / "landing/*"), companies, RUN, str(kept),
                       str(tmp_path / "progress")).awaitTermination()
    assert [r.Stock_Symbol for r in stored_symbols(spark, str(kept)).collect()] == ["T3"]
    assert sorted(p.name for p in Path(kept).glob("v*")) == ["v000000", "v000003", "v000004"]


def test_only_requests_without_an_answer_are_repeated(spark):
    companies = spark.createDataFrame([(str(i), f"C{i}") for i in range(1, 6)] + [("6", "N/A")],
                                      "Company_ID string, Company_Name string")
    early = RUN - dt.timedelta(3)
    replies = spark.createDataFrame([
        _reply(1, "1", "no json", 9), _reply(2, "1", _symbols("A"), 10), _reply(3, "2", "no json", 9),
        _reply(4, "2", _symbols("B"), 9, run=early), _reply(5, "3", '{"Note": "quota"}', 9),
        _reply(6, "4", _symbols(), 9), _reply(7, "gone", None, 9)], RESPONSES_SCHEMA)
    none = spark.createDataFrame([], "Stock_Symbol string, Company_Name string")
    got = {tuple(r) for r in requests_to_repeat(companies, none, none, replies).collect()}
    assert got == {("symbol_search", "2", "malformed", early), ("symbol_search", "3", "missing_root", None),
                   ("symbol_search", "5", "no_response", None)}


def test_terms_are_those_that_other_news_lack(spark):
    watch = spark.createDataFrame([("Acme Motors", None, None)], "Company_Name string, "
                                  "Alternative_Company_Name_1 string, Alternative_Company_Name_2 string")
    black = spark.createDataFrame([(None,)], "Source_URI string")
    texts = [("Acme Motors: recall, RECALL", "today"), ("acme motors", "recall today"), ("Weather", "today"),
             ("Sport", "today motors")]
    rows = [(i, title, body, "eng", "news", "x", dt.date(2024, 2, 20)) for i, (title, body) in enumerate(texts)]
    articles = spark.createDataFrame([*rows, rows[0]], "article_id long, title string, body string, lang string, "
                                     "data_type string, source_uri string, date date")
    got = [tuple(r) for r in company_news_terms(watch, black, articles).collect()]
    assert got == [("Acme Motors", "eng", "recall", 1, 2, 1.386294), ("Acme Motors", "eng", "today", 2, 2, 0.0)]


def test_words_are_counted_once_for_companies_found_in_the_same_articles(spark, monkeypatch):
    watch = spark.createDataFrame([("Acme Motors", "Acme", None), ("Acme Bank", "ACME", "Acme recall"),
                                   ("Acme", None, None), ("Sport", "Acme", "N/A")], "Company_Name string, "
                                  "Alternative_Company_Name_1 string, Alternative_Company_Name_2 string")
    black = spark.createDataFrame([(None,)], "Source_URI string")
    texts = [("Acme", "motors bank recall"), ("acme recall", "motors"), ("Weather", "today"), ("Sport", "today")]
    articles = spark.createDataFrame([(i, title, body, "eng", "news", "x", dt.date(2024, 2, 20))
                                      for i, (title, body) in enumerate(texts)], "article_id long, title string, "
                                     "body string, lang string, data_type string, source_uri string, date date")
    searched = []
    monkeypatch.setattr(insights, "match_mentions", lambda rows, aliases: searched.extend(
        tuple(r) for r in aliases.collect()) or match_mentions(rows, aliases))
    got = company_news_terms(watch, black, articles, n=2).collect()
    assert sorted(searched) == [("acme", "acme"), ("acme|sport", "acme"), ("acme|sport", "sport")]
    terms = {}
    for r in sorted(got, key=lambda r: (r.Company_Name, r.term_rank)):
        terms.setdefault(r.Company_Name, []).append((r.term, r.n_articles, r.score))
    assert terms == {"Acme": [("motors", 2, 1.386294), ("recall", 2, 1.386294)],
                     "Acme Bank": [("motors", 2, 1.386294)],
                     "Acme Motors": [("recall", 2, 1.386294), ("bank", 1, 0.693147)],
                     "Sport": [("motors", 2, 0.575364), ("recall", 2, 0.575364)]}


def test_places_of_shared_trigrams_rule_out_pairs_but_no_match(spark):
    stems = ["north", "south", "solar", "metal", "water", "power", "grand", "delta"]
    names = [(f"{a} {b} ag",) for a in stems for b in stems if a != b] + [("ag",), ("solar",), ("",)]
    left = name_sets(spark.createDataFrame(names, "name string"), "name", "l_key").cache()
    right = name_sets(spark.createDataFrame(names[::2], "name string"), "name", "r_key").cache()
    every = left.crossJoin(right.withColumnRenamed("grams", "others")) \
        .select("l_key", "r_key", jaccard("grams", "others").alias("score")).where("score > 0.299")
    want = {(r.l_key, r.r_key) for r in every.collect()}
    assert {(r.l_key, r.r_key) for r in similar_name_pairs(left, right, 0.299).collect()} == want
    rarity = gram_rarity(left, right)
    sharing = left.select("l_key", F.explode("grams").alias("gram")).join(
        right.select("r_key", F.explode("grams").alias("gram")), "gram").select("l_key", "r_key").distinct().count()
    assert candidate_pairs(left, right, 0.8, rarity).count() < sharing / 5
