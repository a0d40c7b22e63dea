import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickerscope.functions import (decimal_text_value, digits_value, format_decimal_comma,
                                   is_valid_key, normalize_name, percent_encode, scrub_text,
                                   shortest_decimal_text, strip_unicode_space)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    ("Acme Motors", "Acme%20Motors"),
    ("Müller & Söhne", "M%C3%BCller%20%26%20S%C3%B6hne"),
    ("a*b~c+d", "a%2Ab~c%2Bd"),
    (" lead", "%20lead"),
    ("x-y.z_", "x-y.z_"),
])
def test_percent_encode(spark, value, expected):
    assert one(spark, percent_encode, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("  Acme   Motors, Inc. ", "acme motors inc"),
    ("OF-THE", "of the"),
    ("Müller & Söhne", "müller söhne"),
    ("Äbc", "a bc"),  # a combining mark separates words
    ("&&", ""),
])
def test_normalize_name(spark, value, expected):
    assert one(spark, normalize_name, value) == expected


def test_strip_unicode_space_keeps_case_and_inner(spark):
    assert one(spark, strip_unicode_space, " \tSpam.Example.com \n") == "Spam.Example.com"
    assert one(spark, strip_unicode_space, "a b") == "a b"


def test_scrub_text_is_idempotent(spark):
    once = one(spark, scrub_text, "Acme rises, again;\nshares up\r")
    assert once == "Acme rises again shares up\r"
    assert one(spark, scrub_text, once) == once


@pytest.mark.parametrize("value,expected", [
    (1234.5, "1234,50"), (2.675, "2,67"), (0.125, "0,12"), (0.005, "0,01"), (1e10, "10000000000,00"),
    (None, None),
])
def test_format_decimal_comma(spark, value, expected):
    assert one(spark, format_decimal_comma, value, "v double") == expected


@pytest.mark.parametrize("value,expected", [
    (0.25, "0.25"), (1.0, "1.0"), (1e-4, "0.0001"), (-0.5, "-0.5"), (-0.0, "-0.0"), (None, None),
])
def test_shortest_decimal_text(spark, value, expected):
    assert one(spark, shortest_decimal_text, value, "v double") == expected


@pytest.mark.parametrize("value,expected", [
    ("1.5", 1.5), ("-2.6750", -2.675), ("+3", 3.0), ("NaN", None), ("", None), ("1e5", None),
    ("n/a", None), (None, None), (".5", None),
])
def test_decimal_text_value(spark, value, expected):
    assert one(spark, decimal_text_value, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("1000", 1000), ("3000000000", 3000000000), ("12.5", None), ("None", None), ("-1", None),
])
def test_digits_value(spark, value, expected):
    assert one(spark, digits_value, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("NA", True), ("N/A", False), ("", False), (None, False), (" N/A", True),
])
def test_is_valid_key(spark, value, expected):
    assert one(spark, is_valid_key, value) is expected


def test_date_literal_types():
    from tickerscope.plans.news import window_bounds
    assert window_bounds("2024-03-01") == (dt.date(2024, 1, 31), dt.date(2024, 3, 1))


def test_snapshot_write_refuses_empty_table_and_keeps_old(spark, tmp_path):
    from tickerscope.sources import csv_files
    path = str(tmp_path / "snap")
    df = spark.createDataFrame([("NA", "007", "")], "a string, b string, c string")
    csv_files.write_csv(df, path)
    with pytest.raises(csv_files.EmptySnapshotError):
        csv_files.write_csv(df.where("false"), path)
    back = csv_files.read_csv(spark, path, csv_files.string_schema(["a", "b", "c"])).collect()
    assert [tuple(r) for r in back] == [("NA", "007", "")]


def test_render_strings_and_field_groups(spark):
    from tickerscope.operators.frames import render_strings
    from tickerscope.plans.news import select_article_fields
    df = spark.createDataFrame([(1, None, dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 8, 30), 0.25)],
                               "article_id bigint, title string, date date, date_time timestamp, "
                               "sentiment double")
    assert tuple(render_strings(df).first()) == ("1", "", "2024-03-01", "2024-03-01T08:30:00Z",
                                                 "0.25")
    arts = spark.createDataFrame([(1, "T", "Bödy text")], "article_id bigint, title string, body string")
    cut = select_article_fields(arts, include=("title", "body"), body_len=3).first()
    assert tuple(cut) == (1, "T", "Böd")


def test_quotes_snapshot_text_and_read_back(spark, tmp_path):
    from tickerscope.plans.schemas import QUOTES_SCHEMA
    from tickerscope.sources import csv_files
    rows = [("Acme Motors", "1", "ACM", dt.date(2024, 3, 1), 1234.5, 1000, "United States", "USD"),
            ("Acme Motors", "1", "ACM", dt.date(2024, 2, 29), 2.675, 0, "United States", "USD"),
            ("Acme; \"Q\"", "007", "NA", dt.date(2024, 2, 27), 0.125, 3000000000, None, "EUR")]
    df = spark.createDataFrame(rows, QUOTES_SCHEMA)
    path = str(tmp_path / "quotes")
    csv_files.write_decimal_comma_csv(df, path)
    header = "Company_Name;Company_ID;Stock_Symbol;Date;Stock_price;Volume;Stock_Region;Stock_Currency"
    lines = csv_files.read_lines(spark, path, header).collect()
    assert [r.line for r in lines if r.line_no == 1] == [header]
    assert sorted(r.line for r in lines if r.line_no != 1) == sorted([
        "Acme Motors;1;ACM;2024-03-01;1234,50;1000;United States;USD",
        "Acme Motors;1;ACM;2024-02-29;2,67;0;United States;USD",
        '"Acme; ""Q""";007;NA;2024-02-27;0,12;3000000000;;EUR'])
    assert sorted(r.line_no for r in lines) == [1, 2, 3, 4]
    back = csv_files.read_decimal_comma_csv(spark, path, QUOTES_SCHEMA).collect()
    got = {r.Company_ID: (r.Stock_price, r.Stock_Region, r.Stock_Symbol) for r in back}
    assert got["007"] == (0.12, None, "NA") and got["1"][0] in (1234.5, 2.67)


def test_news_snapshot_text(spark, tmp_path):
    from tickerscope.jobs import write_news_snapshot
    from tickerscope.plans.news import NEWS_COLUMNS
    from tickerscope.plans.schemas import NEWS_SCHEMA
    from tickerscope.sources import csv_files
    rows = [("Acme", 'Say "hi"\rnow', "eng", "https://n.example.com/a1", dt.date(2024, 3, 1), "08:30:00",
             dt.datetime(2024, 3, 1, 8, 30), None, 0.0001, "{}", 42, "Example", 1200, None),
            ("Acme", "Plain", "deu", None, dt.date(2024, 2, 28), None, None, None, None, None, None,
             "Beispiel", None, "Germany")]
    path = str(tmp_path / "news")
    write_news_snapshot(spark.createDataFrame(rows, NEWS_SCHEMA), path)
    header = ",".join(NEWS_COLUMNS)
    lines = sorted(r.line for r in csv_files.read_lines(spark, path, header).collect() if r.line_no != 1)
    assert lines == sorted([
        'Acme,"Say ""hi""\rnow",eng,https://n.example.com/a1,2024-03-01,08:30:00,2024-03-01T08:30:00Z,,0.0001,{},42,Example,1200,',
        "Acme,Plain,deu,,2024-02-28,,,,,,,Beispiel,,Germany"])
    back = csv_files.read_csv(spark, path, NEWS_SCHEMA, null_text="").collect()
    assert sorted((r.Title, r.Sentiment) for r in back) == [("Plain", None), ('Say "hi"\rnow', 0.0001)]


def test_lake_copy_publishes_one_named_file(spark, tmp_path):
    from tickerscope.sources import lake
    src = tmp_path / "src.csv"
    src.write_text("id;name;target\n007;Acme;1,5\n", encoding="utf-8")
    out_dir = tmp_path / "lake"
    out_dir.mkdir()
    target = lake.publish_single_csv(lake.read_raw_csv(spark, str(src), ";"), str(out_dir / "targets.csv"))
    assert target.endswith("targets.csv")
    names = [p.name for p in out_dir.iterdir() if not p.name.endswith(".crc")]
    assert names == ["targets.csv"]
    assert (out_dir / "targets.csv").read_text(encoding="utf-8") == 'id,name,target\n007,Acme,"1,5"\n'


def test_decimal_text_keeps_every_digit(spark):
    pick = random.Random(4)
    values = [pick.uniform(-1, 1) * 10.0 ** pick.randint(-30, 12) for _ in range(5000)] \
        + [k / 255 for k in range(-255, 256)] + [2.0 ** -44, 2e-3, 1e23, 5e-324, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for value, text in df.select("v", shortest_decimal_text("v")).collect():
        want = format(Decimal(repr(value)), "f")
        want = repr(value) if value == 0 else want if "." in want else want + ".0"
        assert float(text) == value and len(text) == len(want), (text, want)
    odd = spark.createDataFrame([(float("nan"),), (float("-inf"),), (None,)], "v double")
    assert [r[0] for r in odd.select(shortest_decimal_text("v")).collect()] == [None] * 3


def test_lines_of_many_files_are_numbered_once_each(spark, tmp_path):
    from tickerscope.sources import csv_files
    path, out = str(tmp_path / "lines"), str(tmp_path / "numbered")
    csv_files.write_csv(spark.range(0, 400_000, numPartitions=7), path)
    csv_files.read_lines(spark, path, "id").write.parquet(out)
    got = spark.read.parquet(out).selectExpr("count(distinct line_no)", "min(line_no)", "max(line_no)",
                                             "count(distinct line)").first()
    assert tuple(got) == (400_001, 1, 400_001, 400_001)


def test_union_of_batches(spark):
    from tickerscope.operators.frames import union_batches
    schema = spark.range(0).schema
    assert union_batches(spark, [], schema).count() == 0
    assert union_batches(spark, [spark.range(2), spark.range(3)], schema).count() == 5
