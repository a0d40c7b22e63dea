"""The name match in blocks gives the matches of a plain cross join, and shuffles none of them."""

from pyspark.sql import functions as F

from tickerscope import jobs
from tickerscope.operators import similarity
from tickerscope.plans import symbols
from tickerscope.sources import csv_files

FORMS = ["Pharma AG", "Bank AG", "Inc.", "Logistik GmbH"]
STEMS = ["Nord", "Sola", "Meta", "Wasser", "Delta", "Grün"]
# Made-up names; the last three have no trigrams or no name.
NAMES = [f"{s} {f}" for s in STEMS for f in FORMS] + ["!!", "", None]


def _tables(spark):
    companies = spark.createDataFrame([(n, str(i)) for i, n in enumerate(NAMES)],
                                      "Company_Name string, Company_ID string")
    listings = spark.createDataFrame([(n, f"T{i:02}", None, "EUR") for i, n in enumerate(NAMES * 2)],
                                     "Stock_Name string, Stock_Symbol string, Stock_Region string, Stock_Currency string")
    return companies, listings


def _every_score(companies, listings):
    left = companies.withColumn("a", similarity.trigram_set(F.col("Company_Name"))).where("size(a) > 0")
    right = listings.withColumn("b", similarity.trigram_set(F.col("Stock_Name"))).where("size(b) > 0")
    rows = left.crossJoin(right).withColumn("score", similarity.jaccard("a", "b")).where("score > 0").collect()
    return {(r.Company_ID, r.Stock_Symbol): r.score for r in rows}


def _small_blocks(monkeypatch):
    monkeypatch.setattr(similarity, "LEFT_BLOCK", 7)
    monkeypatch.setattr(similarity, "RIGHT_BLOCK", 9)


def test_matches_of_many_blocks_equal_a_cross_join(spark, monkeypatch):
    _small_blocks(monkeypatch)
    companies, listings = _tables(spark)
    want = {k: s for k, s in _every_score(companies, listings).items() if s > 0.299}
    got = symbols.name_matches(companies, listings).collect()
    assert len(got) == len(want)
    assert {(r.Company_ID, r.Stock_Symbol): r.match_score for r in got} == want


def test_approximate_matches_are_not_shuffled(spark):
    plan = symbols.approx_name_matches(*_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Join" not in plan


def test_best_listings_of_many_blocks_are_ranked_by_score_and_symbol(spark, monkeypatch):
    _small_blocks(monkeypatch)
    companies, listings = _tables(spark)
    want = {}
    for (company, symbol), score in _every_score(companies, listings).items():
        want.setdefault(company, []).append((-score, symbol))
    want = {(c, i): s for c, found in want.items() for i, (_, s) in enumerate(sorted(found)[:5], 1)}
    got = symbols.top_listing_matches(companies, listings).collect()
    assert {(r.Company_ID, r.match_rank): r.Stock_Symbol for r in got} == want


def _stored_tables(spark, folder):
    for name, table in zip(("companies", "listings"), _tables(spark)):
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_symbols_snapshot_is_compressed_and_holds_the_returned_rows(spark, tmp_path):
    rows = jobs.resolve_symbols_from_listings(spark, _stored_tables(spark, tmp_path), str(tmp_path / "map"))
    stored = list((tmp_path / "map").rglob("part-*"))
    assert stored and all(p.name.endswith(".csv.gz") for p in stored)
    kept = spark.read.option("header", "true").csv([str(p) for p in stored])
    assert sorted(kept.select("Company_ID", "Stock_Symbol").collect()) == \
        sorted(rows.select("Company_ID", "Stock_Symbol").collect())


def test_best_match_is_enough_to_tell_that_a_company_has_one(spark):
    companies, listings = _tables(spark)
    every = symbols.resolve_symbols_from_listings(companies, listings)
    best = symbols.resolve_symbols_from_listings(companies, listings, best=1)
    assert best.count() == every.select("Company_ID").distinct().count() < every.count()


def test_stored_matches_are_read_back_without_keeping_them_in_memory(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda self, *level: kept.append(self) or self)
    assert jobs.load_symbols_snapshot_csv(spark, _stored_tables(spark, tmp_path)).count() > 0
    assert not kept


def test_snapshot_lines_are_those_of_the_csv_writer(spark, tmp_path):
    # made-up names that need quotes, keep their outer spaces or look like missing values
    names = ['Nord, Bank', 'Nord "Bank"', " Nord Bank ", "Nord\nBank", "#Nord Bank", "Nord\\ Bank"]
    companies = spark.createDataFrame([(n, f"00{i}") for i, n in enumerate(names)] + [("Nord", "")],
                                      "Company_Name string, Company_ID string")
    listings = spark.createDataFrame([(n, s, r, c) for n in names for s, r, c in
                                      [("NA", None, ""), ("NULL", "", None), ("007", " x ", "a,b")]],
                                     "Stock_Name string, Stock_Symbol string, Stock_Region string, Stock_Currency string")
    rows = symbols.resolve_symbols_from_listings(companies, listings)
    csv_files.write_csv(rows, str(tmp_path / "rows"))
    csv_files.write_csv_lines(symbols.symbol_snapshot_lines(companies, listings), str(tmp_path / "lines"),
                              symbols.SYMBOL_COLUMNS)
    want, got = ([p.read_text() for p in (tmp_path / d).glob("part-*")] for d in ("rows", "lines"))
    header = ",".join(symbols.SYMBOL_COLUMNS) + "\n"
    assert all(text.startswith(header) for text in got if text)
    assert sorted("".join(t.removeprefix(header) for t in got)) == sorted("".join(t.removeprefix(header) for t in want))
    stored = csv_files.read_csv(spark, str(tmp_path / "lines"), csv_files.string_schema(symbols.SYMBOL_COLUMNS))
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, rows.collect()))


def test_snapshot_without_matches_has_its_header(spark, tmp_path):
    none = spark.createDataFrame([], "line string")
    csv_files.write_csv_lines(none, str(tmp_path / "none"), ["a", "b"])
    assert "".join(p.read_text() for p in (tmp_path / "none").glob("part-*")) == "a,b\n"
    assert csv_files.read_csv(spark, str(tmp_path / "none"), csv_files.string_schema(["a", "b"])).isEmpty()


def test_few_names_are_matched_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LEAST_LEFT_BLOCK", 5)
    assert symbols.name_matches(*_tables(spark)).rdd.getNumPartitions() > 1
