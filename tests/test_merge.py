import datetime as dt
import tempfile

import pytest

from tickerscope import jobs
from tickerscope.operators import merge
from tickerscope.plans.schemas import QUOTES_SCHEMA
from tickerscope.sources import csv_files


def test_upsert_replaces_keys_keeps_others_and_is_idempotent(spark):
    table = tempfile.mkdtemp(prefix="hist-") + "/t"
    ddl = "k string, d date, v double, run date"
    r1 = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.0, dt.date(2024, 2, 1)),
                                (None, dt.date(2024, 1, 1), 2.0, dt.date(2024, 2, 1))], ddl)
    r2 = spark.createDataFrame([("a", dt.date(2024, 1, 1), 5.0, dt.date(2024, 2, 2)),
                                ("b", dt.date(2024, 1, 2), 3.0, dt.date(2024, 2, 2))], ddl)
    merge.upsert(spark, table, r1, ["k", "d"], "run")
    merge.upsert(spark, table, r2, ["k", "d"], "run")
    first = sorted(map(tuple, merge.read_latest(spark, table).collect()), key=str)
    merge.upsert(spark, table, r2, ["k", "d"], "run")
    merge.upsert(spark, table, r1, ["k", "d"], "run")
    again = sorted(map(tuple, merge.read_latest(spark, table).collect()), key=str)
    assert first == again
    assert sorted(((k, v) for k, _, v, _ in first), key=str) == sorted(
        [("a", 5.0), (None, 2.0), ("b", 3.0)], key=str)


def test_snapshots_are_replaced_and_served(spark, sf_small, tmp_path):
    folder = str(tmp_path / "quotes")
    with pytest.raises(LookupError):
        jobs.export_quotes_json(spark, sf_small, folder)
    jobs.refresh_quotes_from_replies(spark, sf_small, folder)
    n = jobs.refresh_quotes_from_bars(spark, sf_small, folder).count()
    assert jobs.export_quotes_json(spark, sf_small, folder).count() == n
    empty = spark.createDataFrame([], QUOTES_SCHEMA)
    with pytest.raises(csv_files.EmptySnapshotError):
        csv_files.write_decimal_comma_csv(empty, merge.next_path(spark, folder))
    assert jobs.export_quotes_json(spark, sf_small, folder).count() == n
