"""A date-partitioned history on rows that are made up for the test."""

import datetime as dt
from pathlib import Path

from tickerscope.operators.history import apply_run, read_history

DAYS = [dt.date(2024, 2, d) for d in range(1, 5)]
RUNS = [dt.date(2024, 3, d) for d in (1, 2)]
DDL = "ticker string, day date, price double, run date"


def test_runs_in_any_order_give_the_latest_rows_and_touch_their_dates_only(spark, tmp_path):
    table = str(tmp_path / "history")
    backfill = [("a", d, 1.0, None) for d in DAYS] + [(None, DAYS[0], 2.0, None), ("a", None, 3.0, None)]
    first = [("a", DAYS[2], 5.0, RUNS[0]), ("a", DAYS[3], 5.0, RUNS[0]), ("b", DAYS[3], 6.0, RUNS[0])]
    second = [("a", DAYS[3], 7.0, RUNS[1]), (None, None, 8.0, RUNS[1])]
    frames = [spark.createDataFrame(rows, DDL) for rows in (backfill, first, second)]

    def load(k):
        apply_run(spark, table, frames[k], ["ticker", "day"], "day", "run")

    def files(day):
        return sorted(p.name for p in Path(table, f"day={day}").glob("*.parquet"))

    assert read_history(spark, table, frames[0].schema).count() == 0
    load(0)
    untouched, rewritten = files(DAYS[0]), files(DAYS[3])
    load(1)
    load(2)
    assert files(DAYS[0]) == untouched and files(DAYS[3]) != rewritten
    want = sorted([*backfill[:2], backfill[4], backfill[5], first[0], first[2], *second], key=str)
    for again in (None, 0, 2, 1):
        if again is not None:
            load(again)
        rows = read_history(spark, table, frames[0].schema).collect()
        assert sorted(map(tuple, rows), key=str) == want
