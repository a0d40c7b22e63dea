"""Test helpers: DuckDB views over a data folder and multiset comparison."""

from __future__ import annotations

import json
import math
from collections import Counter

import duckdb

from tickerscope.sources.tables import TABLES, table_path


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    return con


def _json_form(text: str):
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return text


def _norm(v):
    if isinstance(v, str) and v[:1] in "{[":
        return _json_form(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_rows, ref_rows):
    a, b = bag(spark_rows), bag(ref_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: spark-only {only_a}; reference-only {only_b}")
