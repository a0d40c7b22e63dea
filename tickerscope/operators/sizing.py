"""Size-checked broadcast.

A side is broadcast only when it is proven small: at most ``max_rows`` rows,
checked with a bounded ``limit(max_rows + 1).count()``.  Larger sides are
left to a shuffle join (and AQE, which still broadcasts when runtime sizes
allow and splits skewed partitions otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default row bound for broadcasting a dimension (names, tickers, URIs).
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
