"""Top-n per group and latest-version selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    n: int | None, rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..n per group by ``row_number`` (``n=None`` keeps all).

    ``row_number() <= n`` is planned with a partial window-group limit before
    the shuffle, so each map task forwards at most n rows per group and a
    very large group never reaches one task whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col(rank_col) <= n)



def latest_versions_top_n(df: DataFrame, group_col: str, item_col: str, version_col: str,
                          n: int | None) -> DataFrame:
    """Per group, the n greatest items, each at its greatest version.

    Both windows are clustered by ``group_col``, so one shuffle serves both;
    ``dense_rank() <= n`` keeps all versions of the n latest items and gets
    a partial limit before the shuffle, then ``row_number() = 1`` per item
    keeps its latest version (identical copies collapse to one).
    """
    items = Window.partitionBy(group_col).orderBy(F.col(item_col).desc())
    versions = Window.partitionBy(group_col, item_col).orderBy(F.col(version_col).desc())
    ranked = df.withColumn("_item_rank", F.dense_rank().over(items))
    if n is not None:
        ranked = ranked.where(F.col("_item_rank") <= n)
    latest = ranked.withColumn("_version", F.row_number().over(versions)) \
        .where(F.col("_version") == 1).drop("_version")
    return latest.withColumnRenamed("_item_rank", "item_rank")
