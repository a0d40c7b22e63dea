"""Small table helpers: batch unions and rendering as text."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_batches(spark: SparkSession, batches: Iterable[DataFrame], schema: StructType) -> DataFrame:
    """All rows of the batches in the columns of ``schema``; no batches give the empty table."""
    rows = (b.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) for b in batches)
    return reduce(DataFrame.unionByName, rows, spark.createDataFrame([], schema))






def render_strings(df: DataFrame, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss'Z'") -> DataFrame:
    """Every value as text, '' when absent (dates 'yyyy-MM-dd', timestamps ISO UTC)."""
    cols = []
    for f in df.schema.fields:
        kind = f.dataType.typeName()
        if kind == "timestamp":
            text = F.date_format(F.col(f.name), timestamp_format)
        elif kind == "date":
            text = F.date_format(F.col(f.name), "yyyy-MM-dd")
        elif kind in ("struct", "array", "map"):
            text = F.to_json(F.col(f.name))
        else:
            text = F.col(f.name).cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(f.name))
    return df.select(*cols)
