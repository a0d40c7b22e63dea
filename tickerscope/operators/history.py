"""Lasting keyed histories, stored by date so that a run rewrites only the dates it touches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerscope.operators.merge import path_exists
from tickerscope.operators.ranking import top_n_per_group
from tickerscope.session import scratch_path


def read_history(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The stored rows; none where nothing has been stored yet."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir).select(schema.names)


def apply_run(spark: SparkSession, table_dir: str, updates: DataFrame, key_cols: Sequence[str],
              date_col: str, newest: str) -> None:
    """Replace stored rows of ``updates``' keys (NULLs equal), keep the other ones.

    Of a key's rows the one with the greatest ``newest`` stays (NULL is the
    least), the update's if they are equal, so any run may be applied again, in
    any order.  The dates that ``updates`` holds are read, merged and written to a
    scratch folder first, and only then put in place of the stored ones.  If that
    is cut short, each date still holds all its rows, old or new, and applying the
    run again completes it.
    """
    stored = read_history(spark, table_dir, updates.schema)
    dates = updates.select(F.col(date_col).alias("_date")).distinct()
    touched = stored.join(F.broadcast(dates), F.col(date_col).eqNullSafe(F.col("_date")), "left_semi")
    rows = updates.withColumn("_new", F.lit(True)).unionByName(touched.withColumn("_new", F.lit(False)))
    merged = top_n_per_group(rows, key_cols, [F.col(newest).desc_nulls_last(), F.col("_new").desc()],
                             1, "_pick").drop("_new", "_pick")
    path = scratch_path(spark, "merged-dates")
    merged.write.parquet(path)
    spark.read.parquet(path).repartition(date_col).write.partitionBy(date_col).mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").parquet(table_dir)


__all__ = ["apply_run", "read_history"]
