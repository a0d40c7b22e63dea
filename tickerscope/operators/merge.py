"""Stored tables that are replaced as a whole: snapshots and keyed histories.

Each write makes a complete new version folder (``v000001``, ...) next to the
previous ones and never touches those; readers take the newest complete
version, so a write that fails midway leaves the stored rows as they were.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.operators.ranking import top_n_per_group

_VERSION = re.compile(r"^v(\d{6})$")
_DONE = "_SUCCESS"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, root, _ = _hadoop_fs(spark, path)
    return fs.exists(root)


def _versions(spark: SparkSession, table_dir: str) -> dict[int, bool]:
    """Number of each version folder, and whether its write was completed."""
    fs, root, jvm = _hadoop_fs(spark, table_dir)
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m:
            found[int(m.group(1))] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _DONE))
    return found


def latest_path(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete version; None where nothing is stored."""
    done = [v for v, complete in _versions(spark, table_dir).items() if complete]
    return f"{table_dir.rstrip('/')}/v{max(done):06d}" if done else None


def next_path(spark: SparkSession, table_dir: str) -> str:
    """Folder that the next version is to be written to."""
    return f"{table_dir.rstrip('/')}/v{max(_versions(spark, table_dir), default=0) + 1:06d}"


def delete_version(spark: SparkSession, path: str) -> None:
    """Delete a version folder that the caller has written itself."""
    fs, version, _ = _hadoop_fs(spark, path)
    fs.delete(version, True)


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    path = latest_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def upsert(spark: SparkSession, table_dir: str, updates: DataFrame, key_cols: Sequence[str],
           newest: str, earliest: str | None = None) -> str:
    """Replace stored rows of ``updates``' keys (NULLs equal), keep the other ones.

    Of a key's rows the one with the greatest ``newest`` stays, the update's if
    they are equal, so applying any earlier batch again changes nothing.  The
    least ``earliest`` of a key is carried over.  ``updates`` must hold at most
    one row per key.  Returns the new version's path.
    """
    rows = updates.withColumn("_new", F.lit(True))
    current = read_latest(spark, table_dir, updates.schema)
    if current is not None:
        rows = rows.unionByName(current.withColumn("_new", F.lit(False)))
    if earliest is not None:
        rows = rows.withColumn(earliest, F.min(earliest).over(Window.partitionBy(*key_cols)))
    merged = top_n_per_group(rows, key_cols, [F.col(newest).desc_nulls_last(), F.col("_new").desc()],
                             1, "_pick").drop("_new", "_pick")
    path = next_path(spark, table_dir)
    merged.write.parquet(path)
    return path


__all__ = ["upsert", "delete_version", "read_latest", "latest_path", "next_path", "path_exists"]
