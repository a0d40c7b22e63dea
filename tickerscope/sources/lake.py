"""Publish a table as exactly one CSV file under a fixed name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_raw_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Header-named, all-string scan of a CSV of unknown schema."""
    return spark.read.option("header", "true").option("sep", sep).csv(path)


def publish_single_csv(df: DataFrame, target_file: str, sep: str = ",") -> str:
    """Write ``df`` as one CSV file at ``target_file``.

    The rows go through one task into a temporary folder created here next
    to the target; its single ``part-*`` file is moved onto the target
    (replacing an older file of that name) and the temporary folder removed.  The writer keeps Spark's CSV defaults (outer white
    space trimmed, ',' or '"' fields quoted).  Fails unless exactly one part
    file was written.  A single file is the point of this sink: use the
    ordinary folder writers for anything that should scale out.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    target = Path(target_file)
    fs = target.getFileSystem(conf)
    tmp = Path(target.getParent(), f".{target.getName()}.tmp-{uuid.uuid4().hex}")
    try:
        df.coalesce(1).write.mode("overwrite").option("header", "true").option("sep", sep) \
            .csv(tmp.toString())
        parts = [s.getPath() for s in fs.listStatus(tmp) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected exactly one part file, found {len(parts)}")
        FileUtil = jvm.org.apache.hadoop.fs.FileUtil
        if not FileUtil.copy(fs, parts[0], fs, target, True, True, conf):
            raise RuntimeError(f"could not move {parts[0]} to {target}")
    finally:
        if fs.exists(tmp):
            fs.delete(tmp, True)
    return target.toString()
