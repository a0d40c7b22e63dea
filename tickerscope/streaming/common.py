"""Shared plumbing for the incremental jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def batch_writer(out_dir: str, build: Callable[[DataFrame, int], dict[str, DataFrame]]):
    """foreachBatch handler writing each built table to ``out_dir/<table>/batch=<id>``.

    The micro-batch is kept while its tables are written, so several output
    tables read the landed files once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table, df in build(kept, batch_id).items():
                df.write.mode("overwrite").parquet(f"{out_dir}/{table}/batch={batch_id}")
        finally:
            kept.unpersist()
    return handle


def start_file_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                      handler, checkpoint_dir: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a Parquet file stream over ``landing_dir`` feeding ``handler``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_table(spark: SparkSession, out_dir: str, table: str, schema: StructType) -> DataFrame:
    """All batch folders of one output table (empty when nothing was written yet)."""
    path = f"{out_dir}/{table}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(conf).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
