"""Refreshes run after run: stored snapshots, the log of what each run did, and what to ask again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.functions.text import is_valid_key
from tickerscope.operators import merge
from tickerscope.operators import replies as rp
from tickerscope.sources.csv_files import EmptySnapshotError

#: The latest run of each kind of request.
LATEST_RUNS = {rp.SYMBOL_SEARCH: dt.date(2024, 2, 27), rp.DAILY_SERIES: dt.date(2024, 3, 1),
               rp.ARTICLE_SEARCH: dt.date(2024, 3, 1)}
#: Replies that are no answer.
FAILED = ("no_response", "malformed", "missing_root")

LOG_SCHEMA = "new_rows bigint, replaced boolean, stored_run date, stored_rows bigint, dataset string, run_date date"


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """(new_rows, replaced, stored_run, stored_rows, dataset, run_date) of each run logged so far."""
    path = f"{folder}/log"
    if not merge.path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def refresh_dataset(spark: SparkSession, folder: str, dataset: str, run: dt.date, rows: DataFrame,
                    write: Callable[[DataFrame, str], None], read: Callable[[str], DataFrame]) -> None:
    """Replace a dataset's stored snapshot with the rows of a run, and log the run.

    The snapshot is complete before readers see it.  A run without rows leaves it as
    it was.  A run that is repeated, say after it was cut short, replaces its entry.
    """
    snapshot = f"{folder}/{dataset}"
    rows = rows.checkpoint()
    earlier = read_log(spark, folder).where((F.col("dataset") == dataset) & (F.col("run_date") < F.lit(run)))
    last = earlier.orderBy(F.col("run_date").desc()).first()
    try:
        write(rows, merge.next_path(spark, snapshot))
        replaced, stored_run = True, run
    except EmptySnapshotError:
        replaced, stored_run = False, last and last.stored_run
    path = merge.latest_path(spark, snapshot)
    entry = (rows.count(), replaced, stored_run, read(path).count() if path else 0)
    columns = LOG_SCHEMA.rsplit(", ", 2)[0]
    spark.createDataFrame([entry], columns).write.mode("overwrite") \
        .parquet(f"{folder}/log/dataset={dataset}/run_date={run}")


def requests_to_repeat(companies: DataFrame, symbols: DataFrame, watchlist: DataFrame, responses: DataFrame,
                       runs: dict[str, dt.date] = LATEST_RUNS) -> DataFrame:
    """The requests of the latest run that brought no answer, and the last run before that did.

    Payloads are classified where they are scanned; only statuses are shuffled.
    """
    sources = ((rp.SYMBOL_SEARCH, companies, "Company_Name", "Company_ID"),
               (rp.DAILY_SERIES, symbols, "Stock_Symbol", "Stock_Symbol"),
               (rp.ARTICLE_SEARCH, watchlist, "Company_Name", "Company_Name"))
    keys = None
    for kind, table, asked, key in sources:
        part = table.where(is_valid_key(asked)).select(
            F.lit(kind).alias("kind"), F.col(key).alias("request_key"), F.lit(runs[kind]).alias("run"))
        keys = part if keys is None else keys.unionByName(part)
    replies = rp.reply_status(responses).where("chosen").select("kind", "request_key", "run_date", "status")
    per_key = keys.distinct().join(replies, ["kind", "request_key"], "left").groupBy("kind", "request_key").agg(
        F.max(F.when(F.col("run_date") == F.col("run"), F.col("status"))).alias("status"),
        F.max(F.when((F.col("run_date") < F.col("run")) & (F.col("status") == "ok"), F.col("run_date")))
        .alias("last_good_run"))
    return per_key.select("kind", "request_key", F.coalesce("status", F.lit("no_response")).alias("status"),
                          "last_good_run").where(F.col("status").isin(*FAILED))
