"""Keep the stored company-to-ticker snapshot up to date while symbol-search replies land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerscope.operators import merge
from tickerscope.operators import replies as rp
from tickerscope.plans.schemas import RESPONSES_SCHEMA
from tickerscope.plans.symbols import SYMBOL_COLUMNS, resolve_symbols_from_replies
from tickerscope.session import checkpoint_root
from tickerscope.streaming.common import start_file_stream

#: Per request key the reply that counts and the snapshot rows it gives.
_ROWS = "array<struct<" + ", ".join(f"{c}: string" for c in SYMBOL_COLUMNS) + ">>"
STATE_SCHEMA = f"request_key string, reply struct<received_at: timestamp, response_id: bigint>, rows {_ROWS}"


def _updates(batch: DataFrame, companies: DataFrame, run_date) -> DataFrame:
    """What a batch says about each of its request keys; a reply without candidates gives no rows."""
    landed = rp.chosen_replies(batch, rp.SYMBOL_SEARCH, run_date)
    rows = resolve_symbols_from_replies(companies, landed, run_date).groupBy("Company_ID").agg(
        F.collect_list(F.struct(*SYMBOL_COLUMNS)).alias("rows"))
    reply = F.struct("received_at", "response_id").alias("reply")
    out = landed.select("request_key", reply).join(rows, F.col("request_key") == F.col("Company_ID"), "left")
    return out.select("request_key", "reply", F.coalesce("rows", F.array().cast(_ROWS)).alias("rows"))


def start_symbol_snapshot(spark: SparkSession, landing_dir: str, companies: DataFrame, run_date, snapshot: str,
                          checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Stream the replies of a run into the stored snapshot, which each micro-batch brings up to date.

    A reply takes the place of any earlier one for its key, whatever the order in
    which they land, so a batch that is replayed after a failure changes nothing.
    Readers see complete versions only.  The stream deletes versions that it
    has written itself, but for the last two.
    """
    checkpoint_root(spark)
    written: list[str] = []

    def handle(batch: DataFrame, _batch_id: int) -> None:
        updates = _updates(batch, companies, run_date).checkpoint()
        if updates.isEmpty():
            return
        written.append(merge.upsert(spark, snapshot, updates, ["request_key"], "reply"))
        if len(written) > 2:
            merge.delete_version(spark, written.pop(0))

    return start_file_stream(spark, landing_dir, RESPONSES_SCHEMA, handle, checkpoint_dir, available_now)


def stored_symbols(spark: SparkSession, snapshot: str) -> DataFrame:
    """The snapshot as the last micro-batch left it."""
    state = merge.read_latest(spark, snapshot)
    if state is None:
        state = spark.createDataFrame([], STATE_SCHEMA)
    return state.select(F.inline("rows")).select(*SYMBOL_COLUMNS)
