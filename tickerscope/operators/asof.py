"""As-of joins without a range join: each event meets the next point of its own timeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_point(events: DataFrame, timeline: DataFrame, keys: Sequence[str], when: str,
               name: str = "next_point") -> DataFrame:
    """``events`` with ``name``: the first ``when`` of ``timeline`` on or after their own.

    Both tables hold ``keys`` and ``when``.  Their rows are put into one order per
    key, latest first, so one pass carries the last point seen over to the
    events before it.  Events after the last point get NULL.
    """
    rows = events.withColumn(name, F.lit(None).cast(timeline.schema[when].dataType)) \
        .withColumn("_event", F.lit(True)) \
        .unionByName(timeline.select(*keys, when, F.col(when).alias(name), F.lit(False).alias("_event")),
                     allowMissingColumns=True)
    latest_first = Window.partitionBy(*keys).orderBy(F.col(when).desc(), "_event") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(name, F.last(name, ignorenulls=True).over(latest_first)) \
        .where("_event").drop("_event")
