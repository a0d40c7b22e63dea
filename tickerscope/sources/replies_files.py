"""Scan replies landed as JSON-lines files.

Each line is one reply with its seven fields.  The folder is read as text
and each line parsed with the declared schema, so a line that does not
parse is set aside (with its raw text) instead of failing the scan or
affecting its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.plans.schemas import RESPONSES_SCHEMA

REQUIRED = ("response_id", "kind", "request_key", "run_date", "requested_at", "received_at")


def parse_reply_lines(lines: DataFrame) -> DataFrame:
    """Adds ``rec`` (parsed struct or NULL) to a DataFrame with a ``value`` text column."""
    parsed = F.from_json("value", RESPONSES_SCHEMA,
                         {"mode": "PERMISSIVE", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"})
    ok = F.json_object_keys("value").isNotNull()
    for c in REQUIRED:
        ok = ok & parsed[c].isNotNull()
    return lines.withColumn("rec", F.when(ok, parsed))


def scan_replies(spark: SparkSession, folder: str,
                 quarantine_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(good replies, quarantined raw lines) of a landing folder.

    A good line is a JSON object whose required fields all parse.  When
    ``quarantine_dir`` is given the bad lines are written there as text.
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    parsed = parse_reply_lines(lines)
    good = parsed.where(F.col("rec").isNotNull()).select("rec.*")
    bad = parsed.where(F.col("rec").isNull()).select(F.col("value").alias("raw_line"))
    if quarantine_dir is not None:
        bad.write.mode("overwrite").text(quarantine_dir)
    return good, bad
