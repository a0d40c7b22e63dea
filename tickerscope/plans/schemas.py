"""Declared schemas of the stored snapshots."""

from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

NEWS_SCHEMA = StructType([
    StructField("Company_Name", StringType()),
    StructField("Title", StringType()),
    StructField("Language", StringType()),
    StructField("URL", StringType()),
    StructField("Date", DateType()),
    StructField("Time", StringType()),
    StructField("publishedAt", TimestampType()),
    StructField("Image", StringType()),
    StructField("Sentiment", DoubleType()),
    StructField("Shares", StringType()),
    StructField("Article_Weight", LongType()),
    StructField("Source", StringType()),
    StructField("Source_Rank", LongType()),
    StructField("Source_Location", StringType()),
])

QUOTES_SCHEMA = StructType([
    StructField("Company_Name", StringType()),
    StructField("Company_ID", StringType()),
    StructField("Stock_Symbol", StringType()),
    StructField("Date", DateType()),
    StructField("Stock_price", DoubleType()),
    StructField("Volume", LongType()),
    StructField("Stock_Region", StringType()),
    StructField("Stock_Currency", StringType()),
])

#: Quotes with the refresh run that delivered them; NULL for a backfill.
QUOTE_HISTORY_SCHEMA = StructType([*QUOTES_SCHEMA.fields, StructField("last_run", DateType())])

SYMBOLS_COLUMNS = ("Company_Name", "Company_ID", "Stock_Name", "Stock_Symbol", "Stock_Region",
                   "Stock_Currency")

RESPONSES_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("kind", StringType()),
    StructField("request_key", StringType()),
    StructField("run_date", DateType()),
    StructField("requested_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("payload", StringType()),
])
