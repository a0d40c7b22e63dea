"""CSV snapshots with an explicit null policy.

Hand-kept lists and published snapshots are CSV.  Only the literal cell
``nan`` (lists) or an empty unquoted field (snapshots) means missing; '',
'NA', 'N/A' and 'NULL' stay text, so the ticker 'NA' and IDs with leading
zeros survive a round trip.  Every read takes a declared schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickerscope.functions.numeric import format_decimal_comma
from tickerscope.operators.numbering import with_row_numbers

#: Writer options that keep text exactly: no trimming, quotes doubled,
#: '' written as a quoted empty field.
EXACT_WRITE = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

#: Reader options matching :data:`EXACT_WRITE`; embedded line breaks allowed.
EXACT_READ = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
DATE_FORMAT = "yyyy-MM-dd"


class EmptySnapshotError(ValueError):
    """Raised instead of replacing a snapshot with an empty table."""


def string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def write_csv(df: DataFrame, path: str, sep: str = ",", null_text: str = "",
              allow_empty: bool = False, compression: str | None = None) -> None:
    """Write a new CSV dataset at ``path`` (one header per part file).

    NULL is written as ``null_text`` ('' gives an empty unquoted field).
    Unless the table may be empty, its rows are computed once and kept (memory,
    spilling to disk) while it is checked for rows and written, so an empty refresh
    is refused without computing twice.  An existing dataset is never overwritten.
    """
    kept = df if allow_empty else df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not allow_empty and kept.isEmpty():
            raise EmptySnapshotError(f"refusing to write an empty table to {path}")
        (kept.write.options(**EXACT_WRITE)
         .option("sep", sep).option("nullValue", null_text)
         .option("timestampFormat", TIMESTAMP_FORMAT).option("dateFormat", DATE_FORMAT)
         .csv(path, compression=compression))
    finally:
        if kept is not df:
            kept.unpersist()


def csv_fields(*columns: str, start: bool = True) -> Column:
    """The columns as a piece of a comma CSV line, just as :func:`write_csv` writes them.

    A piece that does not ``start`` the line begins with a comma.
    """
    options = {k: v for k, v in EXACT_WRITE.items() if k not in ("header", "lineSep", "encoding")}
    before = [] if start else [F.lit(None).cast("string").alias("before")]
    return F.to_csv(F.struct(*before, *columns), {**options, "sep": ",", "nullValue": ""})


def write_csv_lines(lines: DataFrame, path: str, columns: Sequence[str], compression: str | None = None) -> None:
    """Write a new comma CSV dataset from finished lines (see :func:`csv_fields`).

    Where few rows are combined to very many, their fields are formatted once
    this way, not once per line.  Each part file starts with the header.
    """
    header, line = ",".join(columns), F.col(lines.columns[0])
    # the lower 33 bits of the id count the rows of a partition, which makes one file
    first = F.monotonically_increasing_id().bitwiseAND(2 ** 33 - 1) == 0
    (lines.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path, compression=compression))
    spark = lines.sparkSession
    if spark.read.text(path).isEmpty():
        spark.createDataFrame([], string_schema(columns)).write.options(**EXACT_WRITE).mode("append") \
            .csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
             null_text: str = "nan") -> DataFrame:
    """Read a CSV dataset with a declared schema and the given null cell text.

    An unquoted empty field is NULL as well; a quoted empty field is ''.
    """
    return (spark.read.schema(schema).options(**EXACT_READ)
            .option("sep", sep).option("nullValue", null_text)
            .option("timestampFormat", TIMESTAMP_FORMAT).option("dateFormat", DATE_FORMAT)
            .csv(path))


def write_decimal_comma_csv(df: DataFrame, path: str, scale: int = 2, sep: str = ";",
                            allow_empty: bool = False) -> None:
    """Write a ';' snapshot whose doubles carry ``scale`` places and a decimal comma."""
    cols = [format_decimal_comma(F.col(f.name), scale).alias(f.name)
            if f.dataType.typeName() == "double" else F.col(f.name) for f in df.schema.fields]
    write_csv(df.select(*cols), path, sep=sep, allow_empty=allow_empty)


def read_decimal_comma_csv(spark: SparkSession, path: str, schema: StructType,
                           sep: str = ";") -> DataFrame:
    """Read a decimal-comma snapshot: doubles are read as text, the comma made a point."""
    text_schema = StructType([StructField(f.name, StringType() if f.dataType.typeName() == "double"
                                          else f.dataType, True) for f in schema.fields])
    raw = read_csv(spark, path, text_schema, sep=sep, null_text="nan")
    cols = [F.translate(F.col(f.name), ",", ".").try_cast("double").alias(f.name)
            if f.dataType.typeName() == "double" else F.col(f.name) for f in schema.fields]
    return raw.select(*cols)


def read_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """(line_no, line) of a CSV dataset: the header once as line 1, data lines after.

    Lines are split at '\\n' only, so a quoted '\\r' stays inside its line.
    Data lines are numbered 2.. in the order in which the files are scanned,
    which is the same each time, without gathering them in one task.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    data = lines.where(F.col("value") != F.lit(header))
    body = with_row_numbers(data, "line_no", start=2) \
        .select("line_no", F.col("value").alias("line"))
    head = spark.range(1).select(F.lit(1).cast("bigint").alias("line_no"),
                                 F.lit(header).alias("line"))
    return head.unionByName(body)


def to_json_records(df: DataFrame, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss'Z'") -> DataFrame:
    """One JSON object per row (column ``json``), NULL fields written as null."""
    opts = {"ignoreNullFields": "false", "timestampFormat": timestamp_format,
            "dateFormat": DATE_FORMAT}
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), opts).alias("json"))


def require_rows(df: DataFrame, what: str = "snapshot") -> DataFrame:
    """Treat an empty table as 'not found'."""
    if df.isEmpty():
        raise LookupError(f"{what}: not found (no rows)")
    return df
