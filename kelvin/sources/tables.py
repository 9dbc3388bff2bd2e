"""Reading the telemetry tables.

Every table is one Parquet dataset below a folder, named after the table.
Readers select only the columns a job uses, so the scan reads no others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("id", T.StringType(), False),
    T.StructField("timestamp", T.LongType(), False),
    T.StructField("temperature", T.DoubleType(), True),
    T.StructField("arrival_ts", T.TimestampType(), False),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("timestampType", T.IntegerType(), False),
])

TEXT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

TARGET_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("temp", T.DoubleType(), True),
])

DATE_TEXTS_SCHEMA = T.StructType([
    T.StructField("text_id", T.LongType(), False),
    T.StructField("value", T.StringType(), True),
    T.StructField("pattern", T.StringType(), True),
])

SCHEMAS = {
    "sensor_readings": READINGS_SCHEMA,
    "sensor_lines": LINES_SCHEMA,
    "sensor_messages": MESSAGES_SCHEMA,
    "text_lines": TEXT_SCHEMA,
    "sensor_temp": TARGET_SCHEMA,
    "date_texts": DATE_TEXTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Batch read of one table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if os.path.isfile(path.removeprefix("file:")):
        # A table stored as one file: stream the folder, keeping only that file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def row_count(spark: SparkSession, folder: str, name: str) -> int:
    """Rows stored in a table; a column-less count is answered from Parquet footers."""
    return spark.read.parquet(table_path(folder, name)).count()


def readings(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Delivered readings, re-deliveries included."""
    return read_table(spark, folder, "sensor_readings", columns)


def distinct_readings(df: DataFrame) -> DataFrame:
    """One row per reading: deliveries with equal ``seq`` are identical copies.

    Since copies agree in every column, a plain ``distinct`` over the selected
    columns (which must include ``seq``) keeps exactly one row per ``seq``.  It
    plans as a hash aggregate with map-side combining, where
    ``dropDuplicates(["seq"])`` would need ``first()`` over string columns and
    fall back to sorting.
    """
    if "seq" not in df.columns:
        raise ValueError("de-duplicating readings needs the seq column")
    return df.distinct()


def with_event_time(df: DataFrame, seconds: str = "timestamp", out: str = "ts") -> DataFrame:
    """Add the epoch-seconds field as a UTC instant, usable as event time."""
    return df.withColumn(out, F.timestamp_seconds(F.col(seconds)))


def literal_readings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A readings table from literal ``(id, timestamp, temperature)`` rows.

    Rows are numbered in the given order as ``seq``, the arrival order.
    """
    numbered = [(i + 1, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(numbered, T.StructType(READINGS_SCHEMA.fields[:4]))
