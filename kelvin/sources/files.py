"""Text and CSV files as tables or bounded streams.

``text_lines`` gives one row per line (Spark's text source), as a table or as
a stream that ends when the files present are consumed.  ``csv_readings``
reads headerless CSV with a declared schema: by default malformed lines are
kept apart in a quarantine column, ``mode="FAILFAST"`` fails the job on the
first one.  For the trimming and number rules of landed sensor files, read
the lines with ``text_lines`` and parse them with ``kelvin.sources.lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_READINGS_SCHEMA = "id STRING, timestamp BIGINT, temperature DOUBLE"


def text_lines(spark: SparkSession, path: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line (``value``) with the file it came from."""
    if stream:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.text(path)
    else:
        df = spark.read.text(path)
    return df.select(F.col("value").alias("line"), F.input_file_name().alias("file"))


def csv_readings(spark: SparkSession, path: str, schema: str = CSV_READINGS_SCHEMA,
                 mode: str = "PERMISSIVE", stream: bool = False) -> DataFrame:
    """Headerless CSV readings with a declared schema.

    In ``PERMISSIVE`` mode a malformed line yields nulls and its raw text in
    ``_corrupt_record``; ``FAILFAST`` raises instead.
    """
    full = f"{schema}, _corrupt_record STRING" if mode == "PERMISSIVE" else schema
    reader = (spark.readStream if stream else spark.read).schema(full) \
        .option("header", "false").option("mode", mode) \
        .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
    if mode == "PERMISSIVE":
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    return reader.csv(path)
