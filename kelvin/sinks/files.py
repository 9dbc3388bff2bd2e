"""File sinks: CSV tables, text lines and Parquet, for tables and streams.

Batch writes go through Spark's committers (a task's files appear only when
the job commits); stream writes use the file sink, whose log in the
checkpoint folder makes each micro-batch's files visible exactly once, even
when a batch is replayed after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


# Every text comes back as it was: with its spaces, quotes and line breaks, and empty if it was
# empty.  Only a text of exactly \N reads back as null.
CSV_OPTIONS = {"header": "false", "nullValue": "\\N", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless CSV.  ``mode="overwrite"``, on request, replaces what an earlier run left there."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headerless CSV folder read with a declared schema; bad rows fail the read."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def declare_csv_table(spark: SparkSession, name: str, schema: str, path: str) -> str:
    """Declare a CSV folder as table ``name``, which SQL can then read and insert into.

    Inserts append and go by position.  The folder need not exist yet, and stays
    if the table is dropped.
    """
    spark.catalog.createTable(name, path, "csv", T.DataType.fromDDL(schema), **CSV_OPTIONS)
    return name


def insert_into_csv_table(df: DataFrame, path: str, columns: list[str],
                          output_mode: str = "append",
                          checkpoint: str | None = None) -> StreamingQuery | None:
    """Insert rows by position into an append-only CSV table.

    The table's column names replace the input's, position by position.  An
    updating result (a stream in ``update`` or ``complete`` mode) is refused,
    since an append-only table cannot take back a row.
    """
    if output_mode != "append":
        raise ValueError(f"an append-only CSV table cannot take {output_mode!r} results")
    if len(columns) != len(df.columns):
        raise ValueError(f"table has {len(columns)} columns, query gives {len(df.columns)}")
    rows = df.toDF(*columns)
    if not df.isStreaming:
        rows.write.mode("append").options(**CSV_OPTIONS).csv(path)
        return None
    if checkpoint is None:
        raise ValueError("a streaming insert needs a checkpoint folder")
    return (rows.writeStream.format("csv").outputMode("append")
            .options(**CSV_OPTIONS).option("checkpointLocation", checkpoint)
            .start(path))


def write_text_lines(df: DataFrame, path: str, line: str = "line",
                     partition_by: list[str] | None = None, mode: str = "append",
                     max_records_per_file: int | None = None) -> None:
    """One UTF-8 line per row, optionally one directory per value of ``partition_by``."""
    writer = df.select(*(partition_by or []), line).write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_outputs(df: DataFrame, by: str, path: str) -> DataFrame:
    """Write the rows of every value of ``by`` into a folder of its own, in one pass.

    ``path`` must not exist yet.  Returns what was written.
    """
    df.write.mode("errorifexists").partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
