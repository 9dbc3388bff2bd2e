"""Jobs that exercise user-defined functions, in table-expression and SQL form."""

from __future__ import annotations

import logging
import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions import hashing, user
from kelvin.operators import topk
from kelvin.operators.words import split_keep_inner
from kelvin.plans.common import READINGS_CTE, readings


def hash_code_udf(spark: SparkSession, folder: str, factor: int = 23) -> DataFrame:
    """Each reading with ``hash_code(id)``: string hash times ``factor`` minus 10000."""
    df = readings(spark, folder, ["seq", "id", "timestamp"])
    return df.withColumn("hash_code", hashing.scaled_hash(F.col("id"), factor))


# The JVM string hash over UTF-16 code units (a character above U+FFFF is two
# units, a surrogate pair), times 23 minus 10000, wrapped to signed 32 bits.
HASH_CODE_UDF_SQL = f"""WITH {READINGS_CTE}, units AS (
    SELECT seq, id, timestamp,
        flatten(list_transform(string_split(id, ''), lambda c:
            CASE WHEN unicode(c) > 65535
                 THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                 ELSE [unicode(c)] END)) AS u
    FROM readings
), folded AS (
    SELECT seq, id, timestamp,
        CASE WHEN id = '' THEN 0
             ELSE list_reduce(list_prepend(0::BIGINT, u), lambda h, x: (h * 31 + x) % 4294967296)
        END AS h
    FROM units
), scaled AS (
    SELECT seq, id, timestamp,
        (((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) * 23 - 10000)
            % 4294967296 + 4294967296) % 4294967296 AS v
    FROM folded)
SELECT seq, id, timestamp,
    CAST(CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END AS INTEGER) AS hash_code
FROM scaled"""


def hash_code_udf_sql(spark: SparkSession, folder: str, factor: int = 23) -> DataFrame:
    """The SQL form: the same function registered by name and called from SQL."""
    name = user.register_hash_code(spark, "hash_code", factor)
    readings(spark, folder, ["seq", "id", "timestamp"]).createOrReplaceTempView("readings")
    return spark.sql(f"""SELECT r.seq, r.id, r.timestamp, h.hash_code FROM readings r
        JOIN (SELECT id, {name}(id) AS hash_code FROM (SELECT DISTINCT id FROM readings)) h
        ON r.id = h.id""")


def split_id_lateral(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading joined laterally with the ``(word, length)`` pieces of its id."""
    df = readings(spark, folder, ["seq", "id", "timestamp"])
    out = df.select("seq", "id", "timestamp",
                    F.explode(split_keep_inner(F.col("id"), "_")).alias("word"))
    return out.withColumn("length", F.char_length("word").cast("int"))


def split_id_lateral_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL form: a registered table function in a ``LATERAL`` join."""
    name = user.register_split(spark, "split_words", "_")
    readings(spark, folder, ["seq", "id", "timestamp"]).createOrReplaceTempView("readings")
    return spark.sql(f"SELECT r.seq, r.id, r.timestamp, s.word, s.length "
                     f"FROM readings r, LATERAL {name}(r.id) s")


SPLIT_ID_LATERAL_SQL = f"""WITH {READINGS_CTE}, p AS (
    SELECT seq, id, timestamp,
        unnest(CASE WHEN id = '' THEN ['']
                    WHEN rtrim(id, '_') = '' THEN CAST([] AS VARCHAR[])
                    ELSE string_split(rtrim(id, '_'), '_') END) AS word
    FROM readings)
SELECT seq, id, timestamp, word, CAST(length(word) AS INTEGER) AS length FROM p"""


def avg_temperature_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Average temperature per sensor through the accumulator aggregate."""
    df = readings(spark, folder, ["seq", "id", "temperature"])
    return df.groupBy("id").agg(user.average("temperature").alias("avg_temp"))


def avg_temperature_udf_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL form: a registered grouped-aggregate function."""
    name = user.register_pandas_aggregate(spark, "avg_temp", user.pandas_average)
    df = readings(spark, folder, ["seq", "id", "temperature"]).withColumn(
        "temperature", F.when(~F.isnan("temperature"), F.col("temperature")))
    df.createOrReplaceTempView("readings")
    return spark.sql(f"SELECT id, {name}(temperature) AS avg_temp FROM readings GROUP BY id")


AVG_TEMPERATURE_UDF_SQL = f"""WITH {READINGS_CTE}
SELECT id, CAST(sum(CAST(CASE WHEN NOT isnan(temperature) THEN temperature END
    AS DECIMAL(38,6))) AS DOUBLE)
    / count(CASE WHEN NOT isnan(temperature) THEN temperature END) AS avg_temp
FROM readings GROUP BY id"""


def top2_temperature_udf(spark: SparkSession, folder: str) -> DataFrame:
    """The two highest temperatures per sensor with their rank (table aggregate)."""
    df = readings(spark, folder, ["seq", "id", "temperature"])
    real = df.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    out = topk.top_k(real, ["id"], "temperature", 2)
    return out.select("id", F.col("temperature").alias("temp"), "rank")


TOP2_TEMPERATURE_UDF_SQL = f"""WITH {READINGS_CTE}
SELECT id, temperature AS temp, CAST(rank AS INTEGER) AS rank FROM (
    SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC, seq)
        AS rank
    FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
WHERE rank <= 2"""


class _Converter:
    """A per-task resource: counts the rows it converts, for teardown to report."""

    def __init__(self):
        self.task = uuid.uuid4().hex[:8]
        self.rows = 0

    def close(self) -> None:
        logging.getLogger(__name__).info("task %s converted %d readings", self.task, self.rows)


def _to_fahrenheit(conv: _Converter, batch: pd.DataFrame) -> pd.DataFrame:
    kept = batch[batch["temperature"].notna()]
    conv.rows += len(kept)
    return pd.DataFrame({"seq": kept["seq"], "id": kept["id"],
                         "fahrenheit": kept["temperature"] * 9.0 / 5.0 + 32.0})


def rich_map_setup_teardown(spark: SparkSession, folder: str) -> DataFrame:
    """Readings mapped to Fahrenheit by a user function with per-task setup and teardown.

    Readings without a temperature are filtered out by the same function.
    """
    df = readings(spark, folder, ["seq", "id", "temperature"])
    return user.map_partitions_with_setup(
        df, _Converter, _to_fahrenheit, "seq BIGINT, id STRING, fahrenheit DOUBLE",
        teardown=_Converter.close)


class _LineWriter:
    """Buffers text lines and writes them to an output stream in large chunks."""

    def __init__(self, stream, chunk: int = 10_000):
        self.stream, self.chunk, self.lines = stream, chunk, []

    def add(self, line: str) -> None:
        self.lines.append(line)
        if len(self.lines) >= self.chunk:
            self.flush()

    def flush(self) -> None:
        if self.lines:
            self.stream.write(("\n".join(self.lines) + "\n").encode("utf-8"))
            self.lines = []

    def close(self) -> None:
        self.flush()
        self.stream.close()


def foreach_callback_sink(spark: SparkSession, folder: str,
                          out_dir: str | None = None) -> DataFrame:
    """Hand every reading to a per-partition callback that writes it out; read the result back.

    The callback opens one JSON-lines file per partition through
    ``pyarrow.fs``, so the folder may be local or on a distributed file system,
    and the job returns what the callbacks received, read back from there.  A
    repeated task writes its partition's file anew, so no row is there twice.
    """
    from kelvin.session import run_dir
    from kelvin.streaming.callbacks import foreach_partition

    target = out_dir or run_dir(spark, "callback")
    df = readings(spark, folder, ["seq", "id", "timestamp", "temperature"])

    def open_file():
        from pyarrow import fs
        from pyspark import TaskContext

        uri = target if "://" in target else "file://" + os.path.abspath(
            target.removeprefix("file:"))
        filesystem, base = fs.FileSystem.from_uri(uri)
        part = TaskContext.get().partitionId()
        return _LineWriter(filesystem.open_output_stream(f"{base}/part-{part:05d}.jsonl"))

    def handle(writer, row):
        import json
        writer.add(json.dumps(row.asDict()))

    foreach_partition(df, open_file, handle, lambda w: w.close())
    return spark.read.schema("seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE") \
        .json(target)


RICH_MAP_SETUP_TEARDOWN_SQL = f"""WITH {READINGS_CTE}
SELECT seq, id, temperature * 9.0 / 5.0 + 32.0 AS fahrenheit FROM readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature)"""

FOREACH_CALLBACK_SINK_SQL = f"""WITH {READINGS_CTE}
SELECT seq, id, timestamp, temperature FROM readings"""
