"""Jobs whose result is what a sink finally holds: keyed tables, hashes,
search indexes and file folders.

Each job writes to a store in a folder of the run and returns what it holds.
``kelvin.sinks.stores`` has the writers for a real hash or search index and
``kelvin.sinks.jdbc`` the one for a database; they take the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions import dates, formatting
from kelvin.plans.common import READINGS_CTE, delivered, double_text_sql, readings
from kelvin.session import run_dir
from kelvin.sinks import files, stores
from kelvin.sources import tables


def readings_upsert_last_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each sensor's last-arriving temperature into keyed table ``sensor_temp``.

    Ids only in the table keep their row; ids only in the readings are
    inserted.  Applying the same readings again changes nothing.
    """
    df = delivered(spark, folder, ["seq", "id", "temperature"]).where(
        F.col("temperature").isNotNull())
    last = stores.last_per_key(df, "id", "seq", ["temperature"])
    store = f"{run_dir(spark, 'sensor-temp')}/out"
    stores.put_in_folder(tables.read_table(spark, folder, "sensor_temp", ["id", "temp"]), store)
    stores.put_in_folder(last.toDF("id", "temp"), store, batch=1)
    return stores.read_folder(spark, store, "id string, temp double", "id")


READINGS_UPSERT_LAST_TEMPERATURE_SQL = """WITH last AS (
    SELECT id, arg_max(temperature, seq) AS temperature FROM sensor_readings
    WHERE temperature IS NOT NULL GROUP BY id)
SELECT coalesce(t.id, l.id) AS id,
    CASE WHEN l.id IS NOT NULL THEN l.temperature ELSE t.temp END AS temp
FROM sensor_temp t FULL OUTER JOIN last l ON t.id = l.id"""


def readings_to_hash_store(spark: SparkSession, folder: str) -> DataFrame:
    """Hash ``sensor_temp``: each sensor id maps to its last-arriving temperature text."""
    df = delivered(spark, folder, ["seq", "id", "temperature"]).where(
        F.col("temperature").isNotNull())
    last = stores.last_per_key(df, "id", "seq", ["temperature"])
    store = f"{run_dir(spark, 'hash')}/sensor_temp"
    stores.put_in_folder(last.select(
        F.col("id").alias("field"),
        formatting.double_text(F.col("temperature")).alias("value")), store)
    return stores.read_folder(spark, store, "field string, value string", "field")


READINGS_TO_HASH_STORE_SQL = f"""WITH last AS (
    SELECT id, arg_max(temperature, seq) AS temperature FROM sensor_readings
    WHERE temperature IS NOT NULL GROUP BY id)
SELECT id AS field, {double_text_sql('temperature')} AS value FROM last"""


def readings_to_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """One all-string document per reading, under an id derived from the reading.

    Copies of a reading are written under the same id, so the index keeps one.
    """
    df = delivered(spark, folder, ["seq", "id", "timestamp", "temperature"]).where(
        F.col("temperature").isNotNull())
    store = f"{run_dir(spark, 'index')}/sensor"
    stores.put_in_folder(df.select(
        "seq", F.concat(F.lit("reading-"), F.col("seq").cast("string")).alias("doc_id"), "id",
        formatting.double_text(F.col("temperature")).alias("temperature"),
        F.col("timestamp").cast("string").alias("ts")), store)
    return stores.read_folder(
        spark, store, "seq long, doc_id string, id string, temperature string, ts string",
        "doc_id")


READINGS_TO_SEARCH_INDEX_SQL = f"""WITH {READINGS_CTE}
SELECT seq, 'reading-' || CAST(seq AS VARCHAR) AS doc_id, id,
    {double_text_sql('temperature')} AS temperature, CAST(timestamp AS VARCHAR) AS ts
FROM readings WHERE temperature IS NOT NULL"""


def readings_versioned_index(spark: SparkSession, folder: str) -> DataFrame:
    """One document per sensor versioned by reading time; stale writes lose.

    The survivor is the reading with the greatest timestamp and, among equal
    ones, the first to arrive, exactly what a store with external versions
    keeps whatever the order of the writes.
    """
    df = delivered(spark, folder, ["seq", "id", "timestamp", "temperature"]).where(
        F.col("temperature").isNotNull())
    best = F.max_by(F.struct("timestamp", "temperature"),
                    F.struct(F.col("timestamp"), (-F.col("seq")))).alias("_b")
    store = f"{run_dir(spark, 'versioned-index')}/out"
    stores.put_in_folder(df.groupBy("id").agg(best).select(
        "id", F.col("_b.timestamp").alias("version"), "_b.temperature"), store)
    return stores.read_folder(spark, store, "id string, version long, temperature double", "id",
                              version="version")


READINGS_VERSIONED_INDEX_SQL = """SELECT id, max(timestamp) AS version,
    arg_max(temperature, (timestamp, -seq)) AS temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id"""


def readings_csv_overwrite(spark: SparkSession, folder: str,
                           out_path: str | None = None) -> DataFrame:
    """Readings written as ``id,timestamp,temperature`` CSV in overwrite mode, read back.

    What ``out_path`` holds is replaced.  By default the job writes into a new folder.
    """
    df = readings(spark, folder, ["seq", "id", "timestamp", "temperature"])
    target = out_path or f"{run_dir(spark, 'csv-overwrite')}/out"
    files.write_csv(df.select("id", "timestamp", "temperature"), target, "overwrite")
    return files.read_csv_table(spark, target, "id STRING, timestamp BIGINT, temperature DOUBLE")


READINGS_CSV_OVERWRITE_SQL = f"""WITH {READINGS_CTE}
SELECT id, timestamp, temperature FROM readings"""


def reading_lines_by_hour(df: DataFrame, *more: str) -> DataFrame:
    """``seq, bucket, line``: each reading's record text under its arrival hour.

    ``more`` columns of the readings follow.
    """
    return df.select(
        "seq", dates.utc_hour_text(F.unix_seconds("arrival_ts")).alias("bucket"),
        formatting.java_record(F.col("id"), F.col("timestamp"), F.col("temperature"))
        .alias("line"), *more)


READINGS_TO_HOURLY_FILES_SQL = f"""WITH {READINGS_CTE}
SELECT seq, strftime(arrival_ts, '%Y-%m-%d--%H') AS bucket,
    'SensorReading1{{id=''' || id || ''', timestamp=' || CAST(timestamp AS VARCHAR)
        || ', temperature=' || coalesce({double_text_sql('temperature')}, 'null')
        || '}}' AS line
FROM readings"""
