"""Reports over the readings and the date-text helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions import dates
from kelvin.operators import quality
from kelvin.plans.common import READINGS_CTE, delivered, readings
from kelvin.sources import tables


def sensor_ingest_quality(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """Per sensor: readings, re-deliveries, missing values, disorder and time range."""
    df = delivered(spark, folder, ["seq", "id", "timestamp", "temperature"])
    scan.setdefault("rows", tables.row_count(spark, folder, "sensor_readings"))
    return quality.ingest_quality(df, **scan)


SENSOR_INGEST_QUALITY_SQL = f"""WITH {READINGS_CTE}, rows AS (
    SELECT id, count(*) AS n FROM sensor_readings GROUP BY id
), m AS (
    SELECT *, max(timestamp) OVER (PARTITION BY id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM readings)
SELECT m.id, count(*) AS readings, any_value(rows.n) - count(*) AS redelivered,
    count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS missing,
    count(*) FILTER (WHERE timestamp < seen) AS out_of_order,
    min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM m JOIN rows USING (id) GROUP BY m.id"""


def dedup_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading, all five columns unchanged (table form)."""
    return readings(spark, folder)


DEDUP_REDELIVERIES_SQL = f"""WITH {READINGS_CTE} SELECT * FROM readings"""


def approx_distinct_sensors_per_hour(spark: SparkSession, folder: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors per event hour (HyperLogLog++, relative error ``rsd``).

    Copies change nothing in a distinct count, so no de-duplication is needed;
    the sketches merge map-side.
    """
    df = delivered(spark, folder, ["id", "timestamp"])
    hour = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600))
    return df.groupBy(hour.alias("_h")).agg(
        F.approx_count_distinct("id", rsd).alias("sensors")).select(
        F.timestamp_seconds("_h").alias("hour_start"), "sensors")


def approx_temperature_quantiles(spark: SparkSession, folder: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile temperature per sensor.

    ``percentile_approx`` keeps a mergeable summary per sensor with rank error
    at most ``1/accuracy``, so a hot sensor is summarised map-side.
    """
    df = readings(spark, folder, ["seq", "id", "temperature"])
    real = df.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    q = F.percentile_approx("temperature", [0.5, 0.9, 0.99], accuracy)
    return real.groupBy("id").agg(q.alias("_q")).select(
        "id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def format_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch-seconds text rendered in each row's pattern (UTC)."""
    df = tables.read_table(spark, folder, "date_texts")
    return df.select("text_id", dates.format_epoch(F.col("value"), "pattern").alias("formatted"))


FORMAT_EPOCH_SQL = """WITH v AS (
    SELECT text_id, coalesce(pattern, 'yyyy-MM-dd HH:mm:ss') AS p,
        CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS s
    FROM date_texts
), t AS (
    SELECT text_id, p, CASE WHEN s BETWEEN -62135596800 AND 253402300799
        THEN to_timestamp(s) END AS ts FROM v)
SELECT text_id, CASE WHEN ts IS NULL THEN '' ELSE
    replace(replace(replace(replace(replace(replace(p,
        'yyyy', lpad(CAST(year(ts) AS VARCHAR), 4, '0')),
        'MM', lpad(CAST(month(ts) AS VARCHAR), 2, '0')),
        'dd', lpad(CAST(day(ts) AS VARCHAR), 2, '0')),
        'HH', lpad(CAST(hour(ts) AS VARCHAR), 2, '0')),
        'mm', lpad(CAST(minute(ts) AS VARCHAR), 2, '0')),
        'ss', lpad(CAST(second(ts) AS VARCHAR), 2, '0')) END AS formatted
FROM t"""


def parse_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Date text parsed strictly in each row's pattern, as epoch-seconds text."""
    df = tables.read_table(spark, folder, "date_texts")
    return df.select("text_id", dates.parse_epoch(F.col("value"), "pattern").alias("epoch_text"))


PARSE_EPOCH_SQL = """WITH v AS (
    SELECT text_id, value, coalesce(pattern, 'yyyy-MM-dd HH:mm:ss') AS p FROM date_texts
), m AS (
    SELECT *, value IS NOT NULL AND length(value) = length(p) AND strpos(value, chr(1)) = 0
        AND translate(value, '0123456789', repeat(chr(1), 10))
            = translate(p, 'yMdHms', repeat(chr(1), 6)) AS ok
    FROM v
), f AS (
    SELECT text_id, ok,
        CASE WHEN strpos(p, 'yyyy') > 0 THEN TRY_CAST(substr(value, strpos(p, 'yyyy'), 4) AS INT)
             ELSE 1970 END AS y,
        CASE WHEN strpos(p, 'MM') > 0 THEN TRY_CAST(substr(value, strpos(p, 'MM'), 2) AS INT)
             ELSE 1 END AS mo,
        CASE WHEN strpos(p, 'dd') > 0 THEN TRY_CAST(substr(value, strpos(p, 'dd'), 2) AS INT)
             ELSE 1 END AS d,
        CASE WHEN strpos(p, 'HH') > 0 THEN TRY_CAST(substr(value, strpos(p, 'HH'), 2) AS INT)
             ELSE 0 END AS h,
        CASE WHEN strpos(p, 'mm') > 0 THEN TRY_CAST(substr(value, strpos(p, 'mm'), 2) AS INT)
             ELSE 0 END AS mi,
        CASE WHEN strpos(p, 'ss') > 0 THEN TRY_CAST(substr(value, strpos(p, 'ss'), 2) AS INT)
             ELSE 0 END AS s
    FROM m)
SELECT text_id, CASE WHEN ok AND y >= 1 AND h BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59
        AND s BETWEEN 0 AND 59 AND TRY(make_timestamp(y, mo, d, h, mi, s)) IS NOT NULL
    THEN CAST(CAST(epoch(TRY(make_timestamp(y, mo, d, h, mi, s))) AS BIGINT) AS VARCHAR)
    ELSE '' END AS epoch_text
FROM f"""
