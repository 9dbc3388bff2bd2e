"""Reports that help to run a fleet of sensors: outages, hot spells, daily alerts,
lateness, and how averages and extremes came about.

Every job drops re-delivered copies and splits a busy sensor over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.functions import user
from kelvin.operators import lateness, running
from kelvin.operators.routing import is_above
from kelvin.operators.scan import Fold
from kelvin.operators.scan import running as scan_running
from kelvin.operators.windows import exact_avg
from kelvin.plans.common import READINGS_CTE, delivered, readings
from kelvin.session import run_dir
from kelvin.sources import tables

_REAL_CTE = f"""{READINGS_CTE}, r AS (
    SELECT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))"""


def _scan(spark: SparkSession, folder: str) -> dict:
    return {"distinct_on": ["seq"], "rows": tables.row_count(spark, folder, "sensor_readings")}


def sensor_outages(spark: SparkSession, folder: str, limit: int = 60) -> DataFrame:
    """Every stretch of more than ``limit`` seconds in which a sensor sent nothing.

    A sensor that is silent at the end has an open outage, with no ``back_at``,
    that lasts to the latest reading of all sensors.
    """
    times = delivered(spark, folder, ["id", "timestamp"])
    seen = scan_running(times, ["id"], ["timestamp"],
                        [Fold("last", "last", "timestamp", inclusive=False)],
                        **_scan(spark, folder))
    closed = seen.select("id", "last", F.col("timestamp").alias("back"),
                         F.col("timestamp").alias("until"))
    ends = times.groupBy("id").agg(F.max("timestamp").alias("last")).select(
        "id", "last", F.lit(None).cast("long").alias("back"),
        times.agg(F.max("timestamp")).scalar().alias("until"))
    silent = F.col("until") - F.col("last")
    return closed.union(ends).where(silent > limit).select(
        "id", F.timestamp_seconds("last").alias("last_seen"),
        F.timestamp_seconds("back").alias("back_at"), silent.alias("silent_seconds"))


SENSOR_OUTAGES_SQL = """WITH t AS (SELECT DISTINCT id, timestamp AS ts FROM sensor_readings),
n AS (SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS back,
        (SELECT max(timestamp) FROM sensor_readings) AS latest FROM t)
SELECT id, to_timestamp(ts) AS last_seen, to_timestamp(back) AS back_at,
    coalesce(back, latest) - ts AS silent_seconds
FROM n WHERE coalesce(back, latest) - ts > 60"""


def high_temperature_episodes(spark: SparkSession, folder: str,
                              threshold: float = 30.0) -> DataFrame:
    """Runs of neighbouring readings above ``threshold``, in event-time order.

    All readings of a run have the same number of lower readings before them.
    """
    real = running.real_temperature(
        delivered(spark, folder, ["seq", "id", "timestamp", "temperature"]))
    high = is_above(F.col("temperature"), threshold)
    numbered = scan_running(real, ["id"], ["timestamp", "seq"],
                            [Fold("run", "sum", (~high).cast("long"))], **_scan(spark, folder))
    return numbered.where(high).groupBy("id", "run").agg(
        F.min_by("seq", F.struct("timestamp", "seq")).alias("first_seq"),
        F.timestamp_seconds(F.min("timestamp")).alias("episode_start"),
        F.timestamp_seconds(F.max("timestamp")).alias("episode_end"),
        F.count("*").alias("cnt"), F.max("temperature").alias("max_temperature")).drop("run")


HIGH_TEMPERATURE_EPISODES_SQL = f"""WITH {_REAL_CTE}, n AS (
    SELECT *, count(*) FILTER (WHERE temperature <= 30) OVER (PARTITION BY id
        ORDER BY timestamp, seq ROWS UNBOUNDED PRECEDING) AS run FROM r)
SELECT id, arg_min(seq, {{'t': timestamp, 's': seq}}) AS first_seq,
    to_timestamp(min(timestamp)) AS episode_start, to_timestamp(max(timestamp)) AS episode_end,
    count(*) AS cnt, max(temperature) AS max_temperature
FROM n WHERE temperature > 30 GROUP BY id, run"""


def daily_sensor_alert_report(spark: SparkSession, folder: str, out_path: str | None = None,
                              threshold: float = 30.0, jump: float = 10.0) -> DataFrame:
    """Readings, missing values, high values and jumps per sensor and UTC day.

    The report is written as a table with one folder per day, to ``out_path``
    (which must not exist yet) or a new folder, and read back from there.
    """
    temperature = F.col("temperature")
    real = temperature.isNotNull() & ~F.isnan(temperature)
    known = F.when(real, F.struct("seq", "temperature"))
    rows = scan_running(delivered(spark, folder, ["seq", "id", "timestamp", "temperature"]),
                        ["id"], ["seq"], [Fold("before", "max", known, inclusive=False)],
                        **_scan(spark, folder))
    jumped = real & (F.abs(temperature - F.col("before.temperature")) > jump)
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(F.col("timestamp") / 86400).cast("int"))
    report = rows.groupBy("id", day.alias("day")).agg(
        F.count("*").alias("readings"), F.count_if(~real).alias("missing"),
        F.count_if(is_above(temperature, threshold)).alias("high"),
        F.count_if(jumped).alias("jumps"),
        F.max(F.when(real, temperature)).alias("max_temperature"))
    path = out_path or f"{run_dir(spark, 'daily-report')}/out"
    report.repartition("day").write.mode("errorifexists").partitionBy("day").parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


DAILY_SENSOR_ALERT_REPORT_SQL = f"""WITH {_REAL_CTE}, j AS (
    SELECT seq, abs(temperature - lag(temperature) OVER (PARTITION BY id ORDER BY seq)) > 10 AS jump
    FROM r)
SELECT id, CAST(epoch_ms(timestamp * 1000) AS DATE) AS day, count(*) AS readings,
    count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS missing,
    count(*) FILTER (WHERE temperature > 30 AND NOT isnan(temperature)) AS high,
    count(*) FILTER (WHERE jump) AS jumps,
    max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature
FROM readings LEFT JOIN j USING (seq) GROUP BY ALL"""


def watermark_delay_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many readings arrive how far behind the latest event time, and what a delay covers."""
    rows = delivered(spark, folder, ["seq", "timestamp"])
    marked = lateness.with_watermark(rows, 0, **_scan(spark, folder))
    lag = F.greatest(F.col("watermark") - F.col("timestamp"), F.lit(0))
    counts = marked.groupBy(lag.cast("long").alias("lag_seconds")).agg(
        F.count("*").alias("readings"))
    # One row per lag in whole seconds, so one task can add them up.
    up_to = F.sum("readings").over(Window.orderBy("lag_seconds"))
    every = F.sum("readings").over(Window.partitionBy())
    return counts.withColumn("covered", up_to / every)


WATERMARK_DELAY_COVERAGE_SQL = f"""WITH {READINGS_CTE}, l AS (
    SELECT greatest(coalesce(max(timestamp) OVER (ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - timestamp, 0), 0) AS lag_seconds
    FROM readings), c AS (SELECT lag_seconds, count(*) AS n FROM l GROUP BY lag_seconds)
SELECT lag_seconds, n AS readings,
    CAST(sum(n) OVER (ORDER BY lag_seconds) AS DOUBLE) / sum(n) OVER () AS covered FROM c"""


def average_changelog_retract(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's average as a changelog: the old value retracted, then the new one added."""
    real = running.real_temperature(delivered(spark, folder, ["seq", "id", "temperature"]))
    return running.aggregate_changelog(real, user.average, "temperature", "avg_temp",
                                       **_scan(spark, folder))


AVERAGE_CHANGELOG_RETRACT_SQL = f"""WITH {_REAL_CTE}, a AS (
    SELECT id, row_number() OVER w AS n,
        CAST(sum(CAST(temperature AS DECIMAL(38,6))) OVER w AS DOUBLE)
            / row_number() OVER w AS avg_temp
    FROM r WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT id, 2 * n - 1 AS change_no, true AS is_add, avg_temp FROM a
UNION ALL
SELECT id, 2 * n, false, avg_temp FROM a
WHERE n < (SELECT max(n) FROM a AS b WHERE b.id = a.id)"""


def _extreme(name: str, found: Column) -> Column:
    return F.struct(F.lit(name).alias("extreme"), found["temperature"].alias("temperature"),
                    found["timestamp"].alias("timestamp"))


# When it was coldest and hottest; the earliest of equal readings counts.
extremes = user.TableAggregate(
    accumulate=lambda: {
        "lowest": F.min(F.struct("temperature", "seq", "timestamp")),
        "highest": F.max(F.struct("temperature", (-F.col("seq")).alias("seq"), "timestamp"))},
    merge=lambda parts: {"lowest": F.min(parts["lowest"]), "highest": F.max(parts["highest"])},
    emit=lambda whole: [_extreme("lowest", whole["lowest"]),
                        _extreme("highest", whole["highest"])])


def extreme_temperatures_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's coldest and hottest reading, through a registered table aggregate."""
    user.register_table_aggregate("extremes", extremes)
    real = running.real_temperature(
        readings(spark, folder, ["seq", "id", "timestamp", "temperature"]))
    return user.table_aggregate("extremes", real, ["id"])


EXTREME_TEMPERATURES_UDF_SQL = f"""WITH {_REAL_CTE}, o AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY temperature, seq) AS low,
        row_number() OVER (PARTITION BY id ORDER BY temperature DESC, seq) AS high FROM r)
SELECT id, 'lowest' AS extreme, temperature, timestamp FROM o WHERE low = 1
UNION ALL SELECT id, 'highest', temperature, timestamp FROM o WHERE high = 1"""


def top2_changelog_retract(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """Changes of each sensor's two highest temperatures: old ranks retracted, new ones added."""
    real = running.real_temperature(delivered(spark, folder, ["seq", "id", "temperature"]))
    return running.top_changelog(real, 2, **(_scan(spark, folder) | scan))


TOP2_CHANGELOG_RETRACT_SQL = f"""WITH {_REAL_CTE}, h AS (
    SELECT seq, id, max(temperature) OVER w AS new_1,
        max(temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_1,
        list_sort(list(temperature) OVER w, 'DESC')[2] AS new_2
    FROM r WINDOW w AS (PARTITION BY id ORDER BY seq)
), o AS (SELECT *, lag(new_2) OVER (PARTITION BY id ORDER BY seq) AS old_2 FROM h), c AS (
    SELECT id, seq, 1 AS place, false AS is_add, old_1 AS temp, 1 AS rank FROM o
        WHERE old_1 IS NOT NULL AND old_1 <> new_1
    UNION ALL SELECT id, seq, 2, true, new_1, 1 FROM o WHERE old_1 IS DISTINCT FROM new_1
    UNION ALL SELECT id, seq, 3, false, old_2, 2 FROM o WHERE old_2 IS NOT NULL AND old_2 <> new_2
    UNION ALL SELECT id, seq, 4, true, new_2, 2 FROM o
        WHERE new_2 IS NOT NULL AND old_2 IS DISTINCT FROM new_2)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq, place) AS change_no, is_add, temp, rank
FROM c"""


def hourly_stats_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose figures changed after they were published at the hour's end, and how."""
    hour = F.col("timestamp") - F.pmod("timestamp", F.lit(3600))
    rows = readings(spark, folder).select(
        "id", "temperature", hour.alias("hour"),
        (F.unix_micros("arrival_ts") < (hour + 3600) * 1_000_000).alias("in_time"))
    temperature = F.col("temperature")
    found = rows.groupBy("id", "hour").agg(
        F.count_if("in_time").alias("published"), F.count_if(~F.col("in_time")).alias("late"),
        exact_avg(F.when(F.col("in_time"), temperature)).alias("published_avg"),
        exact_avg(temperature).alias("final_avg"))
    return found.where("late > 0").select("id", F.timestamp_seconds("hour").alias("hour_start"),
                                          "published", "late", "published_avg", "final_avg")


HOURLY_STATS_RESTATEMENTS_SQL = f"""WITH {READINGS_CTE}, h AS (
    SELECT id, timestamp - timestamp % 3600 AS hour,
        epoch_us(arrival_ts) < (timestamp - timestamp % 3600 + 3600) * 1000000 AS in_time,
        CAST(CASE WHEN NOT isnan(temperature) THEN temperature END AS DECIMAL(38,6)) AS t
    FROM readings)
SELECT id, to_timestamp(hour) AS hour_start, count(*) FILTER (WHERE in_time) AS published,
    count(*) FILTER (WHERE NOT in_time) AS late,
    CAST(sum(t) FILTER (WHERE in_time) AS DOUBLE) / count(t) FILTER (WHERE in_time)
        AS published_avg,
    CAST(sum(t) AS DOUBLE) / count(t) AS final_avg
FROM h GROUP BY id, hour HAVING count(*) FILTER (WHERE NOT in_time) > 0"""
