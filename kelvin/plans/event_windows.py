"""Jobs over event-time and arrival-time windows, sessions and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.operators import lateness, topk, windows
from kelvin.operators.scan import bucket_count
from kelvin.operators.windows import exact_avg, last_arrival, min_real
from kelvin.plans.common import READINGS_CTE, delivered, readings
from kelvin.sources import tables

ROWS_PER_TASK = 250_000
_AVG_SQL = ("CAST(sum(CAST(CASE WHEN NOT isnan(temperature) THEN temperature END "
            "AS DECIMAL(38,6))) AS DOUBLE) / count(CASE WHEN NOT isnan(temperature) "
            "THEN temperature END)")
_MIN_SQL = "min(CASE WHEN NOT isnan(temperature) THEN temperature END)"
# Watermark before each reading: greatest earlier event time minus the delay.
_WATERMARK_CTE = """marked AS (
    SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
        AND 1 PRECEDING) - {delay} AS watermark
    FROM readings)"""


def sliding_min_10s_every_5s(spark: SparkSession, folder: str) -> DataFrame:
    """10 s windows every 5 s: lowest temperature and last-arriving timestamp."""
    df = delivered(spark, folder, ["seq", "id", "timestamp", "temperature"])
    win = windows.event_window("timestamp", "10 seconds", "5 seconds")
    return windows.windowed(df, win, ["id"], [
        min_real(F.col("temperature")).alias("min_temperature"),
        last_arrival(F.col("timestamp"), F.col("seq")).alias("last_timestamp")])


SLIDING_MIN_10S_EVERY_5S_SQL = f"""WITH {READINGS_CTE}, w AS (
    SELECT *, unnest([timestamp - timestamp % 5, timestamp - timestamp % 5 - 5]) AS ws
    FROM readings)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
    {_MIN_SQL} AS min_temperature, arg_max(timestamp, seq) AS last_timestamp
FROM w GROUP BY id, ws"""


def sliding_arrival_time_min(spark: SparkSession, folder: str) -> DataFrame:
    """15 s windows every 3 s of arrival time: reading count and lowest temperature."""
    df = delivered(spark, folder, ["seq", "id", "temperature", "arrival_ts"])
    tasks = max(spark.sparkContext.defaultParallelism, bucket_count(
        df, ROWS_PER_TASK, rows=tables.row_count(spark, folder, "sensor_readings")))
    return windows.sliding_count_min(tables.distinct_readings(df.repartition(tasks, "seq")),
                                     "arrival_ts", 15, 3, tasks)


SLIDING_ARRIVAL_TIME_MIN_SQL = f"""WITH {READINGS_CTE}, b AS (
    SELECT *, epoch_us(arrival_ts) // 3000000 * 3000000 AS last_start FROM readings
), w AS (SELECT *, unnest(generate_series(last_start - 12000000, last_start, 3000000)) AS ws
    FROM b)
SELECT id, CAST(make_timestamp(ws) AS TIMESTAMPTZ) AS window_start,
    CAST(make_timestamp(ws + 15000000) AS TIMESTAMPTZ) AS window_end,
    count(*) AS cnt, {_MIN_SQL} AS min_temperature
FROM w GROUP BY id, ws"""


def session_average(spark: SparkSession, folder: str, gap: int = 1, **scan) -> DataFrame:
    """Event-time sessions per sensor (gap ``gap`` s): size and average temperature."""
    df = delivered(spark, folder, ["seq", "id", "timestamp", "temperature"])
    scan.setdefault("rows", tables.row_count(spark, folder, "sensor_readings"))
    return windows.sessions(df, gap, distinct_on=["seq"], **scan)


SESSION_AVERAGE_SQL = f"""WITH {READINGS_CTE}, o AS (
    SELECT *, CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp, seq)
        <= 1 THEN 0 ELSE 1 END AS opens
    FROM readings
), s AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY timestamp, seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM o)
SELECT id, to_timestamp(min(timestamp)) AS session_start,
    to_timestamp(max(timestamp) + 1) AS session_end, count(*) AS cnt,
    {_AVG_SQL} AS avg_temperature
FROM s GROUP BY id, session"""


def window_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """The whole reading with the lowest temperature per sensor and 15 s window."""
    df = delivered(spark, folder, ["seq", "id", "timestamp", "temperature"])
    return windows.window_min_by(df, windows.event_window("timestamp", "15 seconds"))


WINDOW_MIN_BY_SQL = f"""WITH {READINGS_CTE}
SELECT id, to_timestamp(timestamp - timestamp % 15) AS window_start,
    arg_min(seq, (temperature, seq)) AS seq, arg_min(timestamp, (temperature, seq)) AS timestamp,
    min(temperature) AS temperature
FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY id, timestamp - timestamp % 15"""


def hourly_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and event hour: count, missing values, min, max and average."""
    df = readings(spark, folder, ["seq", "id", "timestamp", "temperature"])
    t = F.col("temperature")
    out = windows.windowed(df, windows.event_window("timestamp", "1 hour"), ["id"], [
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(t.isNull() | F.isnan(t)).alias("missing"),
        min_real(t).alias("min_temp"), F.max(windows.real(t)).alias("max_temp"),
        exact_avg(t).alias("avg_temp")])
    return out.withColumnRenamed("window_start", "hour_start").drop("window_end")


HOURLY_SENSOR_STATS_SQL = f"""WITH {READINGS_CTE}
SELECT id, to_timestamp(timestamp - timestamp % 3600) AS hour_start, count(*) AS cnt,
    count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS missing,
    {_MIN_SQL} AS min_temp,
    max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_temp,
    {_AVG_SQL} AS avg_temp
FROM readings GROUP BY id, timestamp - timestamp % 3600"""


def window_top2_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The two highest temperatures per sensor and event hour, with their rank."""
    df = readings(spark, folder, ["seq", "id", "timestamp", "temperature"])
    real = df.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    hours = real.withColumn("hour_start", F.timestamp_seconds(
        F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600))))
    ranked = topk.top_k(hours, ["id", "hour_start"], "temperature", 2)
    return ranked.select("id", "hour_start", "rank", F.col("temperature").alias("temp"))


WINDOW_TOP2_PER_HOUR_SQL = f"""WITH {READINGS_CTE}
SELECT id, hour_start, CAST(rank AS INTEGER) AS rank, temperature AS temp FROM (
    SELECT id, to_timestamp(timestamp - timestamp % 3600) AS hour_start, temperature,
        row_number() OVER (PARTITION BY id, timestamp - timestamp % 3600
            ORDER BY temperature DESC, seq) AS rank
    FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
WHERE rank <= 2"""


def _marked(spark: SparkSession, folder: str, delay: int, cols: list[str]) -> DataFrame:
    df = delivered(spark, folder, cols)
    return lateness.with_watermark(df, delay, distinct_on=["seq"],
                                   rows=tables.row_count(spark, folder, "sensor_readings"))


def late_row_classification(spark: SparkSession, folder: str, delay: int = 3,
                            size: int = 15, late: int = 60) -> DataFrame:
    """Each reading as on time, late update or too late for its tumbling window."""
    marked = _marked(spark, folder, delay, ["seq", "id", "timestamp"])
    out = lateness.classify_tumbling(marked, size, late)
    return out.select("seq", "id", F.timestamp_seconds("_wstart").alias("window_start"),
                      "watermark", "outcome")


LATE_ROW_CLASSIFICATION_SQL = f"""WITH {READINGS_CTE}, {_WATERMARK_CTE.format(delay=3)}
SELECT seq, id, to_timestamp(timestamp - timestamp % 15) AS window_start, watermark,
    CASE WHEN watermark IS NULL OR watermark < timestamp - timestamp % 15 + 15 THEN 'on_time'
         WHEN watermark < timestamp - timestamp % 15 + 75 THEN 'late_update'
         ELSE 'too_late' END AS outcome
FROM marked"""


def tumbling_min_with_late_output(spark: SparkSession, folder: str, delay: int = 3,
                                  size: int = 15, late: int = 60,
                                  late_output: bool = False) -> DataFrame:
    """15 s windows with 3 s delay and 60 s lateness: lowest temperature and last arrival.

    The result is the final, corrected content of every window (each late
    update replaces the earlier firing).  ``late_output=True`` returns the
    too-late readings instead.
    """
    marked = _marked(spark, folder, delay, ["seq", "id", "timestamp", "temperature"])
    tagged = lateness.classify_tumbling(marked, size, late)
    too_late = F.col("outcome") == lateness.TOO_LATE
    if late_output:
        return tagged.where(too_late).select("seq", "id", "timestamp", "temperature",
                                             "watermark")
    kept = tagged.where(~too_late)
    out = kept.groupBy("id", "_wstart").agg(
        min_real(F.col("temperature")).alias("min_temperature"),
        last_arrival(F.col("timestamp"), F.col("seq")).alias("last_timestamp"))
    return out.select("id", F.timestamp_seconds("_wstart").alias("window_start"),
                      F.timestamp_seconds(F.col("_wstart") + size).alias("window_end"),
                      "min_temperature", "last_timestamp")


TUMBLING_MIN_WITH_LATE_OUTPUT_SQL = f"""WITH {READINGS_CTE}, {_WATERMARK_CTE.format(delay=3)}
SELECT id, to_timestamp(timestamp - timestamp % 15) AS window_start,
    to_timestamp(timestamp - timestamp % 15 + 15) AS window_end,
    {_MIN_SQL} AS min_temperature, arg_max(timestamp, seq) AS last_timestamp
FROM marked WHERE watermark IS NULL OR watermark < timestamp - timestamp % 15 + 75
GROUP BY id, timestamp - timestamp % 15"""


def _kept_tumbling(spark: SparkSession, folder: str, delay: int, size: int) -> DataFrame:
    marked = _marked(spark, folder, delay, ["seq", "id", "timestamp", "temperature"])
    tagged = lateness.classify_tumbling(marked, size, 0)
    kept = tagged.where(F.col("outcome") == lateness.ON_TIME)
    return kept.groupBy("id", "_wstart").agg(
        F.count(F.lit(1)).alias("cnt"), exact_avg(F.col("temperature")).alias("avg_temp"))


def table_tumbling_count_avg(spark: SparkSession, folder: str, delay: int = 1,
                             size: int = 10) -> DataFrame:
    """10 s windows, 1 s delay: reading count, average temperature and window end."""
    out = _kept_tumbling(spark, folder, delay, size)
    return out.select("id", F.timestamp_seconds(F.col("_wstart") + size).alias("window_end"),
                      "cnt", "avg_temp")


TABLE_TUMBLING_COUNT_AVG_SQL = f"""WITH {READINGS_CTE}, {_WATERMARK_CTE.format(delay=1)}
SELECT id, to_timestamp(timestamp - timestamp % 10 + 10) AS window_end, count(*) AS cnt,
    {_AVG_SQL} AS avg_temp
FROM marked WHERE watermark IS NULL OR watermark < timestamp - timestamp % 10 + 10
GROUP BY id, timestamp - timestamp % 10"""


def streaming_window_final_results(spark: SparkSession, folder: str, delay: int = 1,
                                   size: int = 10) -> DataFrame:
    """10 s windows, 1 s delay, each emitted once when final (table form)."""
    out = _kept_tumbling(spark, folder, delay, size)
    return out.select("id", F.timestamp_seconds("_wstart").alias("window_start"),
                      "cnt", "avg_temp")


STREAMING_WINDOW_FINAL_RESULTS_SQL = f"""WITH {READINGS_CTE}, {_WATERMARK_CTE.format(delay=1)}
SELECT id, to_timestamp(timestamp - timestamp % 10) AS window_start, count(*) AS cnt,
    {_AVG_SQL} AS avg_temp
FROM marked WHERE watermark IS NULL OR watermark < timestamp - timestamp % 10 + 10
GROUP BY id, timestamp - timestamp % 10"""


def table_over_rows_avg(spark: SparkSession, folder: str, delay: int = 1,
                        **scan) -> DataFrame:
    """Count and average over each reading and the two before it, in event-time order.

    Late readings (at or behind the watermark) are dropped first.
    """
    from kelvin.operators.scan import Fold, running

    marked = _marked(spark, folder, delay, ["seq", "id", "timestamp", "temperature"])
    kept = marked.where(F.col("watermark").isNull()
                        | (F.col("timestamp") > F.col("watermark")))
    scan.setdefault("rows", tables.row_count(spark, folder, "sensor_readings"))
    frames = running(kept, ["id"], ["timestamp", "seq"],
                     [Fold("_frame", "recent", "temperature", size=3)], **scan)
    real = F.filter("_frame", lambda t: t.isNotNull() & ~F.isnan(t))
    exact = "decimal(38,18)"
    total = F.aggregate(real, F.lit(0).cast(exact), lambda a, t: (a + t.cast(exact)).cast(exact))
    return frames.select(
        "seq", "id", F.timestamp_seconds("timestamp").alias("ts"),
        F.size("_frame").cast("long").alias("cnt"),
        F.when(F.size(real) > 0, total.cast("double") / F.size(real)).alias("avg_temp"))


TABLE_OVER_ROWS_AVG_SQL = f"""WITH {READINGS_CTE}, {_WATERMARK_CTE.format(delay=1)},
kept AS (SELECT * FROM marked WHERE watermark IS NULL OR timestamp > watermark)
SELECT seq, id, to_timestamp(timestamp) AS ts, count(*) OVER w AS cnt,
    CAST(sum(CAST(CASE WHEN NOT isnan(temperature) THEN temperature END AS DECIMAL(38,6)))
        OVER w AS DOUBLE)
    / count(CASE WHEN NOT isnan(temperature) THEN temperature END) OVER w AS avg_temp
FROM kept WINDOW w AS (PARTITION BY id ORDER BY timestamp, seq
    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""


def late_rows_side_output(spark: SparkSession, folder: str, delay: int = 1, size: int = 10,
                          slide: int = 5, late: int = 60) -> DataFrame:
    """Readings too late for every sliding window they belong to."""
    marked = _marked(spark, folder, delay, ["seq", "id", "timestamp", "temperature"])
    too_late = lateness.too_late_sliding(marked, size, slide, late)
    return marked.where(too_late).select("seq", "id", "timestamp", "temperature", "watermark")


LATE_ROWS_SIDE_OUTPUT_SQL = f"""WITH {READINGS_CTE}, {_WATERMARK_CTE.format(delay=1)}
SELECT seq, id, timestamp, temperature, watermark FROM marked
WHERE watermark >= timestamp - timestamp % 5 + 10 + 60"""


def ascending_watermark_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings behind the greatest event time already seen (ordered-input watermark)."""
    df = delivered(spark, folder, ["seq", "id", "timestamp"])
    return lateness.ascending_watermark(df, distinct_on=["seq"]).select(
        "seq", "id", "timestamp", "behind")


ASCENDING_WATERMARK_LATE_ROWS_SQL = f"""WITH {READINGS_CTE}, {_WATERMARK_CTE.format(delay=0)}
SELECT seq, id, timestamp, coalesce(timestamp < watermark, false) AS behind FROM marked"""


def session_avg_with_lateness(spark: SparkSession, folder: str, gap: int = 1, delay: int = 1,
                              late: int = 60, late_output: bool = False) -> DataFrame:
    """Sessions (gap 1 s) with 1 s delay and 60 s lateness, as ``id:avg`` text.

    A reading is too late when the watermark before it has passed the end of
    its own session window ``[t, t + gap)`` by the allowed lateness; accepted
    readings merge into sessions as in ``session_average``.  ``late_output``
    returns the too-late readings instead.
    """
    marked = _marked(spark, folder, delay, ["seq", "id", "timestamp", "temperature"])
    too_late = F.coalesce(F.col("watermark") >= F.col("timestamp") + gap + late, F.lit(False))
    if late_output:
        return marked.where(too_late).select("seq", "id", "timestamp", "temperature",
                                             "watermark")
    kept = marked.where(~too_late).drop("watermark")
    out = windows.sessions(kept, gap, rows=tables.row_count(spark, folder, "sensor_readings"))
    return out.withColumn("id_avg", F.concat(F.col("id"), F.lit(":"),
                                             F.col("avg_temperature").cast("string")))


def tumbling_min_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The late output of ``tumbling_min_with_late_output``: readings too late for their window."""
    return tumbling_min_with_late_output(spark, folder, late_output=True)


TUMBLING_MIN_LATE_ROWS_SQL = f"""WITH {READINGS_CTE}, {_WATERMARK_CTE.format(delay=3)}
SELECT seq, id, timestamp, temperature, watermark FROM marked
WHERE watermark >= timestamp - timestamp % 15 + 75"""


def _kept_view(spark: SparkSession, folder: str, delay: int, size: int | None,
               view: str) -> None:
    """Register readings not dropped as late (per-reading watermark) as ``view``."""
    marked = _marked(spark, folder, delay, ["seq", "id", "timestamp", "temperature"])
    if size is None:
        kept = marked.where(F.col("watermark").isNull()
                            | (F.col("timestamp") > F.col("watermark")))
    else:
        kept = lateness.classify_tumbling(marked, size, 0).where(
            F.col("outcome") == lateness.ON_TIME)
    kept.select("seq", "id", "temperature", F.timestamp_seconds("timestamp").alias("ts")) \
        .createOrReplaceTempView(view)


def table_tumbling_count_avg_sql(spark: SparkSession, folder: str, delay: int = 1) -> DataFrame:
    """The SQL form of ``table_tumbling_count_avg``: ``GROUP BY window(ts, ...)``."""
    _kept_view(spark, folder, delay, 10, "kept_readings")
    return spark.sql("""
        SELECT id, window.end AS window_end, count(*) AS cnt,
               CAST(sum(CAST(CASE WHEN NOT isnan(temperature) THEN temperature END
                        AS DECIMAL(38,6))) AS DOUBLE)
               / count(CASE WHEN NOT isnan(temperature) THEN temperature END) AS avg_temp
        FROM kept_readings GROUP BY id, window(ts, '10 seconds')""")


def table_over_rows_avg_sql(spark: SparkSession, folder: str, delay: int = 1) -> DataFrame:
    """The SQL form of ``table_over_rows_avg``, with a named window.

    A plain window per sensor: the table-expression form is the one that
    spreads a hot sensor over many tasks.
    """
    _kept_view(spark, folder, delay, None, "kept_rows")
    return spark.sql("""
        SELECT seq, id, ts, count(*) OVER w AS cnt,
               CAST(sum(CAST(CASE WHEN NOT isnan(temperature) THEN temperature END
                        AS DECIMAL(38,6))) OVER w AS DOUBLE)
               / count(CASE WHEN NOT isnan(temperature) THEN temperature END) OVER w AS avg_temp
        FROM kept_rows
        WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)""")


SESSION_AVG_WITH_LATENESS_SQL = f"""WITH {READINGS_CTE}, {_WATERMARK_CTE.format(delay=1)},
kept AS (SELECT * FROM marked WHERE watermark IS NULL OR watermark < timestamp + 1 + 60),
o AS (
    SELECT *, CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp, seq)
        <= 1 THEN 0 ELSE 1 END AS opens
    FROM kept
), s AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY timestamp, seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM o),
g AS (
    SELECT id, to_timestamp(min(timestamp)) AS session_start,
        to_timestamp(max(timestamp) + 1) AS session_end, count(*) AS cnt,
        {_AVG_SQL} AS avg_temperature
    FROM s GROUP BY id, session)
SELECT *, id || ':' || CAST(avg_temperature AS VARCHAR) AS id_avg FROM g"""
