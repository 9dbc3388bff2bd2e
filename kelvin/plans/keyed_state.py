"""Jobs over per-sensor state in arrival order: running aggregates, value,
list and map state, changelogs, count windows, alerts and timers (batch forms).

Each job drops re-delivered copies inside the same shuffle that brings a
sensor's readings together (``distinct_on=["seq"]``), and splits a hot sensor
across buckets of the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions import dates
from kelvin.operators import alerts, running, timers
from kelvin.plans.common import READINGS_CTE, delivered
from kelvin.sources import tables

DEDUP = {"distinct_on": ["seq"]}


def _sized(spark: SparkSession, folder: str, scan: dict) -> dict:
    """Scan options with the bucket count sized from the stored row count."""
    out = dict(DEDUP, **scan)
    out.setdefault("rows", tables.row_count(spark, folder, "sensor_readings"))
    return out


def _real(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return running.real_temperature(delivered(spark, folder, cols))


def running_min_by(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """For each reading, the whole reading with the lowest temperature so far."""
    df = _real(spark, folder, ["seq", "id", "timestamp", "temperature"])
    return running.running_min_by(df, **_sized(spark, folder, scan))


RUNNING_MIN_BY_SQL = f"""WITH {READINGS_CTE}, r AS (
    SELECT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT seq, id, best.s AS min_seq, best.ts AS timestamp, best.t AS temperature FROM (
    SELECT seq, id, min({{'t': temperature, 's': seq, 'ts': timestamp}})
        OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS best
    FROM r)"""


def running_reduce(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """Lowest temperature so far with the latest arrival's timestamp."""
    df = _real(spark, folder, ["seq", "id", "timestamp", "temperature"])
    return running.running_reduce(df, **_sized(spark, folder, scan))


RUNNING_REDUCE_SQL = f"""WITH {READINGS_CTE}, r AS (
    SELECT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT seq, id, timestamp,
    min(temperature) OVER (PARTITION BY id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM r"""


def running_reduce_next_ts(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """As ``running_reduce``, with timestamp + 1 after a sensor's first reading."""
    df = _real(spark, folder, ["seq", "id", "timestamp", "temperature"])
    return running.running_reduce(df, next_ts=True, **_sized(spark, folder, scan))


RUNNING_REDUCE_NEXT_TS_SQL = f"""WITH {READINGS_CTE}, r AS (
    SELECT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT seq, id,
    CASE WHEN row_number() OVER (PARTITION BY id ORDER BY seq) > 1
         THEN timestamp + 1 ELSE timestamp END AS timestamp,
    min(temperature) OVER (PARTITION BY id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM r"""


def value_state_per_sensor(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """Readings seen so far per sensor and the previous reading's temperature."""
    df = delivered(spark, folder, ["seq", "id", "temperature"])
    return running.value_state(df, **_sized(spark, folder, scan))


VALUE_STATE_PER_SENSOR_SQL = f"""WITH {READINGS_CTE}
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
    lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS last_temperature
FROM readings"""


def running_average_per_sensor(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """Running mean temperature per sensor (and the ``id:avg`` text)."""
    df = _real(spark, folder, ["seq", "id", "temperature"])
    return running.running_average(df, **_sized(spark, folder, scan)).drop("id_avg")


RUNNING_AVERAGE_PER_SENSOR_SQL = f"""WITH {READINGS_CTE}, r AS (
    SELECT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT seq, id,
    CAST(sum(CAST(temperature AS DECIMAL(38,6))) OVER w AS DOUBLE)
        / count(*) OVER w AS avg_temperature
FROM r WINDOW w AS (PARTITION BY id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def count_changelog_retract(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """Retract/add changelog of the running count per sensor."""
    df = delivered(spark, folder, ["seq", "id"])
    return running.count_changelog(df, **_sized(spark, folder, scan))


COUNT_CHANGELOG_RETRACT_SQL = f"""WITH {READINGS_CTE}, n AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM readings)
SELECT id, CAST(2 * n - 1 AS BIGINT) AS change_no, true AS is_add, CAST(n AS BIGINT) AS cnt
FROM n
UNION ALL
SELECT id, CAST(2 * n - 2 AS BIGINT), false, CAST(n - 1 AS BIGINT) FROM n WHERE n > 1"""


def recent_temperature_history(spark: SparkSession, folder: str, k: int = 3,
                               **scan) -> DataFrame:
    """The sensor's last ``k`` temperatures with each reading (NaN kept, null skipped)."""
    df = delivered(spark, folder, ["seq", "id", "temperature"]).where(
        F.col("temperature").isNotNull())
    return running.recent_history(df, k, **_sized(spark, folder, scan))


RECENT_TEMPERATURE_HISTORY_SQL = f"""WITH {READINGS_CTE}
SELECT seq, id, list(temperature) OVER (PARTITION BY id ORDER BY seq
    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS history
FROM readings WHERE temperature IS NOT NULL"""


def count_window_min(spark: SparkSession, folder: str, size: int = 10, **scan) -> DataFrame:
    """Every ``size`` readings of a sensor: lowest temperature and last timestamp."""
    df = delivered(spark, folder, ["seq", "id", "timestamp", "temperature"])
    return running.count_windows(df, size, **_sized(spark, folder, scan))


COUNT_WINDOW_MIN_SQL = f"""WITH {READINGS_CTE}, n AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM readings)
SELECT id, CAST((n - 1) // 10 + 1 AS BIGINT) AS window_no,
    min(CASE WHEN NOT isnan(temperature) THEN temperature END) AS min_temperature,
    arg_max(timestamp, n) AS last_timestamp
FROM n GROUP BY id, (n - 1) // 10 HAVING count(*) = 10"""


def map_state_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor map from a sub-key (the reading's event hour) to its latest value.

    The rows are the map's entries: ``id, sub_key, value`` with the temperature
    of the latest-arriving reading for that sub-key, plus its ``seq``.  Each
    entry is a ``max_by`` combined map-side, so a hot sensor's map is built in
    parallel; ``contains``/``get`` are lookups on ``(id, sub_key)``.
    """
    df = delivered(spark, folder, ["seq", "id", "timestamp", "temperature"])
    sub_key = dates.utc_hour_text(F.col("timestamp"), " ")
    entries = df.groupBy("id", sub_key.alias("sub_key")).agg(
        F.max_by(F.struct("temperature", "seq"), F.col("seq")).alias("_e"))
    return entries.select("id", "sub_key", F.col("_e.temperature").alias("value"),
                          F.col("_e.seq").alias("seq"))


MAP_STATE_PER_SENSOR_SQL = f"""WITH {READINGS_CTE}
SELECT id, strftime(to_timestamp(timestamp), '%Y-%m-%d %H') AS sub_key,
    arg_max({{'t': temperature}}, seq).t AS value, max(seq) AS seq
FROM readings GROUP BY ALL"""


def keyed_event_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time timers at reading time + 60 s per sensor, coalesced."""
    return timers.event_timers(delivered(spark, folder, ["id", "timestamp"]), 60)


KEYED_EVENT_TIMERS_SQL = """SELECT DISTINCT id, timestamp + 60 AS fire_at FROM sensor_readings"""


def jump_alerts(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """Jumps of more than 10 degrees between a sensor's consecutive readings."""
    df = _real(spark, folder, ["seq", "id", "temperature"])
    return alerts.jump_alerts(df, 10.0, **_sized(spark, folder, scan))


JUMP_ALERTS_SQL = f"""WITH {READINGS_CTE}, r AS (
    SELECT seq, id, temperature,
        lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature
    FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT seq, id, prev_temperature, temperature FROM r
WHERE prev_temperature IS NOT NULL AND abs(temperature - prev_temperature) > 10"""


def rising_temperature_alert(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """Timers armed by a rise that no fall cancelled within 5 s of arrival time."""
    df = _real(spark, folder, ["seq", "id", "temperature", "arrival_ts"])
    return alerts.rising_alerts(df, 5, **_sized(spark, folder, scan))


RISING_TEMPERATURE_ALERT_SQL = f"""WITH RECURSIVE {READINGS_CTE}, r AS (
    SELECT id, seq, epoch_us(arrival_ts) AS t, temperature,
        row_number() OVER (PARTITION BY id ORDER BY seq) AS n
    FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
), walk(id, n, temperature, pending, fired) AS (
    SELECT id, n, temperature, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM r WHERE n = 1
    UNION ALL
    SELECT r.id, r.n, r.temperature,
        CASE
            WHEN w.pending IS NOT NULL AND w.pending + 5000000 < r.t THEN
                CASE WHEN r.temperature > w.temperature THEN r.t END
            WHEN r.temperature < w.temperature THEN NULL
            WHEN r.temperature > w.temperature AND w.pending IS NULL THEN r.t
            ELSE w.pending END,
        CASE WHEN w.pending IS NOT NULL AND w.pending + 5000000 < r.t THEN w.pending END
    FROM walk w JOIN r ON r.id = w.id AND r.n = w.n + 1
), ends AS (
    SELECT w.id, w.pending FROM walk w
    JOIN (SELECT id, max(n) AS n FROM r GROUP BY id) last USING (id, n)
    WHERE w.pending IS NOT NULL
)
SELECT id, CAST(make_timestamp(fired) AS TIMESTAMPTZ) AS armed_at,
    CAST(make_timestamp(fired + 5000000) AS TIMESTAMPTZ) AS fired_at
FROM walk WHERE fired IS NOT NULL
UNION ALL
SELECT id, CAST(make_timestamp(pending) AS TIMESTAMPTZ),
    CAST(make_timestamp(pending + 5000000) AS TIMESTAMPTZ) FROM ends"""
