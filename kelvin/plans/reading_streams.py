"""Jobs that watch the readings stream: silent sensors, and questions in SQL.

Each keeps its progress in its run folder and goes on from there when it is called
with the same ``run`` again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.plans.common import READINGS_CTE
from kelvin.session import run_dir
from kelvin.sources import tables
from kelvin.streaming import ordered, runner, silence


def sensor_silence_alert(spark: SparkSession, folder: str, run: str | None = None,
                         max_files_per_trigger: int | None = None, limit: int = 5) -> DataFrame:
    """Every time that a sensor delivered nothing for more than ``limit`` seconds.

    The clock is the readings' arrival time.  Pending timers are kept for the next
    run; the result has them as fired, as they are if no more input comes.
    """
    base = run or run_dir(spark, "silence")
    steps = ordered.Steps(spark, base)

    def watch(readings: DataFrame, number: int) -> None:
        session = readings.sparkSession
        if not steps.done(session, number):
            fired, pending = silence.silences(
                readings.select("id", F.unix_micros("arrival_ts").alias("arrival")),
                steps.latest(session, "pending", silence.PENDING), limit)
            steps.write(session, number, fired=fired, pending=pending)

    ordered.each_run(tables.stream_table(spark, folder, "sensor_readings", max_files_per_trigger),
                     base, watch)
    timers = steps.read(spark, "fired", silence.PENDING).union(
        steps.latest(spark, "pending", silence.PENDING))
    return timers.select("id", F.timestamp_micros("arrival").alias("last_arrival"),
                         F.timestamp_micros(F.col("arrival") + limit * 1_000_000).alias("fired_at"))


SENSOR_SILENCE_ALERT_SQL = """WITH a AS (SELECT DISTINCT id, arrival_ts FROM sensor_readings)
SELECT id, arrival_ts AS last_arrival, arrival_ts + INTERVAL 5 SECONDS AS fired_at FROM a
QUALIFY coalesce(lead(arrival_ts) OVER (PARTITION BY id ORDER BY arrival_ts)
    > arrival_ts + INTERVAL 5 SECONDS, true)"""


STORED_DEVIATIONS = """
SELECT r.seq, r.id, r.timestamp, r.temperature, s.temp AS stored
FROM incoming_readings r JOIN stored_temperatures s ON r.id = s.id
WHERE abs(r.temperature - s.temp) > 10 AND NOT isnan(r.temperature) AND NOT isnan(s.temp)"""


def stream_sql_stored_deviations(spark: SparkSession, folder: str, run: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 question: str = STORED_DEVIATIONS) -> DataFrame:
    """Append the answer to a SQL question about the readings stream to a named table.

    The question sees the stream as ``incoming_readings`` and the stored
    temperatures as ``stored_temperatures``.  Each reading is asked about once, so a
    further run adds the rows of new readings only.
    """
    base = run or run_dir(spark, "stream-sql")
    source = tables.stream_table(spark, folder, "sensor_readings", max_files_per_trigger)
    ordered.landed(source, base).createOrReplaceTempView("incoming_readings")
    tables.read_table(spark, folder, "sensor_temp").createOrReplaceTempView("stored_temperatures")
    table = "answer_" + "".join(c if c.isalnum() else "_" for c in os.path.basename(base))
    runner.finish(spark.sql(question).writeStream.outputMode("append")
                  .option("checkpointLocation", f"{base}/chk").option("path", f"{base}/answer")
                  .trigger(availableNow=True).toTable(table))
    return spark.table(table)


STREAM_SQL_STORED_DEVIATIONS_SQL = f"""WITH {READINGS_CTE}
SELECT seq, r.id, timestamp, temperature, temp AS stored FROM readings r JOIN sensor_temp s
    ON r.id = s.id
WHERE abs(temperature - temp) > 10 AND NOT isnan(temperature) AND NOT isnan(temp)"""
