"""Streams that watch the readings: one pass in SQL and several runs agree."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kelvin.plans import reading_streams, sensor_reports
from kelvin.streaming import silence
from tests.helpers import duck, duck_rows, spark_rows


@pytest.mark.parametrize(("job", "sql"), [
    (reading_streams.sensor_silence_alert, reading_streams.SENSOR_SILENCE_ALERT_SQL),
    (reading_streams.stream_sql_stored_deviations,
     reading_streams.STREAM_SQL_STORED_DEVIATIONS_SQL)])
def test_two_runs_equal_one_pass(spark, sf001, scratch, job, sql):
    table = pq.read_table(os.path.join(sf001, "sensor_readings.parquet")).sort_by("arrival_ts")
    stored = pq.read_table(os.path.join(sf001, "sensor_temp.parquet"))
    pq.write_table(stored, os.path.join(scratch, "sensor_temp.parquet"))
    os.makedirs(os.path.join(scratch, "sensor_readings.parquet"))
    half, counts = table.num_rows // 2, []
    for part in (table.slice(0, half), table.slice(half)):
        pq.write_table(part, os.path.join(scratch, "sensor_readings.parquet",
                                          f"part-{len(counts)}.parquet"))
        found = job(spark, scratch, run=os.path.join(scratch, "run"))
        counts.append(found.count())
    assert counts[0] < counts[1]
    assert spark_rows(found) == duck_rows(duck(sf001), sql)[1]


def test_timers_fire_once_without_new_input(spark, scratch):
    folder = os.path.join(scratch, "readings")
    os.makedirs(folder)
    pq.write_table(pa.table({"id": ["a", "b", "a"]}), os.path.join(folder, "part-0.parquet"))
    stream = spark.readStream.schema("id string").parquet(folder)
    query = (silence.silence_timers(stream, 2).writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(scratch, "chk"))
             .trigger(processingTime="1 second").start(os.path.join(scratch, "out")))
    found = []
    try:
        for _ in range(60):
            time.sleep(1)
            if query.exception():
                raise query.exception()
            if os.path.exists(os.path.join(scratch, "out", "_spark_metadata")):
                found = spark.read.schema("id string, last_arrival timestamp, fired_at timestamp"
                                          ).parquet(os.path.join(scratch, "out")).collect()
            if len(found) >= 2:
                break
        time.sleep(3)
        found = spark.read.parquet(os.path.join(scratch, "out")).collect()
    finally:
        query.stop()
    assert sorted(r.id for r in found) == ["a", "b"]
    assert all((r.fired_at - r.last_arrival).total_seconds() == 2 for r in found)


@pytest.mark.parametrize("buckets", [1, 4])
def test_changes_lead_to_the_two_highest(spark, sf001, buckets):
    found = sensor_reports.top2_changelog_retract(spark, sf001, buckets=buckets)
    sql = duck_rows(duck(sf001), sensor_reports.TOP2_CHANGELOG_RETRACT_SQL)
    assert (found.columns, spark_rows(found)) == sql
