"""Streaming operators over a readings stream split into several micro-batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from kelvin.sources import tables
from kelvin.streaming import aggregates, ordered, runner, stateful


def _stream(spark, sf001, scratch, parts=4):
    table = pq.read_table(os.path.join(sf001, "sensor_readings.parquet"))
    target = os.path.join(scratch, "data", "sensor_readings.parquet")
    os.makedirs(target)
    step = -(-table.num_rows // parts)
    for i in (2, 0, 3, 1)[:parts]:  # files arrive in any order
        pq.write_table(table.slice(i * step, step), os.path.join(target, f"p{i:02d}.parquet"))
    src = tables.stream_table(spark, os.path.join(scratch, "data"), "sensor_readings", 1)
    return ordered.landed(src, os.path.join(scratch, "input"))


def _run(df, path, mode="append"):
    q = (df.writeStream.outputMode(mode).format("parquet")
         .option("checkpointLocation", path + "-chk").trigger(availableNow=True).start(path))
    runner.finish(q)


def test_event_timers_fire_once(spark, sf001, scratch):
    src = _stream(spark, sf001, scratch)
    timed = aggregates.event_time(src, delay="0 seconds")
    out = os.path.join(scratch, "timers")
    _run(stateful.event_timer_stream(timed.select("id", "timestamp", "ts"), 60), out)
    fired = spark.read.parquet(out)
    assert fired.count() == fired.distinct().count()
    expected = tables.readings(spark, sf001, ["id", "timestamp"]).select(
        "id", (F.col("timestamp") + 60).alias("fire_at")).distinct()
    # Timers up to the final watermark have fired; later ones wait for more input.
    last = expected.agg(F.max("fire_at")).first()[0] - 60
    assert sorted(map(tuple, fired.collect())) == sorted(
        map(tuple, expected.where(F.col("fire_at") <= last).collect()))


def test_windows_and_counts_stream(spark, sf001, scratch):
    src = _stream(spark, sf001, scratch)
    counts = os.path.join(scratch, "counts")
    q = (aggregates.group_count_stream(src).writeStream.outputMode("complete").format("memory")
         .queryName("counts_t").option("checkpointLocation", counts + "-chk")
         .trigger(availableNow=True).start())
    runner.finish(q)
    got = {r.id: r.cnt for r in spark.table("counts_t").collect()}
    batch = tables.distinct_readings(tables.readings(spark, sf001, ["seq", "id"])) \
        .groupBy("id").count().collect()
    assert got == {r.id: r["count"] for r in batch}
    timed = aggregates.event_time(_stream(spark, sf001, os.path.join(scratch, "e")),
                                  delay="1 second").dropDuplicatesWithinWatermark(["seq"])
    wins = os.path.join(scratch, "wins")
    _run(aggregates.window_stream(timed, "10 seconds", [F.count(F.lit(1)).alias("cnt")]), wins)
    out = spark.read.parquet(wins)
    assert out.count() == out.select("id", "window_start").distinct().count()


def test_session_stream_equals_table_sessions(spark, sf001, scratch):
    import datetime

    from kelvin.operators import windows

    src = tables.stream_table(spark, sf001, "sensor_readings")
    end = datetime.datetime(2200, 1, 1, tzinfo=datetime.timezone.utc)
    marked = runner.with_end_marker(spark, src, scratch, {"seq": -1, "timestamp": 7_258_118_400,
                                                          "arrival_ts": end})
    timed = aggregates.event_time(marked, delay="1 second").dropDuplicatesWithinWatermark(["seq"])
    out = os.path.join(scratch, "sessions")
    _run(aggregates.session_stream(timed, "1 second", [
        F.count(F.lit(1)).alias("cnt"),
        windows.exact_avg(F.col("temperature")).alias("avg_temperature")]), out)
    got = spark.read.parquet(out).where("id IS NOT NULL")
    table = windows.sessions(tables.readings(spark, sf001, ["seq", "id", "timestamp",
                                                            "temperature"]), 1,
                             distinct_on=["seq"])
    key = ["id", "session_start", "session_end", "cnt"]
    assert sorted(map(tuple, got.select(*key).collect())) == \
        sorted(map(tuple, table.select(*key).collect()))
