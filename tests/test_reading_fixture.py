"""Operators on eight sample readings of four sensors, against worked results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kelvin.operators import alerts, routing, topk, windows
from kelvin.functions import user

ROWS = [(1, "sensor_1", 1547718199, 35.8), (2, "sensor_6", 1547718201, 15.4),
        (3, "sensor_7", 1547718202, 6.7), (4, "sensor_10", 1547718205, 38.1),
        (5, "sensor_1", 1547718206, 32.2), (6, "sensor_1", 1547718208, 16.2),
        (7, "sensor_1", 1547718210, 29.7), (8, "sensor_1", 1547718213, 30.9)]


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(ROWS, "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE")


def short(t):
    return t - 1547718000


def test_prefix_filter_and_tags(readings):
    assert routing.id_prefix(readings, "sensor_1").count() == 6
    tagged = routing.tag_high_low(readings)
    high = sorted(r.seq for r in routing.select_tags(tagged, ["high"]).collect())
    assert high == [1, 4, 5, 8]
    union = routing.tagged_selections(tagged, {"high": ["high"], "low": ["low"],
                                               "all": ["high", "low"]})
    assert union.count() == 16


def test_top2(readings):
    got = sorted((r.id, r.temperature, r.rank) for r in
                 topk.top_k(readings, ["id"], "temperature", 2).collect())
    assert ("sensor_1", 35.8, 1) in got and ("sensor_1", 32.2, 2) in got
    assert len(got) == 5


def test_tumbling_and_sliding(readings):
    s1 = readings.where("id = 'sensor_1'")
    w3 = windows.windowed(s1, windows.event_window("timestamp", "15 seconds"), ["id"], [
        windows.min_real(F.col("temperature")).alias("m"),
        windows.last_arrival(F.col("timestamp"), F.col("seq")).alias("last")])
    got = sorted((short(int(r.window_start.timestamp())), r.m, short(r.last))
                 for r in w3.collect())
    assert got == [(195, 16.2, 208), (210, 29.7, 213)]
    w4 = windows.windowed(s1, windows.event_window("timestamp", "10 seconds"), ["id"], [
        F.count(F.lit(1)).alias("c"), windows.exact_avg(F.col("temperature")).alias("a")])
    got = sorted((short(int(r.window_end.timestamp())), r.c, round(r.a, 4)) for r in w4.collect())
    assert got == [(200, 1, 35.8), (210, 2, 24.2), (220, 2, 30.3)]
    w5 = windows.windowed(s1, windows.event_window("timestamp", "10 seconds", "5 seconds"),
                          ["id"], [windows.min_real(F.col("temperature")).alias("m")])
    got = sorted((short(int(r.window_start.timestamp())), r.m) for r in w5.collect())
    assert got == [(190, 35.8), (195, 35.8), (200, 16.2), (205, 16.2), (210, 29.7)]


@pytest.mark.parametrize("gap,expected", [
    (1, 5), (2, 3), (10, 1)])
def test_sessions(readings, gap, expected):
    s1 = readings.where("id = 'sensor_1'")
    out = windows.sessions(s1, gap).collect()
    assert len(out) == expected
    if gap == 2:
        mid = [r for r in out if short(int(r.session_start.timestamp())) == 206][0]
        assert short(int(mid.session_end.timestamp())) == 212
        assert round(mid.avg_temperature, 4) == 26.0333
    if gap == 10:
        assert round(out[0].avg_temperature, 2) == 28.96


def test_jump_alert(readings):
    got = sorted((r.prev_temperature, r.temperature) for r in
                 alerts.jump_alerts(readings, 10.0).collect())
    assert got == [(16.2, 29.7), (32.2, 16.2)]


def test_rising_alert_on_event_time(spark, readings):
    clocked = readings.withColumn("arrival_ts", F.timestamp_seconds("timestamp"))
    got = [(short(int(r.armed_at.timestamp())), short(int(r.fired_at.timestamp())))
           for r in alerts.rising_alerts(clocked, 5).collect()]
    assert got == [(210, 215)]


def test_average_aggregate(readings):
    got = {r.id: round(r.a, 4) for r in
           readings.groupBy("id").agg(user.average("temperature").alias("a")).collect()}
    assert got == {"sensor_1": 28.96, "sensor_6": 15.4, "sensor_7": 6.7, "sensor_10": 38.1}
