"""Jobs whose result is approximate or depends on the clock, checked by their laws."""

from __future__ import annotations

import datetime
import json
import math

from pyspark.sql import functions as F

from kelvin.plans import event_windows, reports, user_functions
from kelvin.sources import tables


def test_distinct_sensors_within_five_percent(spark, sf01):
    est = {r.hour_start: r.sensors for r in
           reports.approx_distinct_sensors_per_hour(spark, sf01).collect()}
    readings = tables.readings(spark, sf01, ["id", "timestamp"])
    exact = readings.groupBy(F.timestamp_seconds(
        F.col("timestamp") - F.pmod("timestamp", F.lit(3600))).alias("h")).agg(
        F.countDistinct("id").alias("n")).collect()
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[r.h] - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_error(spark, sf01):
    got = {r.id: r for r in reports.approx_temperature_quantiles(spark, sf01).collect()}
    real = tables.distinct_readings(tables.readings(spark, sf01, ["seq", "id", "temperature"])) \
        .where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    values = {}
    for r in real.select("id", "temperature").collect():
        values.setdefault(r.id, []).append(r.temperature)
    assert set(got) == set(values)
    for sensor, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[sensor].p50), (0.9, got[sensor].p90), (0.99, got[sensor].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_rich_map_converts_and_filters(spark, sf001):
    out = {r.seq: r.fahrenheit for r in user_functions.rich_map_setup_teardown(spark, sf001)
           .collect()}
    src = tables.distinct_readings(tables.readings(spark, sf001, ["seq", "temperature"]))
    for r in src.collect():
        if r.temperature is None:
            assert r.seq not in out
        elif not math.isnan(r.temperature):
            assert abs(out[r.seq] - (r.temperature * 9 / 5 + 32)) < 1e-9


def test_session_lateness_splits_every_reading(spark, sf001):
    kept = event_windows.session_avg_with_lateness(spark, sf001)
    late = event_windows.session_avg_with_lateness(spark, sf001, late_output=True)
    total = tables.distinct_readings(tables.readings(spark, sf001, ["seq"])).count()
    assert kept.agg(F.sum("cnt")).first()[0] + late.count() == total
    assert kept.where(~F.col("id_avg").startswith(F.concat(F.col("id"), F.lit(":")))).count() == 0


def test_callback_sink_round_trip(spark, sf001):
    got = user_functions.foreach_callback_sink(spark, sf001)
    expected = tables.distinct_readings(tables.readings(
        spark, sf001, ["seq", "id", "timestamp", "temperature"]))
    def key(r):
        return r.seq

    a = sorted(got.collect(), key=key)
    b = sorted(expected.collect(), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert (x.seq, x.id, x.timestamp) == (y.seq, y.id, y.timestamp)
        assert x.temperature == y.temperature or (x.temperature is None and y.temperature is None) \
            or (math.isnan(x.temperature) and math.isnan(y.temperature))


def test_session_lateness_against_direct_walk(spark, sf001):
    rows = sorted(tables.distinct_readings(tables.readings(
        spark, sf001, ["seq", "id", "timestamp", "temperature"])).collect(), key=lambda r: r.seq)
    gap, delay, late = 1, 1, 60
    kept, seen = [], None
    for r in rows:
        wm = None if seen is None else seen - delay
        if wm is None or wm < r.timestamp + gap + late:
            kept.append(r)
        seen = r.timestamp if seen is None else max(seen, r.timestamp)
    sessions = {}
    by_id = {}
    for r in kept:
        by_id.setdefault(r.id, []).append(r)
    for sensor, rs in by_id.items():
        rs.sort(key=lambda r: (r.timestamp, r.seq))
        start = prev = rs[0].timestamp
        count = 1
        for r in rs[1:]:
            if r.timestamp - prev > gap:
                sessions[(sensor, start)] = (prev + gap, count)
                start, count = r.timestamp, 0
            count += 1
            prev = r.timestamp
        sessions[(sensor, start)] = (prev + gap, count)
    got = {(r.id, int(r.session_start.timestamp())): (int(r.session_end.timestamp()), r.cnt)
           for r in event_windows.session_avg_with_lateness(spark, sf001).collect()}
    assert got == sessions
