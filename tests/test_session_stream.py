"""Corrected sessions against a direct walk over the readings."""

from __future__ import annotations

import datetime
import os
import pickle
import random

from pyspark.sql import functions as F

from kelvin.functions.accumulators import Accumulator
from kelvin.plans import session_stream
from kelvin.sources.tables import READINGS_SCHEMA
from kelvin.streaming import corrected_sessions

GAP, DELAY, ALLOWED, EVERY = 5, 3, 40, 200
START = 1_748_822_400


def made_up_readings(seed: int, size: int) -> list[tuple]:
    """Bursts of a few sensors; some readings arrive late, some much too late."""
    choose, rows = random.Random(seed), []
    for seq in range(size):
        late = choose.choices([0, choose.randrange(50), choose.randrange(300)], [8, 3, 1])[0]
        sensor = choose.choice(["hot", "hot", "a", "b", None])
        value = choose.choice([None, float("nan"), 1.0, 20.5, 31.25])
        arrival = datetime.datetime.fromtimestamp(START + seq, datetime.timezone.utc)
        rows.append((seq, sensor or "c", START + seq - late, value, arrival))
    return rows


def sessions_of(readings) -> set[tuple]:
    found = {}
    for _, sensor, second, value, _ in sorted(readings, key=lambda r: (r[1], r[2])):
        own = found.setdefault(sensor, [])
        if not own or second - own[-1][-1][0] > GAP:
            own.append([])
        own[-1].append((second, value))
    out = set()
    for sensor, parts in found.items():
        for part in parts:
            real = [v for _, v in part if v is not None and v == v]
            out.add((sensor, part[0][0], part[-1][0] + GAP, len(part),
                     round(sum(real) / len(real), 9) if real else None))
    return out


def walk(runs) -> tuple[list[tuple], set[int]]:
    """All changes with their place in time, and the readings that came too late."""
    changes, late, kept, before, latest, number = [], set(), [], set(), None, 0
    for readings in runs:
        for period in sorted({(START + r[0]) // EVERY for r in readings}):
            for r in sorted(readings):
                if (START + r[0]) // EVERY == period:
                    if latest is not None and latest - DELAY >= r[2] + GAP + ALLOWED:
                        late.add(r[0])
                    else:
                        kept.append(r)
                    latest = max(latest or r[2], r[2])
            after = sessions_of(kept)
            changes += [(number, False, *s) for s in before - after]
            changes += [(number, True, *s) for s in after - before]
            before, number = after, number + 1
    return sorted(changes, key=repr), late


def test_sessions_are_corrected_over_two_runs(spark, scratch):
    rows = made_up_readings(7, 900)
    runs = [rows[:450], rows[450:]]
    run, target = os.path.join(scratch, "run"), os.path.join(scratch, "sensor_readings.parquet")
    for part in runs:
        # Some readings are delivered twice.
        (spark.createDataFrame(part + part[::9], READINGS_SCHEMA).repartition(3)
         .write.mode("append").parquet(target))
        found = session_stream.streaming_session_corrections(
            spark, scratch, run=run, gap=GAP, delay=DELAY, allowed=ALLOWED, every=EVERY)
    places = {p: i for i, p in enumerate(sorted({r.publication for r in found.collect()}))}
    got = [(places[r.publication], r.is_add, r.id, r.start, r.end, r.cnt,
            r.avg_temperature and round(r.avg_temperature, 9)) for r in found.select(
                "*", F.unix_seconds("session_start").alias("start"),
                F.unix_seconds("session_end").alias("end")).collect()]
    changes, late = walk(runs)
    assert sum(not c[1] for c in changes) > 10 and late
    assert sorted(got, key=repr) == changes
    assert {r.seq for r in session_stream.late_session_readings(spark, run).collect()} == late


class Count(Accumulator):
    """The number of readings, for sessions that never need merging."""

    returns = "cnt long"

    def create(self):
        return 0

    def add(self, value, rows):
        return value + len(rows["temperature"])

    def merge(self, left, right):
        raise AssertionError("merged a session that touches no other")

    def result(self, value):
        return (value,)


def test_sessions_that_touch_no_other_are_not_merged(spark):
    readings = spark.createDataFrame(
        [(i, "a", 100 * (i // 2) + i % 2, 1.0) for i in range(20)],
        "seq long, id string, timestamp long, temperature double").coalesce(1)
    before = spark.createDataFrame([("a", 5000, 5003, pickle.dumps(4))],
                                   corrected_sessions.SESSIONS)
    changes, after = corrected_sessions.correct(readings, before, GAP, Count())
    fresh = {(100 * i, 100 * i + 1) for i in range(10)}
    assert {tuple(r) for r in changes.collect()} == {(True, "a", *f, 2) for f in fresh}
    assert {(r.first, r.last) for r in after.select("first", "last").collect()} == {
        *fresh, (5000, 5003)}
