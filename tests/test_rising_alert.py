"""The rising-temperature alert against a direct simulation of the timer rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kelvin.operators.alerts import rising_alerts

US = 1_000_000


def simulate(rows, interval):
    """rows: (seq, key, t_micros, temp) with real temps. Returns fired (key, armed_at)."""
    fired = []
    by_key = {}
    for seq, key, t, temp in sorted(rows):
        by_key.setdefault(key, []).append((t, temp))
    for key, rs in by_key.items():
        prev, pending = None, None
        for t, temp in rs:
            if pending is not None and pending + interval < t:
                fired.append((key, pending))
                pending = None
            if prev is not None:
                if temp < prev:
                    pending = None
                elif temp > prev and pending is None:
                    pending = t
            prev = temp
        if pending is not None:
            fired.append((key, pending))
    return sorted(fired)


def _rows(seed):
    rnd = random.Random(seed)
    rows, t = [], 0
    for seq in range(1500):
        t += rnd.choice([0, 1, 2, 3, 5, 7]) * US // 2
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b"])
        temp = float(rnd.choice([20, 21, 21, 22, 23, 19]))
        rows.append((seq, key, t, temp))
    return rows


def test_matches_simulation(spark):
    for seed, buckets in ((1, 1), (2, 4), (3, 9)):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "seq BIGINT, id STRING, t BIGINT, temperature DOUBLE") \
            .withColumn("arrival_ts", F.timestamp_micros("t")).drop("t")
        got = sorted((r.id, int(r.armed_at.timestamp() * US + 0.5))
                     for r in rising_alerts(df, 5, buckets=buckets).collect())
        assert got == simulate(rows, 5 * US)


def test_deadline_edge(spark):
    # A fall exactly at the deadline cancels; a rise at the deadline does not re-arm.
    rows = [(1, "k", 0, 20.0), (2, "k", 1 * US, 21.0), (3, "k", 6 * US, 20.0),
            (4, "k", 7 * US, 21.0), (5, "k", 12 * US, 22.0), (6, "k", 13 * US, 23.0)]
    df = spark.createDataFrame(rows, "seq BIGINT, id STRING, t BIGINT, temperature DOUBLE") \
        .withColumn("arrival_ts", F.timestamp_micros("t")).drop("t")
    got = sorted(int(r.armed_at.timestamp()) for r in rising_alerts(df, 5).collect())
    assert got == [7, 13]
    assert simulate(rows, 5 * US) == [("k", 7 * US), ("k", 13 * US)]
