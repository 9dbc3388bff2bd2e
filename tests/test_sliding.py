"""Sliding windows over a busy sensor against a direct count."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from kelvin.operators.windows import sliding_count_min


def test_sliding_windows_are_dealt_to_the_tasks(spark):
    # Made-up readings of one sensor, some of them before 1970.
    times = [i * 7 // 5 - 100 for i in range(2000)]
    df = spark.createDataFrame([("a", t, float(t % 13) if t % 3 else None) for t in times],
                               "id string, t long, temperature double")
    found = sliding_count_min(df.withColumn("at", F.timestamp_seconds("t")), "at", 15, 3, tasks=4)
    expected = collections.defaultdict(list)
    for t in times:
        for start in range(t - t % 3 - 12, t + 1, 3):
            expected[start].append(float(t % 13) if t % 3 else None)
    rows = found.select("id", F.unix_seconds("window_start"), F.unix_seconds("window_end"), "cnt",
                        "min_temperature").collect()
    assert sorted(map(tuple, rows)) == sorted(
        ("a", s, s + 15, len(v), min(x for x in v if x is not None)) for s, v in expected.items())
    shares = found.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in shares) < len(expected) / 5
