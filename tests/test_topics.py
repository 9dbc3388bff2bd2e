"""Topic jobs: any cut into batches and runs gives the result of one pass in SQL."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kelvin.plans import topics
from kelvin.streaming import ordered
from tests.helpers import duck, duck_rows, spark_rows


def deal(table, target: str, parts: int, seed: int) -> None:
    """Rows dealt over files at random, so that later files hold earlier records too."""
    os.makedirs(target, exist_ok=True)
    places = [random.Random(seed).randrange(parts) for _ in range(table.num_rows)]
    for part in range(parts):
        own = table.filter(pa.array([place == part for place in places], pa.bool_()))
        pq.write_table(own, os.path.join(target, f"part-{seed}-{part}.parquet"))


@pytest.mark.parametrize("mixed", [False, True])
def test_count_windows_go_on_in_the_middle_of_a_group(spark, sf001, scratch, mixed):
    table = pq.read_table(os.path.join(sf001, "sensor_messages.parquet")).sort_by("timestamp")
    target = os.path.join(scratch, "sensor_messages.parquet")
    run = os.path.join(scratch, "run")
    third = table.num_rows // 3 + 1
    for i in range(3):
        part = (table.take(list(range(i, table.num_rows, 3))) if mixed
                else table.slice(i * third, third))
        deal(part, target, 2, seed=i)
        found = topics.topic_count_window_summaries(spark, scratch, run=run)
    con = duck(sf001)
    assert spark_rows(found) == duck_rows(con, topics.TOPIC_COUNT_WINDOW_SUMMARIES_SQL)[1]
    bad = ordered.Steps(spark, run).read(spark, "quarantine",
                                         "partition int, offset long, value binary")
    assert bad.count() == bad.distinct().count() == con.execute(
        f"WITH {topics.DECODED_RECORDS_CTE} SELECT count(*) FROM records_typed WHERE bad"
    ).fetchone()[0]


@pytest.mark.parametrize("start", ["time", "earliest", "latest", "offsets"])
def test_reading_starts_anywhere_and_goes_on_after_a_stop(spark, sf001, scratch, start):
    table = pq.read_table(os.path.join(sf001, "sensor_messages.parquet")).sort_by("offset")
    rows = table.select(["partition", "offset", "timestamp"]).to_pylist()
    half = table.num_rows // 2
    chosen = {"time": topics.REPLAY_FROM, "offsets": {0: 70, 1: 5}}.get(start, start)
    for i in range(2):
        deal(table.slice(i * half, half + i), os.path.join(scratch, "sensor_messages.parquet"),
             2, seed=i)
        found = topics.topic_replay_from_time(spark, scratch, run=os.path.join(scratch, "run"),
                                              start=chosen)
    firsts = {}
    for place, row in enumerate(rows):
        begins = {"time": row["timestamp"] >= topics.REPLAY_FROM, "earliest": True,
                  "latest": place >= half,
                  "offsets": row["offset"] >= {0: 70, 1: 5}.get(row["partition"], 0)}[start]
        if begins:
            firsts.setdefault(row["partition"], row["offset"])
    valid = spark_rows(topics.topic_replay_from_time(spark, sf001, start="earliest"))
    assert spark_rows(found) == [r for r in valid if r[1] >= firsts.get(r[0], 1 << 60)]
    if start == "time":
        assert spark_rows(found) == duck_rows(duck(sf001), topics.TOPIC_REPLAY_FROM_TIME_SQL)[1]
