"""Streaming jobs: several micro-batches and a restart give the table result."""

from __future__ import annotations

import datetime
import os
import time

import pyarrow.parquet as pq

from kelvin.plans import event_windows, text


def _split(src_dir: str, name: str, out_dir: str, parts: int) -> str:
    """Copy a table into ``parts`` files, keeping the row order (arrival order)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    target = os.path.join(out_dir, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(target, f"part-{i:03d}.parquet"))
    return target


def _keep_first(target: str, n: int, hold: str) -> None:
    """Move all but the first ``n`` part files aside, to add them back later."""
    os.makedirs(hold, exist_ok=True)
    for f in sorted(os.listdir(target))[n:]:
        os.rename(os.path.join(target, f), os.path.join(hold, f))


def _restore(target: str, hold: str) -> None:
    for f in sorted(os.listdir(hold)):
        os.rename(os.path.join(hold, f), os.path.join(target, f))


def test_final_windows_table_form(spark, sf001):
    out = event_windows.streaming_window_final_results(spark, sf001)
    assert out.count() == out.select("id", "window_start").distinct().count()


def _swapped(spark, sf001: str, folder: str) -> str:
    """The readings in four part files, of which the middle two arrive in the wrong order."""
    table = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))
    edges = table.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    part = sum((table.seq > e).cast("int") for e in edges)
    target = os.path.join(folder, "sensor_readings.parquet")
    for i in (0, 2, 1, 3):
        table.where(part == i).coalesce(1).write.mode("append").parquet(target)
        time.sleep(1.1)  # Spark orders new files by their modification time
    return folder
