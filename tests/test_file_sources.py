"""Text and CSV file sources on small files written by the test."""

from __future__ import annotations

import os

import pytest

from kelvin.operators.words import word_count
from kelvin.sources.files import csv_readings, text_lines
from kelvin.streaming import runner


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_text_lines_batch_and_stream(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.txt"), "red blue\nred green\nteal gold sky\n")
    _write(os.path.join(folder, "b.txt"), "pink grey sky\nlime sky\nred plum")
    lines = text_lines(spark, folder)
    counts = {r.word: r["count"] for r in word_count(lines).collect()}
    assert counts["red"] == 3 and counts["sky"] == 3 and len(counts) == 10
    stream = text_lines(spark, folder, stream=True, max_files_per_trigger=1)
    q = (stream.writeStream.format("memory").queryName("lines_t")
         .option("checkpointLocation", os.path.join(scratch, "chk"))
         .trigger(availableNow=True).start())
    runner.finish(q)
    assert spark.table("lines_t").count() == 6


def test_csv_readings_quarantine_and_failfast(spark, scratch):
    path = os.path.join(scratch, "sensor.csv")
    _write(path, "sensor_1,1547718199,35.8\nsensor_6, 1547718201, 15.4\nsensor_7,x,6.7\n")
    df = csv_readings(spark, path).collect()
    good = [(r.id, r.timestamp, r.temperature) for r in df if r._corrupt_record is None]
    assert good == [("sensor_1", 1547718199, 35.8), ("sensor_6", 1547718201, 15.4)]
    assert sum(r._corrupt_record is not None for r in df) == 1
    with pytest.raises(Exception):
        csv_readings(spark, path, mode="FAILFAST").collect()
