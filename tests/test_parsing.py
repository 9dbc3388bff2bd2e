"""CSV reading parser: the validity rule on hand-made lines, including odd ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kelvin.sources.lines import parse_lines
from kelvin.sources.topic import decode_records

# (line, expected (id, timestamp, temperature) or None when bad)
CASES = [
    ("sensor_1,1547718199,35.8", ("sensor_1", 1547718199, 35.8)),
    ("sensor_1, 1547718199, 35.8", ("sensor_1", 1547718199, 35.8)),
    ("  sensor_1\t,1547718199 ,35.8\r", ("sensor_1", 1547718199, 35.8)),
    ("SENSOR_1,1547718199,35.8", ("SENSOR_1", 1547718199, 35.8)),
    ("sensor_1,1547718199,NaN", ("sensor_1", 1547718199, float("nan"))),
    ("sensor_1,1547718199000,-0.4", ("sensor_1", 1547718199000, -0.4)),
    ("sensor_1,1547718199,35.8,ok", ("sensor_1", 1547718199, 35.8)),
    ("sensor_1,1547718199,35.8," + "x" * 5000, ("sensor_1", 1547718199, 35.8)),
    ("sensor_1,+12,.5", ("sensor_1", 12, 0.5)),
    ("id,timestamp,temperature", None),
    ("sensor_1,1547718199", None),
    ("", None),
    ("sensor_1,,35.8", None),
    (",1547718199,35.8", None),
    ("sensor_1,1547718199,", None),
    ("sensor_1,1547718199,n/a", None),
    ("sensor_1,1547718199,35.8C", None),
    ("sensor_1,1547718199,0x1F", None),
    ("sensor_1,2025-06-02T08:20:20,30.9", None),
    ("sensor_1,1547718199 ,35.8", None),
    ("sensor_1,99999999999999999999,35.8", None),
    ("sensor_1,1547718199,nan", None),
]


def _check(rows):
    for (line, want), row in zip(CASES, rows):
        if want is None:
            assert row["bad"] and row["id"] is None and row["temperature"] is None, line
        else:
            assert not row["bad"], line
            assert (row["id"], row["timestamp"]) == want[:2], line
            t = row["temperature"]
            assert (math.isnan(t) and math.isnan(want[2])) or t == want[2], line


def test_parse_lines(spark):
    df = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(CASES)],
                               "line_id BIGINT, line STRING")
    rows = sorted(parse_lines(df, keep=["line_id"]).collect(), key=lambda r: r["line_id"])
    _check(rows)


def test_decode_records(spark):
    rows = [(i, bytearray(l.encode("utf-8"))) for i, (l, _) in enumerate(CASES)]
    rows += [(100, None), (101, bytearray(b"sensor_1,1,\xff\xfe"))]
    df = spark.createDataFrame(rows, "offset BIGINT, value BINARY").withColumn(
        "partition", F.lit(0))
    out = sorted(decode_records(df, ["partition", "offset"]).collect(),
                 key=lambda r: r["offset"])
    _check(out[:len(CASES)])
    assert out[-2]["bad"] and out[-2]["text"] is None
    assert out[-1]["bad"] and out[-1]["text"] is None


def test_failfast_mode_raises(spark):
    df = spark.createDataFrame([(1, "bad line")], "line_id BIGINT, line STRING")
    import pytest
    with pytest.raises(Exception):
        parse_lines(df, keep=["line_id"], mode="failfast").collect()
