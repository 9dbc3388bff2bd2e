"""Text files that roll by size and time: limits, whole content, replays and failures."""

from __future__ import annotations

import collections
import glob
import os

import pytest
from pyspark.sql import functions as F
from kelvin.sinks import rolling

LIMIT = 2_000


def _lines(spark, rows=3_000):
    """Lines of 1 to 60 characters over two hours, two thirds of them in the same minute."""
    second = F.when(F.col("id") % 3 > 0, F.lit(30)).otherwise(F.col("id") * 7 % 7200)
    return spark.range(rows, numPartitions=5).select(
        F.timestamp_seconds(second).alias("at"),
        F.concat(F.lit("hour "), F.floor(second / 3600).cast("string")).alias("bucket"),
        F.concat(F.col("id").cast("string"), F.repeat(F.lit("ä"), (F.col("id") % 28).cast("int")))
        .alias("value"))


def _parts(path):
    return [f for f in glob.glob(f"{path}/*/*/*") if os.path.basename(f).startswith("part-")]


def _stream(spark, folder):
    return spark.readStream.schema("at timestamp, bucket string, value string").parquet(folder)


def test_parts_keep_their_limits_and_lose_no_line(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    _lines(spark).write.parquet(source)
    for _ in range(2):  # the second run finds nothing new
        rolling.stream_rolling_lines(_stream(spark, source), out, f"{scratch}/chk", "at", LIMIT,
                                     600).awaitTermination()
    found = _parts(out)
    assert len({os.path.dirname(f) for f in found}) == len(found)
    for file in found:
        text = open(file, "rb").read()
        assert len(text) - len(text.splitlines(keepends=True)[-1]) < LIMIT
    rows = _lines(spark).collect()
    back = spark.read.text(out).collect()
    assert collections.Counter((r.bucket, r.value) for r in back) == collections.Counter(
        (r.bucket, r.value) for r in rows)
    slot = {r.value: int(r["at"].timestamp()) // 600 for r in rows}
    assert all(slot[r.value] == int(r.part.split("-")[1]) for r in back)
    # The busy slot was shared out.
    assert len({r.part.split("-")[2] for r in back}) > 1


def test_a_repeated_batch_replaces_its_own_parts_only(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    _lines(spark, 200).write.parquet(source)
    # Two checkpoints: the second one repeats batch 0, as after a crash before its commit.
    for name in ("first", "second"):
        rolling.stream_rolling_lines(_stream(spark, source), out, f"{scratch}/{name}",
                                     "at").awaitTermination()
    assert spark.read.text(out).count() == 200


def test_a_failed_batch_leaves_nothing_visible(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    _lines(spark, 200).write.parquet(source)
    broken = _stream(spark, source).withColumn("value", F.when(
        F.col("value").startswith("199"), F.raise_error(F.lit("made up for the test")))
        .otherwise(F.col("value")))
    with pytest.raises(Exception, match="made up for the test"):
        rolling.stream_rolling_lines(broken, out, f"{scratch}/chk", "at").awaitTermination()
    assert not _parts(out)


def test_null_lines_and_clocks_are_kept(spark):
    rows = spark.createDataFrame([(None, None, None), (None, "a", "x")],
                                 "at timestamp, bucket string, value string")
    found = rolling.with_parts(rows, "at", LIMIT, 600).collect()
    assert sorted((r.bucket or "", r.value or "") for r in found) == [("", ""), ("a", "x")]
    assert rolling.with_parts(rows.limit(0), "at", LIMIT, 600).count() == 0
