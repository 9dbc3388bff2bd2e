"""The bucketed prefix scan equals a single window, whatever the bucket count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kelvin.operators.scan import Fold, running


def _frame(spark, n=3000, keys=5, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        # One hot key holds most rows, as a hot sensor does.
        key = "hot" if rnd.random() < 0.5 else rnd.choice([None, *(f"k{i}" for i in range(keys))])
        temp = None if rnd.random() < 0.05 else round(rnd.uniform(-20, 40), 1)
        rows.append((seq * 10 + rnd.randrange(3), key, temp))
    # Repeated deliveries of a few rows (identical copies).
    rows += rnd.sample(rows, 50)
    return spark.createDataFrame(rows, "seq BIGINT, id STRING, temperature DOUBLE")


def _folds():
    return [Fold("cnt", "count", F.lit(1)), Fold("s", "sum", "temperature"),
            Fold("lo", "min", "temperature"), Fold("hi_before", "max", "temperature", False),
            Fold("prev", "last", "temperature", False), Fold("cur", "last", "temperature"),
            Fold("last3", "recent", "temperature", size=3)]


def _expected(df, keys):
    d = df.distinct()
    w = (Window.partitionBy(*keys) if keys else Window).orderBy("seq")
    inc = w.rowsBetween(Window.unboundedPreceding, 0)
    exc = w.rowsBetween(Window.unboundedPreceding, -1)
    return d.select("seq", F.count(F.lit(1)).over(inc).alias("cnt"),
                    F.sum("temperature").over(inc).alias("s"),
                    F.min("temperature").over(inc).alias("lo"),
                    F.max("temperature").over(exc).alias("hi_before"),
                    F.lag("temperature").over(w).alias("prev"),
                    F.col("temperature").alias("cur"),
                    F.transform(F.collect_list(F.struct("temperature")).over(
                        w.rowsBetween(-2, 0)), lambda x: x.temperature).alias("last3"))


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                  for r in df.collect())


@pytest.mark.parametrize("buckets", [1, 2, 7, 32])
@pytest.mark.parametrize("keys", [["id"], []])
def test_running_matches_window(spark, buckets, keys):
    df = _frame(spark)
    got = running(df, keys, ["seq"], _folds(), distinct_on=["seq"], buckets=buckets)
    cols = ["seq", "cnt", "s", "lo", "hi_before", "prev", "cur", "last3"]
    assert _rows(got.select(*cols)) == _rows(_expected(df, keys).select(*cols))


def test_buckets_from_row_target(spark):
    df = _frame(spark, n=2000)
    got = running(df, ["id"], ["seq"], _folds()[:1], distinct_on=["seq"], rows_per_bucket=150)
    exp = _expected(df, ["id"]).select("seq", "cnt")
    assert _rows(got.select("seq", "cnt")) == _rows(exp)


def test_chained_scans_share_buckets(spark):
    df = _frame(spark, n=1500)
    first = running(df, ["id"], ["seq"], [Fold("cnt", "count", F.lit(1))],
                    distinct_on=["seq"], buckets=5, keep_bucket=True)
    second = running(first, ["id"], ["seq"], [Fold("total", "sum", "cnt")], buckets=5)
    w = Window.partitionBy("id").orderBy("seq")
    exp = (df.distinct().withColumn("cnt", F.row_number().over(w))
           .withColumn("total", F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    assert _rows(second.select("seq", "total")) == _rows(exp.select("seq", "total"))


@pytest.mark.parametrize("distinct_on", [None, ["seq"]])
def test_tasks_grow_with_the_rows(spark, distinct_on):
    df = _frame(spark, n=4000)

    def most_rows(rows):
        got = running(df.where(F.col("seq") < rows * 10), ["id"], ["seq"], _folds()[:1],
                      distinct_on=distinct_on, rows_per_bucket=100)
        return max(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect())

    assert most_rows(4000) < 2 * most_rows(1000)
