"""Accumulators of the user's own give the same result for any split of the rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from kelvin.functions.accumulators import Accumulator, MeanTemperature, accumulate, partial_values


class Spread(Accumulator):
    """Lowest and highest value, and the ids of the rows that hold the highest."""

    returns = "low double, high double, at array<long>"

    def create(self):
        return None

    def add(self, value, rows):
        high = rows["value"].max()
        own = (rows["value"].min(), high, frozenset(rows["row"][rows["value"] == high].tolist()))
        return self.merge(value, own)

    def merge(self, left, right):
        if left is None or right is None:
            return left or right
        high = max(left[1], right[1])
        return (min(left[0], right[0]), high,
                frozenset().union(*(x[2] for x in (left, right) if x[1] == high)))

    def result(self, value):
        return float(value[0]), float(value[1]), sorted(value[2])


@pytest.mark.parametrize("parts", [1, 7])
def test_results_match_a_direct_computation(spark, parts):
    choose = random.Random(2)
    keys = [("a", 1), ("a", None), (None, 1), ("", 2), *((f"k{i}", i) for i in range(300))]
    rows = [(*(keys[0] if i % 3 else choose.choice(keys)), i, float(choose.randrange(50)))
            for i in range(20_000)]
    table = spark.createDataFrame(rows, "name string, no int, row long, value double")
    found = accumulate(table.repartition(parts), ["name", "no"], Spread()).collect()
    groups = {}
    for name, no, row, value in rows:
        groups.setdefault((name, no), []).append((row, value))
    assert len(found) == len(groups)
    for r in found:
        own = groups[r.name, r.no]
        high = max(v for _, v in own)
        assert (r.low, r.high) == (min(v for _, v in own), high)
        assert r["at"] == [row for row, v in own if v == high]


def test_a_hot_group_is_shuffled_as_one_value_for_each_task(spark):
    table = spark.range(100_000).select(F.lit("hot").alias("id"), F.col("id").alias("row"),
                                        (F.col("id") % 9).cast("double").alias("value"))
    assert partial_values(table.repartition(5), ["id"], Spread()).count() == 5


def test_mean_temperature_ignores_missing_values(spark):
    nan = math.nan
    rows = [("a", 1.1), ("a", None), ("a", nan), ("a", 2.2), ("b", nan), (None, 5.0)]
    table = spark.createDataFrame(rows, "id string, temperature double")
    found = accumulate(table, ["id"], MeanTemperature())
    assert {r.id: (r.cnt, r.avg_temperature) for r in found.collect()} == {
        "a": (4, 1.65), "b": (1, None), None: (1, 5.0)}
    assert accumulate(table.where("id = 'none'"), ["id"], MeanTemperature()).count() == 0
