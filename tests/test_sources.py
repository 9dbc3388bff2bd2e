"""Sources: literal rows and the generated random walks."""

from __future__ import annotations

from pyspark.sql import functions as F

from kelvin.sources.generator import generate_readings
from kelvin.sources.tables import literal_readings


def test_literal_readings(spark):
    df = literal_readings(spark, [("sensor_1", 1547718199, 35.8), ("sensor_6", 1547718201, 15.4)])
    assert [tuple(r) for r in df.orderBy("seq").collect()] == [
        (1, "sensor_1", 1547718199, 35.8), (2, "sensor_6", 1547718201, 15.4)]


def test_generator_is_deterministic_and_walks(spark):
    a = generate_readings(spark, sensors=5, ticks=400, seed=3, buckets=4)
    b = generate_readings(spark, sensors=5, ticks=400, seed=3, buckets=1)
    ra = sorted(map(tuple, a.collect()))
    assert ra == sorted(map(tuple, b.collect()))
    assert a.count() == 2000 and a.select("id").distinct().count() == 5
    steps = a.withColumn("d", F.col("temperature") - F.lag("temperature").over(
        __import__("pyspark.sql").sql.Window.partitionBy("id").orderBy("timestamp")))
    sd = steps.agg(F.stddev("d")).first()[0]
    assert 0.8 < sd < 1.2
