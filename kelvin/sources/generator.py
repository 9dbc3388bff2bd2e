"""Synthetic sensor readings generated in parallel.

Each sensor is a random walk: it starts at ``60 + 20 * N(0, 1)`` (or a
uniform value in ``[0, 100)``) and moves by ``N(0, 1)`` every tick.  Every
random number is a hash of ``(seed, sensor, tick)``, so any partition can be
recomputed after an executor loss and gives the same values.  The walk is a
running sum per sensor, computed with the bucketed scan, so even one sensor
with billions of ticks is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.operators.scan import Fold, running

_SCALE = float(1 << 53)


def _uniform(seed: int, *parts: Column) -> Column:
    """A uniform number in (0, 1) from a hash of the seed and ``parts``."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / F.lit(_SCALE)


def _normal(seed: int, *parts: Column) -> Column:
    """A standard normal number by the Box-Muller transform of two hashed uniforms."""
    u1 = _uniform(seed, *parts, F.lit(1))
    u2 = _uniform(seed, *parts, F.lit(2))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def generate_readings(spark: SparkSession, sensors: int, ticks: int, seed: int = 42,
                      start_epoch: int = 1_748_822_400, tick_seconds: int = 1,
                      start: str = "normal", **scan) -> DataFrame:
    """``seq, id, timestamp, temperature`` for ``sensors`` walks of ``ticks`` steps."""
    base = spark.range(sensors * ticks).select(
        F.col("id").alias("seq"), (F.col("id") % sensors).alias("sensor"),
        (F.col("id") / sensors).cast("bigint").alias("tick"))
    if start == "normal":
        origin = 60.0 + 20.0 * _normal(seed, F.col("sensor"), F.lit(-1))
    else:
        origin = 100.0 * _uniform(seed, F.col("sensor"), F.lit(-1))
    step = F.when(F.col("tick") == 0, origin).otherwise(
        _normal(seed, F.col("sensor"), F.col("tick")))
    walked = running(base.withColumn("_step", step), ["sensor"], ["tick"],
                     [Fold("_walk", "sum", "_step")], **scan)
    return walked.select(
        "seq", F.concat(F.lit("sensor_"), (F.col("sensor") + 1).cast("string")).alias("id"),
        (F.lit(start_epoch) + F.col("tick") * tick_seconds).alias("timestamp"),
        F.round("_walk", 1).alias("temperature"))
