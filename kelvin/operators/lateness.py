"""Bounded-delay watermarks and late-data handling for tables of readings.

In a stream the watermark is the greatest event time seen so far minus a
delay.  The table form here advances it on every reading, in arrival order:
the watermark *before* a reading is the greatest event time among all earlier
readings (of every key) minus ``delay``, and the first reading has none.

That is a prefix maximum over the whole table.  It is computed without a
global sort in one task: ``scan.running`` with no key cuts the arrival order
into balanced buckets, takes each bucket's maximum, runs the prefix over that
small table and finishes inside each bucket.

A window ``[start, end)`` fires when the watermark reaches ``end``.  A reading
for it is *on time* while ``watermark < end``, a *late update* while
``end <= watermark < end + lateness`` (the window fires again, corrected) and
*too late* afterwards; too-late readings go to a late output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.operators.scan import DEFAULT_ROWS_PER_BUCKET, TASKS_PER_BUCKET, Fold, running

ON_TIME = "on_time"
LATE_UPDATE = "late_update"
TOO_LATE = "too_late"


def _parallelism(df: DataFrame) -> int:
    spark = SparkSession.getActiveSession() or df.sparkSession
    return max(1, spark.sparkContext.defaultParallelism)


def with_watermark(df: DataFrame, delay: int, seconds: str = "timestamp",
                   order: str = "seq", out: str = "watermark",
                   distinct_on: list[str] | None = None, **scan) -> DataFrame:
    """Add the watermark before each row, in epoch seconds (null for the first)."""
    scan.setdefault("min_buckets", _parallelism(df))
    # Without a key, a whole bucket goes to one task.
    scan.setdefault("rows_per_bucket", DEFAULT_ROWS_PER_BUCKET // TASKS_PER_BUCKET)
    marked = running(df, [], [order], [Fold("_seen", "max", seconds, inclusive=False)],
                     distinct_on=distinct_on, **scan)
    return marked.withColumn(out, F.col("_seen") - F.lit(delay)).drop("_seen")


def ascending_watermark(df: DataFrame, seconds: str = "timestamp", order: str = "seq",
                        distinct_on: list[str] | None = None, **scan) -> DataFrame:
    """Flag rows whose event time is behind the greatest one already seen.

    This is the watermark of input assumed to be in order (no delay): a row is
    ``behind`` when its time is strictly less than that maximum.
    """
    marked = with_watermark(df, 0, seconds, order, "_wm", distinct_on, **scan)
    behind = F.coalesce(F.col(seconds) < F.col("_wm"), F.lit(False))
    return marked.withColumn("behind", behind).drop("_wm")


def tumbling_start(seconds: Column, size: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``seconds``."""
    return seconds - F.pmod(seconds, F.lit(size))


def outcome(watermark: Column, end: Column, lateness: int) -> Column:
    """``on_time``, ``late_update`` or ``too_late`` for a window ending at ``end``."""
    return (F.when(watermark.isNull() | (watermark < end), F.lit(ON_TIME))
            .when(watermark < end + F.lit(lateness), F.lit(LATE_UPDATE))
            .otherwise(F.lit(TOO_LATE)))


def classify_tumbling(marked: DataFrame, size: int, lateness: int,
                      seconds: str = "timestamp", watermark: str = "watermark") -> DataFrame:
    """Add ``window_start`` (epoch seconds) and ``outcome`` for tumbling windows."""
    start = tumbling_start(F.col(seconds), size)
    return (marked.withColumn("_wstart", start)
            .withColumn("outcome", outcome(F.col(watermark), F.col("_wstart") + size, lateness)))


def too_late_sliding(marked: DataFrame, size: int, slide: int, lateness: int,
                     seconds: str = "timestamp", watermark: str = "watermark") -> Column:
    """True when a row is too late for every sliding window it belongs to.

    The latest of its windows ends at ``start_of_last_slide + size``; if even
    that one has expired, all of them have.
    """
    last_end = tumbling_start(F.col(seconds), slide) + size
    return F.coalesce(F.col(watermark) >= last_end + F.lit(lateness), F.lit(False))


FIRED = ("output string, id string, window_start long, n long, temperature double, "
         "timestamp long, seq long")


def window_firings(classified: DataFrame, before: DataFrame) -> DataFrame:
    """Every result of each sensor's windows, and the readings that came too late for one.

    The on-time readings of a window fire one ``result`` together.  Every late
    update then fires a corrected one over all readings accepted so far.  Too-late
    readings are in the output ``late``.  ``classified`` comes from
    ``classify_tumbling`` and ``before`` holds the firings of earlier runs, on
    which new ones build.  Both have the columns of ``FIRED``.
    """
    window = ["output", "id", "window_start"]
    late = F.col("output") == "late"
    temperature = F.col("temperature")
    rows = classified.select(
        F.when(F.col("outcome") == TOO_LATE, "late").otherwise("result").alias("output"), "id",
        F.col("_wstart").alias("window_start"), "seq", "timestamp", "temperature",
        F.when(F.col("outcome") != ON_TIME, F.col("seq")).alias("alone"))
    parts = rows.groupBy(*window, "alone").agg(
        F.max("seq").alias("seq"), F.max_by("timestamp", "seq").alias("timestamp"),
        F.min(F.when(~F.isnan(temperature), temperature)).alias("lowest"),
        F.max_by("temperature", "seq").alias("temperature"))
    last = before.groupBy(*window).agg(
        F.max("n").alias("fired"), F.max(F.struct("seq", "timestamp")).alias("newest"),
        F.min("temperature").alias("lowest_before"))
    so_far = Window.partitionBy(*window).orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    newest = F.greatest(F.struct("seq", "timestamp"), "newest")
    lowest = F.least(F.min("lowest").over(so_far), "lowest_before")
    return parts.join(last, window, "left").select(
        *window, (F.count("*").over(so_far) + F.coalesce("fired", F.lit(0))).alias("n"),
        F.when(late, temperature).otherwise(lowest).alias("temperature"),
        F.when(late, F.col("timestamp")).otherwise(newest["timestamp"]).alias("timestamp"),
        F.when(late, F.col("seq")).otherwise(newest["seq"]).alias("seq"))
