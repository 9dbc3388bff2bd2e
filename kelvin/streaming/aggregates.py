"""Built-in streaming aggregations: updating counts, event-time windows, sessions.

These are Spark's own stateful operators.  Partial aggregates are combined
before the state shuffle, state lives in the checkpointed store, and the
watermark (greatest event time of the micro-batch minus the delay) decides
when a window is final and when its state can be dropped.  Spark advances the
watermark once per micro-batch, so a row counts as late relative to the
previous batch's watermark; the table forms in ``kelvin.operators.lateness``
advance it per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count_stream(df: DataFrame, key: str = "id", out: str = "cnt") -> DataFrame:
    """Continuously updated count per key; run it in ``update`` or ``complete`` mode."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def event_time(df: DataFrame, seconds: str = "timestamp", out: str = "ts",
               delay: str = "1 second") -> DataFrame:
    """Declare event time from epoch seconds with a bounded-delay watermark."""
    return df.withColumn(out, F.timestamp_seconds(F.col(seconds))).withWatermark(out, delay)


def window_stream(df: DataFrame, size: str, aggs: list[Column], key: str = "id",
                  slide: str | None = None, ts: str = "ts") -> DataFrame:
    """Tumbling or sliding windows per key over a watermarked stream.

    In ``append`` mode each window is emitted once, when the watermark passes
    its end; in ``update`` mode every change is emitted.
    """
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = df.groupBy(key, win.alias("w")).agg(*aggs)
    return out.select(key, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (key, "w")])


def session_stream(df: DataFrame, gap: str, aggs: list[Column], key: str = "id",
                   ts: str = "ts") -> DataFrame:
    """Event-time sessions per key; emitted in ``append`` mode when they close."""
    out = df.groupBy(key, F.session_window(ts, gap).alias("s")).agg(*aggs)
    return out.select(key, F.col("s.start").alias("session_start"),
                      F.col("s.end").alias("session_end"),
                      *[c for c in out.columns if c not in (key, "s")])


def corrected_window_stream(df: DataFrame, size: str, aggs: list[Column], delay_seconds: int,
                            lateness_seconds: int, key: str = "id",
                            seconds: str = "timestamp") -> DataFrame:
    """Windows that keep accepting late rows for ``lateness_seconds`` after they fire.

    Run it in ``update`` mode: each window is emitted when it changes, so a
    late row within the allowed lateness re-emits its window with the
    corrected result; rows later than that are dropped with the window state.
    """
    timed = event_time(df, seconds, "ts", f"{delay_seconds + lateness_seconds} seconds")
    return window_stream(timed, size, aggs, key)
