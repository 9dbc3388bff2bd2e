"""Event-time and processing-time windows over keyed readings.

Tumbling and sliding windows use Spark's ``window`` (aligned to the epoch,
half-open), which works the same on tables and streams; the aggregates are
combined map-side before the shuffle, so a hot key costs no more than any
other.  Sessions and count windows need an order inside each key and are built
on ``scan.running``.

Aggregates over temperatures skip null and NaN.  Averages sum an exact
decimal and divide once, so a result never depends on task boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.operators.scan import DEFAULT_ROWS_PER_BUCKET, Fold, bucket_count, running


def real(temp: Column) -> Column:
    """The temperature when it is a real number, else null."""
    return F.when(~F.isnan(temp), temp)


def exact_avg(temp: Column) -> Column:
    """Mean of the real values of ``temp``; null when there are none."""
    value = real(temp)
    return F.sum(value.cast("decimal(38,18)")).cast("double") / F.count(value)


def min_real(temp: Column) -> Column:
    return F.min(real(temp))


def last_arrival(value: Column, order: Column) -> Column:
    """``value`` on the row with the greatest arrival order."""
    return F.max_by(value, order)


def event_window(seconds: str = "timestamp", size: str = "15 seconds",
                 slide: str | None = None) -> Column:
    """Epoch-aligned window struct ``(start, end)`` of an epoch-seconds column."""
    ts = F.timestamp_seconds(F.col(seconds))
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def windowed(df: DataFrame, window: Column, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Group by keys and window; the output has ``window_start`` and ``window_end``."""
    grouped = df.groupBy(*keys, window.alias("_w")).agg(*aggs)
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"),
                          *[c for c in grouped.columns if c not in keys and c != "_w"])


def sliding_count_min(df: DataFrame, clock: str, size: int, slide: int, tasks: int,
                      key: str = "id", temp: str = "temperature") -> DataFrame:
    """Rows and lowest real temperature per key in windows of ``size`` s every ``slide`` s.

    ``size`` is a multiple of ``slide``.  The rows of one slide are summed up once,
    and each window adds up its slides.  ``tasks`` is the number of tasks that
    suits the rows of ``df``; the windows, of which there are more, get more.
    """
    start = F.floor(F.unix_micros(clock) / (slide * 1_000_000)).cast("long") * slide
    slides = df.where(F.col(clock).isNotNull()).groupBy(key, start.alias("_slide")).agg(
        F.count(F.lit(1)).alias("cnt"), min_real(F.col(temp)).alias("_min"))
    each = size // slide
    starts = F.explode(F.array(*[F.col("_slide") - i * slide for i in range(each)]))
    return (slides.select(key, starts.alias("_start"), "cnt", "_min")
            .repartition(tasks * each, key, "_start").groupBy(key, "_start")
            .agg(F.sum("cnt").alias("cnt"), F.min("_min").alias("min_temperature"))
            .select(key, F.timestamp_seconds("_start").alias("window_start"),
                    F.timestamp_seconds(F.col("_start") + size).alias("window_end"),
                    "cnt", "min_temperature"))


def window_min_by(df: DataFrame, window: Column, key: str = "id",
                  temp: str = "temperature", order: str = "seq") -> DataFrame:
    """The whole reading with the lowest real temperature per key and window.

    Equal temperatures go to the smallest ``order``.  ``min`` over a struct is
    idempotent, so copies of a reading need no de-duplication.
    """
    cand = df.where(F.col(temp).isNotNull() & ~F.isnan(F.col(temp)))
    best = F.min(F.struct(F.col(temp).alias("t"), F.col(order).alias("s"),
                          F.col("timestamp").alias("ts"))).alias("_best")
    out = windowed(cand, window, [key], [best])
    return out.select(key, "window_start", F.col("_best.s").alias(order),
                      F.col("_best.ts").alias("timestamp"), F.col("_best.t").alias(temp))


def number_sessions(df: DataFrame, gap: int = 1, key: str = "id", seconds: str = "timestamp",
                    order: str = "seq", end: str | None = None, out: str = "_session",
                    **scan) -> DataFrame:
    """Number each key's event-time sessions: rows at most ``gap`` seconds apart share one.

    Rows are ordered by event time (then ``order``) inside each key; a row more
    than ``gap`` after all earlier ones opens a session, and a running sum of
    those openings numbers the sessions.  Rows that last for a while, such as
    sessions to be merged, have their last second in ``end``.
    """
    scan = dict(scan)
    distinct_on = scan.pop("distinct_on", None)
    nb = scan.pop("buckets", None) or bucket_count(
        df, scan.get("rows_per_bucket", DEFAULT_ROWS_PER_BUCKET), rows=scan.pop("rows", None))
    before = (Fold("_prev", "max", end, inclusive=False) if end
              else Fold("_prev", "last", seconds, inclusive=False))
    marked = running(df, [key], [seconds, order], [before], distinct_on=distinct_on, buckets=nb,
                     keep_bucket=True, **scan)
    opens = (F.col("_prev").isNull() | (F.col(seconds) - F.col("_prev") > gap)).cast("int")
    numbered = running(marked.withColumn("_open", opens), [key], [seconds, order],
                       [Fold(out, "sum", "_open")], buckets=nb, **scan)
    return numbered.select(*df.columns, out)


def sessions(df: DataFrame, gap: int = 1, key: str = "id", seconds: str = "timestamp",
             temp: str = "temperature", order: str = "seq", **scan) -> DataFrame:
    """Event-time sessions per key: readings at most ``gap`` seconds apart merge.

    A session spans ``[first, last + gap)``.  The grouping combines partial
    aggregates, so even a session that holds most of a hot key's readings is
    summed map-side.
    """
    numbered = number_sessions(df, gap, key, seconds, order, **scan)
    out = numbered.groupBy(key, "_session").agg(
        F.min(seconds).alias("_first"), F.max(seconds).alias("_last"),
        F.count(F.lit(1)).alias("cnt"), exact_avg(F.col(temp)).alias("avg_temperature"))
    return out.select(key, F.timestamp_seconds("_first").alias("session_start"),
                      F.timestamp_seconds(F.col("_last") + gap).alias("session_end"),
                      "cnt", "avg_temperature")
