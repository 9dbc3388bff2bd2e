"""Keyed alerts over readings in arrival order (batch forms).

``jump_alerts``: a reading alerts when it differs from the key's previous
reading by strictly more than a threshold; a key's first reading never does.

``rising_alerts``: per key, a rise with no pending timer arms one due
``interval`` later on the arrival clock; a rise while one is pending changes
nothing; a fall cancels it; an equal value changes nothing.  A pending timer
fires at its due time unless a fall arrives at or before that instant, even if
no further reading comes, and the next rise after it fires arms a new one.

The rising alert is a fold, but it falls apart into independent pieces: a
fall resets the state, and so does a gap of more than ``interval`` between
rises (the earlier timer has surely fired by then).  Within a piece the rises
are at most ``interval`` apart and the fold only has to find the chain "first
rise, then the first rise after its timer fired, ...".  Pieces are numbered
with running sums (``scan.running``) and folded as sorted arrays of arrival
times with ``aggregate``, inside the JVM.  Only the last timer of a piece can
be cancelled: by the fall that ends the piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.operators.scan import DEFAULT_ROWS_PER_BUCKET, Fold, bucket_count, running


def jump_alerts(df: DataFrame, threshold: float = 10.0, key: str = "id",
                temp: str = "temperature", order: str = "seq", **scan) -> DataFrame:
    """``order, key, prev_temperature, temperature`` for every jump above ``threshold``."""
    marked = running(df, [key], [order], [Fold("_prev", "last", temp, inclusive=False)], **scan)
    jump = F.abs(F.col(temp) - F.col("_prev")) > F.lit(threshold)
    return marked.where(F.col("_prev").isNotNull() & jump).select(
        order, key, F.col("_prev").alias("prev_temperature"), temp)


def rising_alerts(df: DataFrame, interval_seconds: int = 5, key: str = "id",
                  temp: str = "temperature", clock: str = "arrival_ts", order: str = "seq",
                  **scan) -> DataFrame:
    """``key, armed_at, fired_at`` for every timer that fires.

    ``df`` holds real temperatures only (filter null and NaN first).
    """
    scan = dict(scan)
    distinct_on = scan.pop("distinct_on", None)
    nb = scan.pop("buckets", None) or bucket_count(
        df, scan.get("rows_per_bucket", DEFAULT_ROWS_PER_BUCKET), rows=scan.pop("rows", None))
    micros = F.unix_micros(F.col(clock))
    interval = interval_seconds * 1_000_000

    step = running(df.withColumn("_t", micros), [key], [order],
                   [Fold("_prev", "last", temp, inclusive=False),
                    ], distinct_on=distinct_on, buckets=nb, keep_bucket=True, **scan)
    rise = F.coalesce(F.col(temp) > F.col("_prev"), F.lit(False))
    fall = F.coalesce(F.col(temp) < F.col("_prev"), F.lit(False))
    step = step.withColumn("_rise", rise).withColumn("_fall", fall)

    # Previous rise of the key and the count of falls so far: a piece is cut
    # at every fall and at every rise more than one interval after the last.
    rise_t = F.when(F.col("_rise"), F.col("_t"))
    marks = running(step.withColumn("_rise_t", rise_t), [key], [order],
                    [Fold("_falls", "sum", F.col("_fall").cast("int")),
                     Fold("_last_rise", "max", "_rise_t", inclusive=False)],
                    buckets=nb, keep_bucket=True, **scan)
    opens = F.col("_rise") & (F.col("_last_rise").isNull()
                              | (F.col("_t") - F.col("_last_rise") > interval))
    pieces = running(marks.withColumn("_open", opens.cast("int")), [key], [order],
                     [Fold("_gaps", "sum", "_open")], buckets=nb, **scan)

    # A fall belongs to the piece it ends (the falls counted before it) and to
    # that piece's last chain of rises, whose running gap count it shares; so
    # one aggregation per (key, piece, chain) gathers the rise times and the
    # fall that may cancel the chain's last timer.
    piece_no = F.when(F.col("_fall"), F.col("_falls") - 1).otherwise(F.col("_falls"))
    groups = pieces.withColumn("_piece", piece_no).where(F.col("_rise") | F.col("_fall"))
    chains = groups.groupBy(key, "_piece", "_gaps").agg(
        F.sort_array(F.collect_list(F.when(F.col("_rise"), F.col("_t")))).alias("_times"),
        F.min(F.when(F.col("_fall"), F.col("_t"))).alias("_fall_t"))

    chain = F.aggregate(
        "_times", F.array().cast("array<bigint>"),
        lambda acc, t: F.when(
            (F.size(acc) == 0) | (t > F.element_at(acc, -1) + F.lit(interval)),
            F.concat(acc, F.array(t))).otherwise(acc))
    armed = chains.select(key, "_fall_t", chain.alias("_armed"))
    timers = armed.select(key, "_fall_t", F.size("_armed").alias("_k"),
                          F.posexplode("_armed").alias("_i", "_at"))
    cancelled = ((F.col("_i") == F.col("_k") - 1) & F.col("_fall_t").isNotNull()
                 & (F.col("_fall_t") <= F.col("_at") + F.lit(interval)))
    fired = timers.where(~cancelled)
    return fired.select(key, F.timestamp_micros("_at").alias("armed_at"),
                        F.timestamp_micros(F.col("_at") + F.lit(interval)).alias("fired_at"))
