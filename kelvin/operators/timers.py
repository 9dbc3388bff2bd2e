"""Keyed event-time timers (batch form).

Each reading registers a timer for its key at ``event time + delay``.  Timers
with the same key and time are one timer, and by the end of input every timer
has fired once, so the fired timers are the distinct ``(key, time)`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_timers(df: DataFrame, delay: int = 60, key: str = "id",
                 seconds: str = "timestamp") -> DataFrame:
    """``key, fire_at`` for every distinct timer."""
    return df.select(key, (F.col(seconds) + F.lit(delay)).alias("fire_at")).distinct()
