"""Sensors that fall silent, noticed by the clock and not by the next reading.

``silences`` finds them in readings with their arrival time, run by run.
``silence_timers`` watches a live stream: every reading sets its sensor's timer
anew, and Spark fires the timer when it is due, whether or not anything arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from kelvin.operators.scan import Fold, running
from kelvin.session import ship_package
from kelvin.streaming.runner import ensure_state_store

PENDING = "id string, arrival long"


def silences(readings: DataFrame, pending: DataFrame, limit: int,
             **scan) -> tuple[DataFrame, DataFrame]:
    """Timers that fired, and those still pending after ``readings``.

    ``readings`` and ``pending`` have the sensor's ``id`` and the ``arrival`` that set
    a timer, in microseconds.  A reading exactly at the deadline still cancels it.
    """
    rows = readings.select("id", "arrival").union(pending).distinct()
    marked = running(rows, ["id"], ["arrival"],
                     [Fold("before", "last", "arrival", inclusive=False)], **scan)
    fired = marked.where(F.col("arrival") - F.col("before") > limit * 1_000_000).select(
        "id", F.col("before").alias("arrival"))
    return fired, rows.groupBy("id").agg(F.max("arrival").alias("arrival"))


class SilenceTimers(StatefulProcessor):
    """One timer for each sensor on the machine's clock, set anew by every reading."""

    def __init__(self, limit_ms: int):
        self.limit = limit_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.due = handle.getValueState("due", "at long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for _ in rows:
            pass
        if self.due.exists():
            self.handle.deleteTimer(self.due.get()[0])
        due = timerValues.getCurrentProcessingTimeInMs() + self.limit
        self.handle.registerTimer(due)
        self.due.update((due,))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        self.due.clear()
        yield pd.DataFrame({"id": [key[0]], "last_arrival": [due - self.limit], "fired_at": [due]})

    def close(self) -> None:
        pass


def silence_timers(readings: DataFrame, limit_seconds: float = 5) -> DataFrame:
    """``id, last_arrival, fired_at`` of every silence in a live stream with an ``id``."""
    ensure_state_store(readings.sparkSession)
    ship_package(readings.sparkSession)
    fired = readings.select("id").groupBy("id").transformWithStateInPandas(
        statefulProcessor=SilenceTimers(round(limit_seconds * 1000)),
        outputStructType="id string, last_arrival long, fired_at long", outputMode="Append",
        timeMode="ProcessingTime")
    return fired.select("id", F.timestamp_millis("last_arrival").alias("last_arrival"),
                        F.timestamp_millis("fired_at").alias("fired_at"))
