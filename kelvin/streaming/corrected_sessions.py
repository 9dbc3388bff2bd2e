"""Sessions that are published, and corrected when late readings arrive.

A late reading can lengthen a session that was published already, or close the gap
between two of them.  Then the old sessions are taken back and the new one is
published.  The value of each session is an accumulator of the user's own, and
sessions that grow together merge their values, so earlier readings are not read
again.
"""

from __future__ import annotations

import pickle

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.functions.accumulators import STATE, Accumulator, accumulate, merged, results
from kelvin.operators.windows import number_sessions
from kelvin.session import staged

# Sessions in epoch seconds, from their first reading to their last.
SESSIONS = f"id string, first long, last long, {STATE} binary"


class _Session(Accumulator):
    """A session's first and last second, with the value of another accumulator."""

    returns = f"first long, last long, {STATE} binary"

    def __init__(self, accumulator: Accumulator):
        self.accumulator = accumulator

    def create(self) -> None:
        return None

    def add(self, value: tuple | None, rows: dict[str, np.ndarray]) -> tuple:
        seconds = rows.pop("timestamp").tolist()
        own = self.accumulator.add(self.accumulator.create(), rows)
        return self.merge(value, (min(seconds), max(seconds), own))

    def merge(self, left: tuple | None, right: tuple | None) -> tuple | None:
        if left is None or right is None:
            return left or right
        return (min(left[0], right[0]), max(left[1], right[1]),
                self.accumulator.merge(left[2], right[2]))

    def result(self, value: tuple) -> tuple:
        return value[0], value[1], pickle.dumps(value[2])


def _joined(rows: DataFrame, keys: list[str], accumulator: Accumulator) -> DataFrame:
    """``SESSIONS`` with one row for each of ``keys``, made of the sessions in ``rows``."""
    ends = rows.groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    states = merged(rows.select(*keys, STATE), keys, accumulator, results=False)
    same = [ends[k].eqNullSafe(states[k]) for k in keys]
    return ends.join(states, same).select(ends["id"], "first", "last", STATE)


def _near(fresh: DataFrame, before: DataFrame, gap: int) -> DataFrame:
    """``fresh`` sessions, with ``near`` true for all that may touch one of ``before``."""
    spans = before.groupBy(F.col("id").alias("_id")).agg(
        F.min("first").alias("_from"), F.max("last").alias("_to"))
    near = (F.col("last") + gap >= F.col("_from")) & (F.col("first") - gap <= F.col("_to"))
    return fresh.join(spans, fresh["id"].eqNullSafe(spans["_id"]), "left").select(
        "id", "first", "last", STATE, F.coalesce(near, F.lit(False)).alias("near"))


def correct(readings: DataFrame, before: DataFrame, gap: int, accumulator: Accumulator,
            **scan) -> tuple[DataFrame, DataFrame]:
    """Changes that ``readings`` make to the sessions in ``before``, and the sessions after them.

    ``readings`` have ``seq, id, timestamp`` and what the accumulator reads.
    Changes have ``is_add, id, first, last`` and the accumulator's result:
    taken-back sessions with ``is_add`` false, published ones with true.
    Only new sessions near earlier ones are compared with them; the others, most
    of them as a rule, are published as they are.
    """
    keys = ["id", "_session"]
    fresh = accumulate(number_sessions(readings, gap, **scan).drop("seq"), keys,
                       _Session(accumulator))
    fresh = staged(_near(fresh, before, gap), "new-sessions")
    alone = fresh.where("not near").drop("near")
    known = (fresh.where("near").drop("near").withColumn("old", F.lit(False))
             .union(before.withColumn("old", F.lit(True)))
             .withColumn("order", F.struct("last", "old")))
    joined = number_sessions(known, gap, "id", "first", "order", end="last", **scan)
    changed = F.min("old").over(Window.partitionBy(*keys))
    joined = staged(joined.withColumn("kept", changed), "joined-sessions")
    touched = joined.where("not kept")
    after = staged(_joined(touched, keys, accumulator), "changed-sessions").union(alone)
    columns = ["is_add", "id", "first", "last"]
    changes = (touched.where("old").withColumn("is_add", F.lit(False)).select(*columns, STATE)
               .union(after.withColumn("is_add", F.lit(True)).select(*columns, STATE)))
    untouched = joined.where("kept").select("id", "first", "last", STATE)
    return results(changes, accumulator), after.union(untouched)
