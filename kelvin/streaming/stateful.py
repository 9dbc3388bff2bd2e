"""Stateful stream processors on ``transformWithStateInPandas``.

Each processor keeps per-key state in the checkpointed state store (RocksDB),
so a restarted query resumes with the state it had and neither loses nor
repeats output.  A key's rows of one micro-batch arrive in Arrow batches in no
particular order; processors gather and sort them by the order column first.
A later micro-batch counts as later in that order.  ``ordered.landed`` gives
processors such a stream, without repeated rows, whatever order files arrive in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from kelvin.session import ship_package
from kelvin.streaming.runner import ensure_state_store
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _gather(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = list(rows)
    if not frames:
        return pd.DataFrame()
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    return pdf.sort_values(order, kind="stable")


class TopK(StatefulProcessor):
    """The ``k`` highest values per key, re-emitted as a retract/add changelog.

    State is at most ``k`` values per key.  When a batch changes a key's top
    list, the old rows are retracted (``is_add`` false) and the new ones added,
    each with a per-key change number, so applying the changes in order
    leaves the current top ``k``.
    """

    def __init__(self, k: int, key: str = "id", value: str = "temperature",
                 order: str = "seq"):
        self.k, self.key, self.value, self.order = k, key, value, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.top = handle.getValueState("top", StructType([
            StructField("values", ArrayType(DoubleType())),
            StructField("changes", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        old, changes = (self.top.get() if self.top.exists() else ([], 0))
        old = list(old)
        candidates = np.concatenate([np.asarray(old, dtype="float64"),
                                     pdf[self.value].to_numpy(dtype="float64")])
        new = sorted(candidates.tolist(), reverse=True)[:self.k]
        if new == old:
            return
        out = [(False, rank + 1, v) for rank, v in enumerate(old)]
        out += [(True, rank + 1, v) for rank, v in enumerate(new)]
        numbers = np.arange(changes + 1, changes + 1 + len(out), dtype="int64")
        self.top.update((new, int(numbers[-1])))
        yield pd.DataFrame({self.key: key[0], "change_no": numbers,
                            "is_add": [o[0] for o in out],
                            "rank": np.array([o[1] for o in out], dtype="int32"),
                            self.value: [o[2] for o in out]})

    def close(self) -> None:
        pass


class CountChangelog(StatefulProcessor):
    """Retract/add changelog of a running count per key, one change pair per row."""

    def __init__(self, key: str = "id", order: str = "seq"):
        self.key, self.order = key, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", StructType([StructField("n", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        start = self.count.get()[0] if self.count.exists() else 0
        n = start + np.arange(1, len(pdf) + 1, dtype="int64")
        self.count.update((int(n[-1]),))
        adds = pd.DataFrame({"change_no": 2 * n - 1, "is_add": True, "cnt": n})
        retracts = pd.DataFrame({"change_no": 2 * n - 2, "is_add": False, "cnt": n - 1})
        out = pd.concat([retracts[n > 1], adds], ignore_index=True)
        out.insert(0, self.key, key[0])
        yield out

    def close(self) -> None:
        pass


class EventTimers(StatefulProcessor):
    """Registers an event-time timer ``delay`` seconds after each reading.

    Timers with the same key and time coalesce, and each fires once, when the
    watermark passes it, emitting ``(key, fire_at)``.
    """

    def __init__(self, delay: int, key: str = "id", seconds: str = "timestamp"):
        self.delay, self.key, self.seconds = delay, key, seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            for t in np.unique(pdf[self.seconds].to_numpy(dtype="int64")):
                self.handle.registerTimer(int(t + self.delay) * 1000)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fire_ms = expiredTimerInfo.getExpiryTimeInMs()
        yield pd.DataFrame({self.key: [key[0]], "fire_at": [fire_ms // 1000]})

    def close(self) -> None:
        pass


def top_k_stream(df: DataFrame, k: int = 2, key: str = "id", value: str = "temperature",
                 order: str = "seq") -> DataFrame:
    """Streaming top ``k`` per key as a changelog (``change_no, is_add, rank, value``)."""
    ensure_state_store(df.sparkSession)
    ship_package(df.sparkSession)
    schema = StructType([StructField(key, StringType()), StructField("change_no", LongType()),
                         StructField("is_add", BooleanType()),
                         StructField("rank", IntegerType()), StructField(value, DoubleType())])
    return df.groupBy(key).transformWithStateInPandas(
        statefulProcessor=TopK(k, key, value, order), outputStructType=schema,
        outputMode="Append", timeMode="None")


def count_changelog_stream(df: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Streaming retract/add changelog of the count per key."""
    ensure_state_store(df.sparkSession)
    ship_package(df.sparkSession)
    schema = StructType([StructField(key, StringType()), StructField("change_no", LongType()),
                         StructField("is_add", BooleanType()), StructField("cnt", LongType())])
    return df.groupBy(key).transformWithStateInPandas(
        statefulProcessor=CountChangelog(key, order), outputStructType=schema,
        outputMode="Append", timeMode="None")


def event_timer_stream(df: DataFrame, delay: int = 60, key: str = "id",
                       seconds: str = "timestamp") -> DataFrame:
    """Streaming keyed event-time timers; ``df`` needs a watermark on its event time."""
    ensure_state_store(df.sparkSession)
    ship_package(df.sparkSession)
    schema = StructType([StructField(key, StringType()), StructField("fire_at", LongType())])
    return df.groupBy(key).transformWithStateInPandas(
        statefulProcessor=EventTimers(delay, key, seconds), outputStructType=schema,
        outputMode="Append", timeMode="EventTime")


class RisingAlert(StatefulProcessor):
    """Rising-temperature timers per key on the arrival clock.

    State per key: the last temperature and the pending timer's arming time.  A rise
    with no pending timer arms one due ``interval`` later; a fall cancels it.
    Readings are applied in order, and a timer already due before a reading
    fires first, so a reading exactly at the deadline still counts.  Timers are
    registered with Spark (in milliseconds, rounded up from the microsecond
    clock), so they fire when the watermark of the clock passes them, even if
    the sensor sends nothing more.
    """

    def __init__(self, interval_us: int, key: str = "id", value: str = "temperature",
                 clock_us: str = "clock_us", order: str = "seq"):
        self.interval, self.key, self.value = interval_us, key, value
        self.clock, self.order = clock_us, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", StructType([
            StructField("last", DoubleType()), StructField("armed", LongType())]))

    def _due_ms(self, armed_us: int) -> int:
        return -(-(armed_us + self.interval) // 1000)

    def _emit(self, key, armed: list[int]) -> pd.DataFrame:
        at = np.array(armed, dtype="int64")
        return pd.DataFrame({self.key: key[0],
                             "armed_at": pd.to_datetime(at, unit="us", utc=True),
                             "fired_at": pd.to_datetime(at + self.interval, unit="us",
                                                        utc=True)})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        pdf = pdf.drop_duplicates(self.order)
        last, armed = self.state.get() if self.state.exists() else (None, None)
        fired = []
        registered = armed
        for temp, t in zip(pdf[self.value].to_numpy(), pdf[self.clock].to_numpy()):
            if armed is not None and armed + self.interval < t:
                fired.append(armed)
                armed = None
            if last is not None:
                if temp < last:
                    armed = None
                elif temp > last and armed is None:
                    armed = int(t)
            last = float(temp)
        if registered is not None and registered != armed:
            self.handle.deleteTimer(self._due_ms(registered))
        if armed is not None and armed != registered:
            self.handle.registerTimer(self._due_ms(armed))
        self.state.update((last, armed))
        if fired:
            yield self._emit(key, fired)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, armed = self.state.get()
        if armed is not None and self._due_ms(armed) == expiredTimerInfo.getExpiryTimeInMs():
            self.state.update((last, None))
            yield self._emit(key, [armed])

    def close(self) -> None:
        pass


def rising_alert_stream(df: DataFrame, interval_seconds: int = 5, key: str = "id",
                        value: str = "temperature", clock: str = "arrival_ts",
                        order: str = "seq") -> DataFrame:
    """Streaming rising-temperature alerts; ``df`` needs a watermark on ``clock``.

    Emits ``key, armed_at, fired_at`` for every timer that fires.
    """
    ensure_state_store(df.sparkSession)
    ship_package(df.sparkSession)
    schema = StructType([StructField(key, StringType()),
                         StructField("armed_at", TimestampType()),
                         StructField("fired_at", TimestampType())])
    staged = df.withColumn("clock_us", F.unix_micros(F.col(clock)))
    return staged.groupBy(key).transformWithStateInPandas(
        statefulProcessor=RisingAlert(interval_seconds * 1_000_000, key, value, "clock_us",
                                      order),
        outputStructType=schema, outputMode="Append", timeMode="EventTime")


_REAL, _NAN, _NULL = 0, 1, 2


def _kind(temp: Column) -> Column:
    """0 for a real temperature, 1 for NaN, 2 for null.

    Arrow hands both null and NaN to pandas as NaN and turns NaN back into
    null, so processors carry this code beside each temperature.
    """
    return (F.when(temp.isNull(), F.lit(_NULL)).when(F.isnan(temp), F.lit(_NAN))
            .otherwise(F.lit(_REAL)))


def _unkind(value: Column, kind: Column) -> Column:
    return F.when(kind == _NAN, F.lit(float("nan"))).otherwise(value)


class ReadingState(StatefulProcessor):
    """Per-sensor keyed state over readings in arrival order, in every state shape.

    * value state: readings seen, the previous temperature, the running
      minimum (with the reading that holds it) and the running sum and count
      of real temperatures (a reducing and an aggregating fold);
    * list state: the last ``k`` non-null temperatures;
    * map state: event hour -> latest temperature in that hour.

    Each reading emits one row with the state after applying it.
    Temperatures travel with a kind code (real, NaN, null).
    """

    def __init__(self, k: int = 3, key: str = "id", order: str = "seq"):
        self.k, self.key, self.order = k, key, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.value = handle.getValueState("value", StructType([
            StructField("n", LongType()), StructField("last", DoubleType()),
            StructField("last_kind", IntegerType()),
            StructField("min_t", DoubleType()), StructField("min_seq", LongType()),
            StructField("min_ts", LongType()), StructField("sum", DoubleType()),
            StructField("cnt", LongType())]))
        self.recent = handle.getListState("recent", StructType([
            StructField("t", DoubleType()), StructField("kind", IntegerType())]))
        self.hours = handle.getMapState("hours", StructType([StructField("hour", LongType())]),
                                        StructType([StructField("t", DoubleType()),
                                                    StructField("kind", IntegerType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        n, last, last_kind, min_t, min_seq, min_ts, total, cnt = (
            self.value.get() if self.value.exists()
            else (0, None, _NULL, None, None, None, 0.0, 0))
        recent = [(r[0], r[1]) for r in self.recent.get()]
        out = []
        for seq, ts, temp, kind in zip(pdf[self.order].to_numpy(), pdf["timestamp"].to_numpy(),
                                       pdf["temperature"].to_numpy(),
                                       pdf["temp_kind"].to_numpy()):
            kind = int(kind)
            prev, prev_kind = last, last_kind
            n += 1
            value = float(temp) if kind == _REAL else None
            if kind != _NULL:
                recent = (recent + [(value, kind)])[-self.k:]
                self.hours.updateValue((int(ts) - int(ts) % 3600,), (value, kind))
            if kind == _REAL:
                if min_t is None or value < min_t:
                    min_t, min_seq, min_ts = value, int(seq), int(ts)
                total += value
                cnt += 1
            last, last_kind = value, kind
            out.append((int(seq), n, prev, prev_kind, [r[0] for r in recent],
                        [r[1] for r in recent], min_seq, min_ts, min_t,
                        total / cnt if cnt else None))
        if not out:
            return
        self.value.update((n, last, last_kind, min_t, min_seq, min_ts, total, cnt))
        self.recent.clear()
        if recent:
            self.recent.put(recent)
        cols = list(zip(*out))
        yield pd.DataFrame({self.order: cols[0], self.key: key[0], "n": cols[1],
                            "last_value": cols[2], "last_kind": cols[3],
                            "history_values": cols[4], "history_kinds": cols[5],
                            "min_seq": cols[6], "min_timestamp": cols[7],
                            "min_temperature": cols[8], "avg_temperature": cols[9]})

    def close(self) -> None:
        pass


def reading_state_stream(df: DataFrame, k: int = 3, key: str = "id",
                         order: str = "seq") -> DataFrame:
    """Streaming per-sensor state: one row per reading (see ``ReadingState``).

    Columns: ``order, key, n, last_temperature, history, min_seq,
    min_timestamp, min_temperature, avg_temperature``.
    """
    ensure_state_store(df.sparkSession)
    ship_package(df.sparkSession)
    schema = StructType([
        StructField(order, LongType()), StructField(key, StringType()),
        StructField("n", LongType()), StructField("last_value", DoubleType()),
        StructField("last_kind", IntegerType()),
        StructField("history_values", ArrayType(DoubleType())),
        StructField("history_kinds", ArrayType(IntegerType())),
        StructField("min_seq", LongType()),
        StructField("min_timestamp", LongType()), StructField("min_temperature", DoubleType()),
        StructField("avg_temperature", DoubleType())])
    staged = df.withColumn("temp_kind", _kind(F.col("temperature")))
    out = staged.groupBy(key).transformWithStateInPandas(
        statefulProcessor=ReadingState(k, key, order), outputStructType=schema,
        outputMode="Append", timeMode="None")
    history = F.zip_with("history_values", "history_kinds", lambda v, c: _unkind(v, c))
    return out.select(order, key, "n",
                      _unkind(F.col("last_value"), F.col("last_kind")).alias("last_temperature"),
                      history.alias("history"), "min_seq", "min_timestamp", "min_temperature",
                      "avg_temperature")


class OverRows(StatefulProcessor):
    """Count and mean over each reading and the ``rows - 1`` before it, in event-time order.

    Readings are buffered in list state and released when the event-time
    watermark passes them; no later reading can then sort before them, so they
    are emitted in ``(time, order)`` order with the last ``rows - 1`` released
    values kept as state.  Means are exact sums of six-decimal values divided
    once, like the table form.
    """

    def __init__(self, rows: int = 3, key: str = "id", order: str = "seq"):
        self.rows, self.key, self.order = rows, key, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", StructType([
            StructField("ts", LongType()), StructField("order", LongType()),
            StructField("t", DoubleType()), StructField("kind", IntegerType())]))
        self.recent = handle.getListState("recent", StructType([
            StructField("t", DoubleType()), StructField("kind", IntegerType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty or key[0] is None:
            return iter(())
        batch = [(int(ts), int(o), None if k != _REAL else float(t), int(k))
                 for ts, o, t, k in zip(pdf["timestamp"], pdf[self.order], pdf["temperature"],
                                        pdf["temp_kind"])]
        self.pending.put(batch)
        for ts in sorted({b[0] for b in batch}):
            self.handle.registerTimer(ts * 1000)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        from decimal import Decimal

        upto = expiredTimerInfo.getExpiryTimeInMs() // 1000
        pending = sorted(set(tuple(p) for p in self.pending.get()))
        ready = [p for p in pending if p[0] <= upto]
        if not ready:
            return
        keep = [p for p in pending if p[0] > upto]
        self.pending.clear()
        if keep:
            self.pending.put(keep)
        recent = [(r[0], r[1]) for r in self.recent.get()]
        out = []
        for ts, order, t, kind in ready:
            frame = (recent + [(t, kind)])[-self.rows:]
            real = [Decimal(repr(v)).quantize(Decimal("0.000001")) for v, k in frame
                    if k == _REAL]
            avg = float(sum(real)) / len(real) if real else None
            out.append((order, ts, len(frame), avg))
            recent = frame[-(self.rows - 1):] if self.rows > 1 else []
        self.recent.clear()
        if recent:
            self.recent.put(recent)
        cols = list(zip(*out))
        yield pd.DataFrame({self.order: cols[0], self.key: key[0],
                            "ts": pd.to_datetime(np.array(cols[1], dtype="int64"), unit="s",
                                                 utc=True),
                            "cnt": np.array(cols[2], dtype="int64"), "avg_temp": cols[3]})

    def close(self) -> None:
        pass


def over_rows_stream(df: DataFrame, rows: int = 3, key: str = "id",
                     order: str = "seq") -> DataFrame:
    """Streaming frame of each reading and the ``rows - 1`` before it in event time.

    ``df`` carries ``timestamp`` (epoch seconds), ``temperature`` and a
    watermarked event-time column; output ``order, key, ts, cnt, avg_temp``.
    """
    ensure_state_store(df.sparkSession)
    ship_package(df.sparkSession)
    schema = StructType([StructField(order, LongType()), StructField(key, StringType()),
                         StructField("ts", TimestampType()), StructField("cnt", LongType()),
                         StructField("avg_temp", DoubleType())])
    staged = df.withColumn("temp_kind", _kind(F.col("temperature")))
    return staged.groupBy(key).transformWithStateInPandas(
        statefulProcessor=OverRows(rows, key, order), outputStructType=schema,
        outputMode="Append", timeMode="EventTime")
