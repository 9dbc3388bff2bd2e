"""Sessions over the readings stream, published and corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions.accumulators import Accumulator, MeanTemperature
from kelvin.operators import lateness
from kelvin.session import run_dir, staged
from kelvin.sources import tables
from kelvin.streaming import corrected_sessions, ordered

_LATE = "seq long, id string, timestamp long, temperature double"
_MOST_PERIODS = 1_000_000


def streaming_session_corrections(spark: SparkSession, folder: str, run: str | None = None,
                                  max_files_per_trigger: int | None = None, gap: int = 1,
                                  delay: int = 1, allowed: int = 60, every: int = 86_400,
                                  accumulator: Accumulator | None = None) -> DataFrame:
    """Changes of each sensor's sessions, as they were published and corrected.

    Sessions are published at the end of every ``every`` seconds of arrival time,
    and at the end of a run.  A reading is too late if the watermark, the greatest
    event time before it minus ``delay``, is ``allowed`` seconds or more past the
    end of a session of its own; such readings are in ``late_session_readings``.
    Applying the changes in order of ``publication``, retractions first, leaves the
    sessions of all other readings.
    """
    base = run or run_dir(spark, "session-corrections")
    steps = ordered.Steps(spark, base)
    value = accumulator or MeanTemperature()

    def publish(readings: DataFrame, step: int) -> None:
        session = readings.sparkSession
        earlier = steps.read(session, "clock", "latest long").agg(F.max("latest")).first()[0]
        marked = staged(lateness.with_watermark(readings, delay), "marked-readings")
        end = F.col("timestamp") + gap + allowed
        late = F.coalesce(F.greatest("watermark", F.lit(earlier).cast("long") - delay) >= end,
                          F.lit(False))
        changes, sessions = corrected_sessions.correct(
            marked.where(~late).drop("watermark"),
            steps.latest(session, "open", corrected_sessions.SESSIONS), gap, value)
        # A session stays open while a reading that is not too late can still touch it.
        latest = max(filter(None, (earlier, marked.agg(F.max("timestamp")).first()[0])))
        steps.write(session, step, changes=changes.withColumn("publication", F.lit(step)),
                    open=sessions.where(F.col("last") + 2 * gap + allowed > latest - delay),
                    late=marked.where(late).drop("watermark"),
                    clock=session.createDataFrame([(latest,)], "latest long"))

    def each_period(readings: DataFrame, number: int) -> None:
        period = F.floor(F.unix_seconds("arrival_ts") / every)
        rows = readings.select("seq", "id", "timestamp", "temperature", period.alias("period"))
        for r in rows.select("period").distinct().orderBy("period").collect():
            step = number * _MOST_PERIODS + r.period % _MOST_PERIODS
            if not steps.done(readings.sparkSession, step):
                publish(rows.where(F.col("period") == r.period).drop("period"), step)

    ordered.each_run(tables.stream_table(spark, folder, "sensor_readings", max_files_per_trigger),
                     base, each_period)
    changes = steps.read(spark, "changes", "is_add boolean, id string, first long, last long, "
                                           f"{value.returns}, publication long")
    kept = [c for c in changes.columns if c not in ("is_add", "id", "first", "last", "publication")]
    return changes.select("publication", "is_add", "id",
                          F.timestamp_seconds("first").alias("session_start"),
                          F.timestamp_seconds(F.col("last") + gap).alias("session_end"), *kept)


def late_session_readings(spark: SparkSession, run: str) -> DataFrame:
    """Readings that came too late for their session, in all runs of a folder."""
    return ordered.Steps(spark, run).read(spark, "late", _LATE)
