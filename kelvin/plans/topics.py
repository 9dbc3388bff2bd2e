"""Jobs that follow a topic as a stream and publish what they find.

Every job lands the topic's records first and keeps its progress in its run folder
(below the session's work folder).  Called again with the same ``run`` folder, it
goes on with the records that came since.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.plans.common import DECODED_RECORDS_CTE
from kelvin.session import run_dir
from kelvin.sources import tables, topic
from kelvin.streaming import count_windows, ordered, runner

RECORD = {"key": ("partition", "offset"), "clock": "timestamp"}


def _messages(records: DataFrame) -> DataFrame:
    """Valid readings of topic records, each message once, with its first copy's position."""
    valid = topic.decode_records(records, ["key", "value", "partition", "offset", "timestamp"])
    first = F.min(F.struct("partition", "offset")).alias("_first")
    return (valid.where(~F.col("bad"))
            .groupBy("key", "value", "record_ts", "id", "timestamp", "temperature").agg(first)
            .select("id", F.struct(F.col("record_ts").alias("time"), "_first.partition",
                                   "_first.offset").alias("at"), "timestamp", "temperature"))


def _quarantined(records: DataFrame) -> DataFrame:
    bad = topic.decode_records(records, ["partition", "offset", "value"]).where("bad")
    return bad.select("partition", "offset", "value")


def topic_count_window_summaries(spark: SparkSession, folder: str, run: str | None = None,
                                 size: int = 10,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lowest temperature and last timestamp of every ten readings of a sensor.

    Producer retries count once, and records that hold no reading go to the
    quarantine.  The result is what the output topic holds: for each window the
    summary that was published last.
    """
    base = run or run_dir(spark, "count-windows")
    steps = ordered.Steps(spark, base)

    def summarise(records: DataFrame, number: int) -> None:
        session = records.sparkSession
        if steps.done(session, number):
            return

        def history(since) -> DataFrame:
            landed = session.read.schema(runner.with_hour(tables.MESSAGES_SCHEMA)).parquet(
                f"{base}/landed")
            hour = F.floor(F.unix_seconds(F.lit(since)) / 3600)
            return _messages(landed.where(F.col("hour") >= hour))

        summaries, state = count_windows.summarise(
            _messages(records), steps.latest(session, "open", count_windows.OPEN),
            steps.read(session, "summaries", count_windows.SUMMARIES), history, number, size)
        steps.write(session, number, summaries=summaries, open=state,
                    quarantine=_quarantined(records))

    ordered.each_run(tables.stream_table(spark, folder, "sensor_messages", max_files_per_trigger),
                     base, summarise, **RECORD)
    return count_windows.latest(steps.read(spark, "summaries", count_windows.SUMMARIES)).select(
        "id", "window_no", "min_temperature", "last_timestamp")


TOPIC_COUNT_WINDOW_SUMMARIES_SQL = f"""WITH {DECODED_RECORDS_CTE}, once AS (
    SELECT p_id AS id, p_ts, p_temp, timestamp, partition, "offset" FROM records_typed
    WHERE NOT bad QUALIFY row_number() OVER (
        PARTITION BY key, value, timestamp ORDER BY partition, "offset") = 1
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY id ORDER BY timestamp, partition, "offset") - 1)
        // 10 + 1 AS window_no FROM once)
SELECT id, window_no, min(p_temp) FILTER (WHERE NOT isnan(p_temp)) AS min_temperature,
    arg_max(p_ts, (timestamp, partition, "offset")) AS last_timestamp
FROM numbered GROUP BY id, window_no HAVING count(*) = 10"""


REPLAY_FROM = datetime(2025, 6, 3, tzinfo=timezone.utc)
_READ = "partition int, offset long, id string, timestamp long, temperature double"


def topic_replay_from_time(spark: SparkSession, folder: str, run: str | None = None,
                           start: str | datetime | dict[int, int] = REPLAY_FROM,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings of a topic from a chosen place on, such as a time before a faulty run.

    ``start`` also takes ``earliest``, ``latest`` or an offset for each partition
    (``topic.first_offsets``).  It counts where a partition is first read.  From then on
    the job keeps the partition's next offset, together with what it wrote up to
    there, so a stop loses and repeats nothing.  Bad records go to the quarantine.
    A partition's records may land in any order within a run, but not across runs.
    """
    base = run or run_dir(spark, "topic-replay")
    steps = ordered.Steps(spark, base)

    def read(records: DataFrame, number: int) -> None:
        session = records.sparkSession
        if steps.done(session, number):
            return
        progress = dict(map(tuple, steps.latest(session, "progress", _PROGRESS).collect()))
        offsets = topic.first_offsets(records, start, begun=bool(progress)) | progress
        new = topic.unread(records, offsets)
        ends = dict(map(tuple, new.groupBy("partition").agg(F.max("offset") + 1).collect()))
        parsed = topic.decode_records(new, ["partition", "offset"])
        steps.write(session, number, readings=parsed.where("not bad").drop("text", "bad"),
                    quarantine=_quarantined(new), progress=session.createDataFrame(
                        list((offsets | ends).items()), _PROGRESS))

    ordered.each_run(tables.stream_table(spark, folder, "sensor_messages", max_files_per_trigger),
                     base, read, **RECORD)
    return steps.read(spark, "readings", _READ)


_PROGRESS = "partition int, next long"

TOPIC_REPLAY_FROM_TIME_SQL = f"""WITH {DECODED_RECORDS_CTE}, starts AS (
    SELECT partition, min("offset") AS first FROM sensor_messages
    WHERE timestamp >= TIMESTAMPTZ '2025-06-03 00:00:00+00' GROUP BY partition)
SELECT partition, "offset", p_id AS id, p_ts AS timestamp, p_temp AS temperature
FROM records_typed JOIN starts USING (partition) WHERE NOT bad AND "offset" >= first"""
