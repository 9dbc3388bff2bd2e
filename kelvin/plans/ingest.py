"""Jobs that ingest landed CSV lines and topic records."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions import formatting
from kelvin.functions.dates import utc_parts
from kelvin.operators import quality, windows
from kelvin.operators.windows import exact_avg, min_real
from kelvin.plans.common import (DECODED_RECORDS_CTE, PARSED_LINES_CTE, decoded_records,
                                 double_text_sql, parsed_lines)
from kelvin.session import run_dir
from kelvin.sinks import files, stores
from kelvin.sources import lines as line_parser
from kelvin.sources import tables, topic

# ----------------------------------------------------------------- landed lines


def parse_lines_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its ``bad`` flag and, when good, the parsed reading.

    One pass writes the readings and the quarantine, which keeps the bad lines' text.
    """
    parsed = parsed_lines(spark, folder, ["line_id", "line"])
    written = files.write_outputs(parsed.withColumn("line", F.when(F.col("bad"), F.col("line"))),
                                  "bad", f"{run_dir(spark, 'parsed-lines')}/out")
    return written.drop("line")


PARSE_LINES_WITH_QUARANTINE_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, bad, p_id AS id, p_ts AS timestamp, p_temp AS temperature FROM parsed_typed"""


def file_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, valid and bad lines, first bad line number."""
    return quality.file_report(parsed_lines(spark, folder, ["file", "line_no"]))


FILE_PARSE_REPORT_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file, count(*) AS lines, count(*) FILTER (WHERE NOT bad) AS valid,
    count(*) FILTER (WHERE bad) AS bad, min(CASE WHEN bad THEN line_no END) AS first_bad_line_no
FROM parsed_typed GROUP BY file"""


def _landed_readings(spark: SparkSession, folder: str, kept: Column | None = None) -> DataFrame:
    """Readings of the valid lines; the pass that writes them also writes the quarantine.

    ``kept`` selects valid lines; bad ones are quarantined with their text in any case.
    """
    bad = F.col("bad")
    parsed = parsed_lines(spark, folder, ["line_id", "line"])
    if kept is not None:
        parsed = parsed.where(bad | kept)
    written = files.write_outputs(parsed.withColumn("line", F.when(bad, F.col("line"))), "bad",
                                  f"{run_dir(spark, 'landed-readings')}/out")
    return line_parser.valid_readings(written.drop("line_id", "line"))


def _sensor_1_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _landed_readings(spark, folder, F.col("id") == "sensor_1")


def table_select_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """``id, temp`` of sensor_1's valid lines, via a named table and SQL."""
    _landed_readings(spark, folder).createOrReplaceTempView("sensor_input")
    return spark.sql("SELECT id, temperature AS temp FROM sensor_input WHERE id = 'sensor_1'")


def table_select_sensor_expr(spark: SparkSession, folder: str) -> DataFrame:
    """The table-expression form of ``table_select_sensor``."""
    return _sensor_1_lines(spark, folder).select("id", F.col("temperature").alias("temp"))


TABLE_SELECT_SENSOR_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT p_id AS id, p_temp AS temp FROM parsed_typed WHERE NOT bad AND p_id = 'sensor_1'"""


def csv_table_select_to_csv(spark: SparkSession, folder: str,
                            out_path: str | None = None) -> DataFrame:
    """sensor_1's ``id, temperature`` inserted by position into a declared CSV table."""
    target = out_path or f"{run_dir(spark, 'csv-table')}/out"
    table = files.declare_csv_table(spark, f"sensor_output_{uuid.uuid4().hex[:12]}",
                                    "id STRING, temperature DOUBLE", target)
    _landed_readings(spark, folder).createOrReplaceTempView("sensor_input")
    spark.sql(f"INSERT INTO {table} SELECT id, temperature FROM sensor_input "
              "WHERE id = 'sensor_1'")
    return spark.table(table)


CSV_TABLE_SELECT_TO_CSV_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT p_id AS id, p_temp AS temperature FROM parsed_typed
WHERE NOT bad AND p_id = 'sensor_1'"""


def count_per_sensor_upsert_index(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines per sensor, kept as one JSON document ``{"id", "count"}`` per sensor."""
    good = _landed_readings(spark, folder)
    counts = good.groupBy("id").agg(F.count(F.lit(1)).alias("count"))
    store = f"{run_dir(spark, 'sensor-counts')}/out"
    stores.put_in_folder(counts.select("id", F.to_json(F.struct("id", "count")).alias("doc")),
                         store)
    documents = stores.read_folder(spark, store, "id string, doc string", "id")
    return documents.select(F.inline(F.array(F.from_json("doc", "id string, count long"))))


COUNT_PER_SENSOR_UPSERT_INDEX_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT p_id AS id, count(*) AS count FROM parsed_typed WHERE NOT bad GROUP BY p_id"""


def landed_lines_hourly_stats(spark: SparkSession, folder: str,
                              out_path: str | None = None) -> DataFrame:
    """Valid lines per sensor and event hour: count, min, max and average.

    The table is written as Parquet, partitioned by day, and read back.
    ``out_path`` names its folder, which must not exist yet.
    """
    good = _landed_readings(spark, folder)
    t = F.col("temperature")
    out = windows.windowed(good, windows.event_window("timestamp", "1 hour"), ["id"], [
        F.count(F.lit(1)).alias("cnt"), min_real(t).alias("min_temp"),
        F.max(windows.real(t)).alias("max_temp"), exact_avg(t).alias("avg_temp")])
    out = out.withColumnRenamed("window_start", "hour_start").drop("window_end")
    day = utc_parts(F.unix_seconds("hour_start"))["date"]
    return files.write_outputs(out.withColumn("day", day), "day", out_path or
                               f"{run_dir(spark, 'hourly-stats')}/out").drop("day")


LANDED_LINES_HOURLY_STATS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT p_id AS id, to_timestamp(p_ts - p_ts % 3600) AS hour_start, count(*) AS cnt,
    min(CASE WHEN NOT isnan(p_temp) THEN p_temp END) AS min_temp,
    max(CASE WHEN NOT isnan(p_temp) THEN p_temp END) AS max_temp,
    CAST(sum(CAST(CASE WHEN NOT isnan(p_temp) THEN p_temp END AS DECIMAL(38,6))) AS DOUBLE)
        / count(CASE WHEN NOT isnan(p_temp) THEN p_temp END) AS avg_temp
FROM parsed_typed WHERE NOT bad GROUP BY p_id, p_ts - p_ts % 3600"""

# ----------------------------------------------------------------- topic records


def _valid_records(spark: SparkSession, folder: str) -> DataFrame:
    recs = decoded_records(spark, folder, ["partition", "offset", "timestamp"])
    return recs.where(~F.col("bad"))


def _publish(spark: SparkSession, folder: str, topic_name: str, columns: dict[str, Column],
             kept: Column | None = None) -> DataFrame:
    """Write valid records to a landed topic and bad ones to a quarantine, in one pass.

    ``columns`` are what the topic's records carry beside their position, and
    ``kept`` selects valid records.  The quarantine keeps the raw payload.
    Returns what the topic holds.
    """
    bad = F.col("bad")
    records = decoded_records(spark, folder, ["partition", "offset", "value"])
    if kept is not None:
        records = records.where(bad | kept)
    routed = records.select(
        "partition", "offset", *[F.when(~bad, c).alias(name) for name, c in columns.items()],
        F.when(bad, F.col("value")).alias("payload"),
        F.when(bad, "quarantine").otherwise(topic_name).alias("output"))
    written = files.write_outputs(routed, "output", f"{run_dir(spark, 'topic')}/out")
    return written.where(F.col("output") == topic_name).select("partition", "offset", *columns)


def topic_text_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its payload as UTF-8 text (null when undecodable)."""
    src = tables.read_table(spark, folder, "sensor_messages", ["partition", "offset", "value"])
    return src.select("partition", "offset", topic.utf8_text(F.col("value")).alias("text"))


TOPIC_TEXT_SOURCE_SQL = """SELECT partition, "offset", TRY(decode(value)) AS text
FROM sensor_messages"""


def topic_readings_reformat(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records re-published as ``SensorReading(id,ts,temp)`` text."""
    return _publish(spark, folder, "sinktest", {"value": formatting.scala_record(
        F.col("id"), F.col("timestamp"), F.col("temperature"))})


TOPIC_READINGS_REFORMAT_SQL = f"""WITH {DECODED_RECORDS_CTE}
SELECT partition, "offset", 'SensorReading(' || p_id || ',' || CAST(p_ts AS VARCHAR) || ','
    || ({double_text_sql('p_temp')}) || ')' AS value
FROM records_typed WHERE NOT bad"""


def topic_readings_to_text_and_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records as ``SensorReading1{...}`` lines for a text folder and a topic."""
    return _publish(spark, folder, "sinktest", {"line": formatting.java_record(
        F.col("id"), F.col("timestamp"), F.col("temperature"))})


TOPIC_READINGS_TO_TEXT_AND_TOPIC_SQL = f"""WITH {DECODED_RECORDS_CTE}
SELECT partition, "offset", 'SensorReading1{{id=''' || p_id || ''', timestamp='
    || CAST(p_ts AS VARCHAR) || ', temperature=' || ({double_text_sql('p_temp')}) || '}}' AS line
FROM records_typed WHERE NOT bad"""


def topic_filter_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """sensor_1's valid records published as ``id,temp`` CSV values."""
    return _publish(spark, folder, "sinktest", {
        "id": F.col("id"), "temp": F.col("temperature"),
        "value": formatting.csv_pair(F.col("id"), F.col("temperature"))},
        kept=F.col("id") == "sensor_1")


TOPIC_FILTER_TO_TOPIC_SQL = f"""WITH {DECODED_RECORDS_CTE}
SELECT partition, "offset", p_id AS id, p_temp AS temp,
    p_id || ',' || ({double_text_sql('p_temp')}) AS value
FROM records_typed WHERE NOT bad AND p_id = 'sensor_1'"""


def topic_count_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of valid records per sensor (an updating table keyed by id)."""
    return _valid_records(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


TOPIC_COUNT_PER_SENSOR_SQL = f"""WITH {DECODED_RECORDS_CTE}
SELECT p_id AS id, count(*) AS cnt FROM records_typed WHERE NOT bad GROUP BY p_id"""


def topic_jump_alerts(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """Jumps above 10 per sensor in producer-time order, published to topic ``alerts``.

    The order is producer time, then partition, then offset, packed into one
    sortable number per record: microseconds, then partition and offset as
    tie-breakers in a struct.
    """
    recs = _valid_records(spark, folder).where(~F.isnan("temperature"))
    staged = recs.withColumn("_t", F.unix_micros("record_ts"))
    from kelvin.operators.scan import Fold, running

    scan.setdefault("rows", tables.row_count(spark, folder, "sensor_messages"))
    marked = running(staged, ["id"], ["_t", "partition", "offset"],
                     [Fold("_prev", "last", "temperature", inclusive=False)], **scan)
    jump = F.abs(F.col("temperature") - F.col("_prev")) > 10
    alerts = marked.where(F.col("_prev").isNotNull() & jump).select(
        "partition", "offset", "id", F.col("_prev").alias("prev_temperature"), "temperature")
    return files.write_outputs(alerts.withColumn("output", F.lit("alerts")), "output",
                               f"{run_dir(spark, 'topic')}/out").drop("output")


TOPIC_JUMP_ALERTS_SQL = f"""WITH {DECODED_RECORDS_CTE}, r AS (
    SELECT partition, "offset", p_id AS id, p_temp AS temperature,
        lag(p_temp) OVER (PARTITION BY p_id ORDER BY timestamp, partition, "offset")
            AS prev_temperature
    FROM records_typed WHERE NOT bad AND NOT isnan(p_temp))
SELECT partition, "offset", id, prev_temperature, temperature FROM r
WHERE prev_temperature IS NOT NULL AND abs(temperature - prev_temperature) > 10"""


def topic_dedup_retries(spark: SparkSession, folder: str) -> DataFrame:
    """One record per message: the first copy by partition, then offset.

    Copies share key, value and producer time, so they are grouped on those
    (nulls equal) and the smallest ``(partition, offset)`` is kept; partial
    aggregation keeps only one candidate per group and input partition.
    """
    src = tables.read_table(spark, folder, "sensor_messages",
                            ["key", "value", "timestamp", "partition", "offset"])
    first = src.groupBy("key", "value", "timestamp").agg(
        F.min(F.struct("partition", "offset")).alias("_f"))
    return first.select("_f.partition", "_f.offset", "key", "value", "timestamp")


TOPIC_DEDUP_RETRIES_SQL = """SELECT min_rec.partition AS partition, min_rec."offset" AS "offset",
    key, value, timestamp FROM (
    SELECT key, value, timestamp, min({'partition': partition, 'offset': "offset"}) AS min_rec
    FROM sensor_messages GROUP BY key, value, timestamp)"""


def line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine output of landed lines: every bad line with where it came from."""
    parsed = parsed_lines(spark, folder, ["line_id", "file", "line_no", "line"])
    return line_parser.quarantined(parsed)


LINE_QUARANTINE_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, file, line_no, line FROM parsed_typed WHERE bad"""


def topic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine output of topic records: every bad record and its payload."""
    src = tables.read_table(spark, folder, "sensor_messages", ["partition", "offset", "value"])
    recs = topic.decode_records(src, ["partition", "offset", "value"])
    return recs.where(F.col("bad")).select("partition", "offset", "value")


TOPIC_QUARANTINE_SQL = f"""WITH {DECODED_RECORDS_CTE}
SELECT partition, "offset", value FROM records_typed WHERE bad"""
