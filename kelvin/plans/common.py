"""Shared inputs and SQL fragments of the named jobs.

Every job takes a Spark session and the folder holding the tables.  The SQL
fragments state the same inputs in portable SQL, so each job's reference query
can be run by an independent engine over the same Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelvin.sources import lines as line_parser
from kelvin.sources import tables, topic

READING_COLS = ["seq", "id", "timestamp", "temperature", "arrival_ts"]


def delivered(spark: SparkSession, folder: str, cols: list[str] | None = None) -> DataFrame:
    """Readings as delivered, copies included."""
    return tables.readings(spark, folder, cols)


def readings(spark: SparkSession, folder: str, cols: list[str] | None = None) -> DataFrame:
    """One row per reading (copies with equal ``seq`` dropped)."""
    df = tables.readings(spark, folder, cols)
    return tables.distinct_readings(df)


def parsed_lines(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Landed CSV lines parsed into ``bad, id, timestamp, temperature``."""
    src = tables.read_table(spark, folder, "sensor_lines")
    return line_parser.parse_lines(src, "line", keep or ["line_id"])


def decoded_records(spark: SparkSession, folder: str,
                    keep: list[str] | None = None) -> DataFrame:
    """Topic records decoded and parsed as CSV readings."""
    src = tables.read_table(spark, folder, "sensor_messages")
    return topic.decode_records(src, keep)


# One row per reading.
READINGS_CTE = """readings AS (
    SELECT * FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY seq) = 1
)"""

# Parse a text column named ``src_text`` of ``src`` into the reading fields.
_PARSE_TEMPLATE = """{name} AS (
    SELECT *,
        coalesce(len(parts) >= 3 AND length(f_id) > 0
            AND regexp_full_match(f_ts, '[+-]?[0-9]{{1,19}}')
            AND TRY_CAST(f_ts AS BIGINT) IS NOT NULL
            AND (f_t = 'NaN' OR regexp_full_match(f_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')),
            false) AS ok
    FROM (
        SELECT *,
            regexp_replace(parts[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f_id,
            regexp_replace(parts[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f_ts,
            regexp_replace(parts[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f_t
        FROM (SELECT *, string_split(src_text, ',') AS parts FROM {src})
    )
), {name}_typed AS (
    SELECT * EXCLUDE (parts, f_id, f_ts, f_t, ok), NOT ok AS bad,
        CASE WHEN ok THEN f_id END AS p_id,
        CASE WHEN ok THEN CAST(f_ts AS BIGINT) END AS p_ts,
        CASE WHEN ok THEN CASE WHEN f_t = 'NaN' THEN CAST('NaN' AS DOUBLE)
                               ELSE CAST(f_t AS DOUBLE) END END AS p_temp
    FROM {name}
)"""

# ``parsed_typed``: landed lines with ``bad, p_id, p_ts, p_temp``.
PARSED_LINES_CTE = ("lines_src AS (SELECT *, line AS src_text FROM sensor_lines), "
                    + _PARSE_TEMPLATE.format(name="parsed", src="lines_src"))

# ``records_typed``: topic records with ``text, bad, p_id, p_ts, p_temp``.
DECODED_RECORDS_CTE = (
    "records_src AS (SELECT *, TRY(decode(value)) AS text, TRY(decode(value)) AS src_text "
    "FROM sensor_messages), "
    + _PARSE_TEMPLATE.format(name="records", src="records_src"))


def double_text_sql(col: str) -> str:
    """Shortest decimal text of a double column, with ``NaN`` spelled as Spark does."""
    return f"CASE WHEN isnan({col}) THEN 'NaN' ELSE CAST({col} AS VARCHAR) END"
