"""Scalar helpers: string hash, number text, dates, token cutting, SQL functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from kelvin.functions import dates, hashing, user
from kelvin.operators.words import split_keep_inner, split_non_empty


def _jvm_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def _scaled(s: str, factor=23) -> int:
    v = (_jvm_hash(s) * factor - 10000) & 0xFFFFFFFF
    return v - (1 << 32) if v >= 1 << 31 else v


IDS = ["sensor_1", "sensor_6", "sensor_7", "sensor_10", "", "SENSOR_1", "température",
       "温度", "😀 emoji", "a" * 40]


def test_hash_matches_jvm_rule(spark):
    df = spark.createDataFrame([(s,) for s in IDS] + [(None,)], "id STRING")
    got = {r["id"]: r["h"] for r in df.select("id", hashing.scaled_hash(F.col("id")).alias("h"))
           .collect()}
    assert got[None] is None
    for s in IDS:
        assert got[s] == _scaled(s), s
    # Known values for common sensor ids.
    assert got["sensor_1"] == -1036134876
    assert got["sensor_10"] == -2055108980
    assert got[""] == -10000


def test_hash_sql_function(spark):
    name = user.register_hash_code(spark, "hash_code_t", 23)
    df = spark.createDataFrame([(s,) for s in IDS], "id STRING")
    df.createOrReplaceTempView("ids_t")
    got = {r[0]: r[1] for r in spark.sql(f"SELECT id, {name}(id) FROM ids_t").collect()}
    assert got == {s: _scaled(s) for s in IDS}


def test_split_sql_table_function(spark):
    name = user.register_split(spark, "split_t", "_")
    df = spark.createDataFrame([("sensor_10",), ("",), ("___",), ("_a__b__",)], "id STRING")
    df.createOrReplaceTempView("split_in")
    got = sorted(tuple(r) for r in spark.sql(
        f"SELECT i.id, s.word, s.length FROM split_in i, LATERAL {name}(i.id) s").collect())
    assert got == sorted([("sensor_10", "sensor", 6), ("sensor_10", "10", 2), ("", "", 0),
                          ("_a__b__", "", 0), ("_a__b__", "a", 1), ("_a__b__", "", 0),
                          ("_a__b__", "b", 1)])


def test_format_and_parse_epoch(spark):
    rows = [("1598952485", None), ("", None), ("null", None), (None, None), (" 1598952485", None),
            ("-1", "yyyy/MM/dd HH:mm"), ("99999999999999999999", None),
            ("１５９８９５２４８５", None), ("1598952485", "dd.MM.yyyy")]
    df = spark.createDataFrame(rows, "value STRING, pattern STRING")
    got = [r[0] for r in df.select(dates.format_epoch(F.col("value"), "pattern")).collect()]
    assert got == ["2020-09-01 09:28:05", "", "", "", "", "1969/12/31 23:59", "", "",
                   "01.09.2020"]
    rows = [("2020-11-08 14:32:00", None), ("2025-02-30 00:00:00", None),
            ("2025-01-01 24:00:00", None), (" 2020-11-08 14:32:00", None),
            ("27.04.2025", "dd.MM.yyyy"), ("2024/07/15 16:08", "yyyy/MM/dd HH:mm"),
            ("20240918152415", "yyyyMMddHHmmss"), ("2024-07-31", None), (None, None),
            ("２０２５-06-02 01:02:03", None), ("2024-02-29 12:00:60", None)]
    df = spark.createDataFrame(rows, "value STRING, pattern STRING")
    got = [r[0] for r in df.select(dates.parse_epoch(F.col("value"), "pattern")).collect()]
    assert got == ["1604845920", "", "", "", "1745712000", "1721059680", "1726673055", "", "",
                   "", ""]


def test_token_cutting(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("   ",), ("x\ty,z",)], "line STRING")
    keep = [r[0] for r in df.select(split_keep_inner(F.col("line"))).collect()]
    assert keep == [["a", "", "b"], ["", "a"], [""], [], ["x\ty,z"]]
    dropped = [r[0] for r in df.select(split_non_empty(F.col("line"))).collect()]
    assert dropped == [["a", "b"], ["a"], [], [], ["x\ty,z"]]
    commas = [r[0] for r in df.select(split_non_empty(F.col("line"), ",")).collect()]
    assert commas[-1] == ["x\ty", "z"]


def test_dates_ignore_the_session_zone(spark):
    rows = [("1598952485", None), ("0", "yyyy/MM/dd HH:mm"), ("-62135596800", None)]
    df = spark.createDataFrame(rows, "value STRING, pattern STRING")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = [r[0] for r in df.select(dates.format_epoch(F.col("value"), "pattern")).collect()]
        hours = [r[0] for r in df.select(dates.utc_hour_text(F.col("value").cast("bigint")))
                 .collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2020-09-01 09:28:05", "1970/01/01 00:00", "0001-01-01 00:00:00"]
    assert hours == ["2020-09-01--09", "1970-01-01--00", "0001-01-01--00"]


def test_hash_reference_sql_on_odd_ids():
    import duckdb

    from kelvin.plans.user_functions import HASH_CODE_UDF_SQL

    con = duckdb.connect()
    # Made-up ids for the test: empty, accented, CJK and a character above U+FFFF.
    ids = ["sensor_1", "", "température", "温度", "😀 emoji", "a" * 40]
    con.execute("CREATE TABLE sensor_readings (seq BIGINT, id VARCHAR, timestamp BIGINT)")
    con.executemany("INSERT INTO sensor_readings VALUES (?, ?, 0)",
                    [(i, s) for i, s in enumerate(ids)])
    got = dict(con.execute(f"SELECT id, hash_code FROM ({HASH_CODE_UDF_SQL})").fetchall())
    assert got == {s: _scaled(s) for s in ids}
