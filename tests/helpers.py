"""Comparison helpers for tests: Spark results against DuckDB or expected rows."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = ["sensor_readings", "sensor_lines", "sensor_messages", "text_lines", "sensor_temp",
          "date_texts"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows as sorted tuples, timestamps as epoch microseconds."""
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    con.execute(f"CREATE OR REPLACE TEMP TABLE _r AS {sql}")
    types = con.execute("DESCRIBE _r").fetchall()
    sel = ", ".join(f'epoch_us("{c}") AS "{c}"' if t.startswith("TIMESTAMP") else f'"{c}"'
                    for c, t, *_ in types)
    rows = con.execute(f"SELECT {sel} FROM _r").fetchall()
    return [c for c, *_ in types], sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
