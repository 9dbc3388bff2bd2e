"""Data-quality reports over delivered readings and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.operators.scan import Fold, running


def ingest_quality(delivered: DataFrame, key: str = "id", order: str = "seq",
                   seconds: str = "timestamp", temp: str = "temperature",
                   **scan) -> DataFrame:
    """Per key: readings, re-deliveries, missing values, out-of-order arrivals, time range.

    Copies (equal ``order``) count once except in ``redelivered``.  A reading
    is out of order when its time is less than the greatest time among the
    key's earlier readings, a running maximum that ``scan.running`` splits
    across buckets for hot keys.
    """
    rows = delivered.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    marked = running(delivered, [key], [order],
                     [Fold("_seen", "max", seconds, inclusive=False)],
                     distinct_on=[order], **scan)
    late = F.coalesce(F.col(seconds) < F.col("_seen"), F.lit(False))
    missing = F.col(temp).isNull() | F.isnan(F.col(temp))
    per_key = marked.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(missing).alias("missing"),
        F.count_if(late).alias("out_of_order"),
        F.min(seconds).alias("first_ts"), F.max(seconds).alias("last_ts"))
    out = per_key.join(rows, key)
    return out.select(key, "readings", (F.col("_rows") - F.col("readings")).alias("redelivered"),
                      "missing", "out_of_order", "first_ts", "last_ts")


def file_report(parsed: DataFrame, file: str = "file", line_no: str = "line_no") -> DataFrame:
    """Per file: all lines, valid and bad lines, and the first bad line number."""
    return parsed.groupBy(file).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("bad")).alias("valid"),
        F.count_if(F.col("bad")).alias("bad"),
        F.min(F.when(F.col("bad"), F.col(line_no))).alias("first_bad_line_no"))
