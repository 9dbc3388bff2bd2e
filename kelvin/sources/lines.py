"""Parsing CSV readings ``id,timestamp,temperature`` from landed lines and topics.

The rule is the same wherever CSV readings arrive:

* split on commas; at least three fields, extra fields are ignored;
* trim every field of characters up to U+0020 (spaces, tabs, CR, controls),
  so a no-break space stays and makes a numeric field bad;
* the id must be non-empty, the timestamp a base-10 64-bit integer and the
  temperature a plain decimal number or ``NaN``.

Lines that break the rule are *bad*.  By default they are marked, so the job
can write them to a quarantine output; ``mode="failfast"`` raises instead.
Everything is a built-in expression, so parsing stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, trimmed from both ends of every field.
_EDGE_CONTROLS = "".join(chr(c) for c in range(0x21))
_INTEGER = r"^[+-]?[0-9]{1,19}$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

PARSED_FIELDS = ("id", "timestamp", "temperature")


def control_trim(c: Column) -> Column:
    """Trim characters up to U+0020 from both ends."""
    return F.btrim(c, F.lit(_EDGE_CONTROLS))


def parse_text(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """Add ``bad, id, timestamp, temperature`` parsed from CSV text in ``text_col``.

    The parse runs as a chain of projections, each computing every value once
    from the previous step's columns, so the optimizer does not copy the trims
    and pattern tests into every place that uses them.  ``keep`` lists the
    input columns carried through.
    """
    keep = list(keep)
    fields = F.split(F.col(text_col), ",", -1)
    step1 = df.select(*keep, F.col(text_col).alias("_text"), fields.alias("_f"))
    step2 = step1.select(
        *keep, "_text", F.size("_f").alias("_n"),
        control_trim(F.get(F.col("_f"), 0)).alias("_id"),
        control_trim(F.get(F.col("_f"), 1)).alias("_ts"),
        control_trim(F.get(F.col("_f"), 2)).alias("_t"))
    step3 = step2.select(
        *keep, "_text", "_n", "_id",
        F.when(F.col("_ts").rlike(_INTEGER), F.col("_ts").try_cast("bigint")).alias("_tsv"),
        F.when(F.col("_t") == F.lit("NaN"), F.lit(float("nan")))
        .when(F.col("_t").rlike(_DECIMAL), F.col("_t").try_cast("double")).alias("_tv"))
    ok = F.coalesce(F.col("_text").isNotNull() & (F.col("_n") >= 3)
                    & (F.length("_id") > 0) & F.col("_tsv").isNotNull()
                    & F.col("_tv").isNotNull(), F.lit(False))
    step4 = step3.select(*keep, "_id", "_tsv", "_tv", ok.alias("_ok"))
    # The parsed fields leave through a one-row ``inline``: filters on them
    # (such as "not bad") stay above it instead of being pushed down and
    # re-evaluating the whole parse inside the filter.
    parsed = F.struct((~F.col("_ok")).alias("bad"),
                      F.when(F.col("_ok"), F.col("_id")).alias("id"),
                      F.when(F.col("_ok"), F.col("_tsv")).alias("timestamp"),
                      F.when(F.col("_ok"), F.col("_tv")).alias("temperature"))
    return step4.select(*keep, F.inline(F.array(parsed)))


def parse_lines(df: DataFrame, text_col: str = "line", keep: list[str] | None = None,
                mode: str = "quarantine") -> DataFrame:
    """Parse ``text_col`` into ``bad, id, timestamp, temperature``.

    ``keep`` lists input columns carried through (for example ``line_id``).
    In ``failfast`` mode the first bad line raises an error when the job runs.
    """
    if mode not in ("quarantine", "failfast"):
        raise ValueError("mode is 'quarantine' or 'failfast'")
    out = parse_text(df, text_col, list(keep or []))
    if mode == "failfast":
        out = out.withColumn("bad", F.when(F.col("bad"), F.raise_error(
            F.lit("malformed reading line"))).otherwise(F.col("bad")))
    return out


def valid_readings(parsed: DataFrame) -> DataFrame:
    """The good rows of a parsed frame, without the ``bad`` flag."""
    return parsed.where(~F.col("bad")).drop("bad")


def quarantined(parsed: DataFrame) -> DataFrame:
    """The bad rows of a parsed frame: what a quarantine output receives."""
    return parsed.where(F.col("bad")).drop("bad", *PARSED_FIELDS)
