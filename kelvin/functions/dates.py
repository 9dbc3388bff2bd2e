"""Epoch-seconds and date-text conversions in UTC with strict parsing.

Patterns use ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss`` (four-digit
year, month, day, 24-hour hour, minute, second, zero-padded); every other
character is literal.  Failures give the empty string, never an error, so one
bad value cannot stop a job.

Both directions are built from column expressions.  Parsing is positional:
every field has a fixed width, so a value matches its pattern only if it has
the pattern's length, digits where the pattern has field letters and the same
literal characters elsewhere; the fields are then cut out at the pattern's
positions and checked as a real calendar time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799

_FIELD_LETTERS = "yMdHms"
_MARK = "\u0001"


def _pattern(pattern: Column | str | None) -> Column:
    if pattern is None:
        return F.lit(DEFAULT_PATTERN)
    col = F.col(pattern) if isinstance(pattern, str) else pattern
    return F.coalesce(col, F.lit(DEFAULT_PATTERN))


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def utc_parts(seconds: Column) -> dict[str, Column]:
    """Calendar fields of epoch seconds in UTC, whatever the session time zone."""
    day = F.floor(seconds / 86400).cast("int")
    date = F.date_from_unix_date(day)
    of_day = F.pmod(seconds, F.lit(86400))
    return {"date": date, "year": F.year(date), "month": F.month(date),
            "day": F.dayofmonth(date), "hour": (of_day / 3600).cast("int"),
            "minute": (F.pmod(of_day, F.lit(3600)) / 60).cast("int"),
            "second": F.pmod(of_day, F.lit(60)).cast("int")}


def utc_hour_text(seconds: Column, separator: str = "--") -> Column:
    """``yyyy-MM-dd<separator>HH`` of epoch seconds in UTC."""
    parts = utc_parts(seconds)
    return F.concat(parts["date"].cast("string"), F.lit(separator), _pad(parts["hour"], 2))


def format_epoch(value: Column, pattern: Column | str | None = None) -> Column:
    """Epoch-seconds text to a date string; ``""`` for null, ``"null"`` or invalid.

    Valid text is an optional minus sign and ASCII digits, fits 64 bits and
    names an instant in years 1 to 9999.
    """
    seconds = F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("bigint"))
    in_range = seconds.between(_MIN_EPOCH, _MAX_EPOCH)
    parts = utc_parts(F.when(in_range, seconds))
    text = _pattern(pattern)
    for token, part in (("yyyy", _pad(parts["year"], 4)), ("MM", _pad(parts["month"], 2)),
                        ("dd", _pad(parts["day"], 2)), ("HH", _pad(parts["hour"], 2)),
                        ("mm", _pad(parts["minute"], 2)), ("ss", _pad(parts["second"], 2))):
        text = F.replace(text, F.lit(token), part)
    return F.when(in_range, text).otherwise(F.lit(""))


def _field(value: Column, pattern: Column, token: str, default: int) -> Column:
    pos = F.instr(pattern, token)
    cut = F.substring(value, pos, len(token)).try_cast("int")
    return F.when(pos > 0, cut).otherwise(F.lit(default))


def parse_timestamp(value: Column, pattern: Column | str | None = None) -> Column:
    """Strictly parse date text into a UTC timestamp; null on any failure."""
    p = _pattern(pattern)
    shape_p = F.translate(p, _FIELD_LETTERS, _MARK * len(_FIELD_LETTERS))
    shape_v = F.translate(value, "0123456789", _MARK * 10)
    matches = ((F.length(value) == F.length(p)) & (F.instr(value, _MARK) == 0)
               & (shape_v == shape_p))
    year = _field(value, p, "yyyy", 1970)
    ts = F.try_make_timestamp(
        year, _field(value, p, "MM", 1), _field(value, p, "dd", 1),
        _field(value, p, "HH", 0), _field(value, p, "mm", 0),
        _field(value, p, "ss", 0).cast("decimal(8,6)"), F.lit("UTC"))
    fields_ok = (year >= 1) & (_field(value, p, "ss", 0) <= 59)
    return F.when(F.coalesce(matches, F.lit(False)) & fields_ok, ts)


def parse_epoch(value: Column, pattern: Column | str | None = None) -> Column:
    """Date text to epoch seconds as plain decimal text; ``""`` on any failure."""
    ts = parse_timestamp(value, pattern)
    return F.coalesce(F.unix_seconds(ts).cast("string"), F.lit(""))


def ingest_epoch(clock: Column | None = None) -> Column:
    """Whole epoch seconds of the processing instant (``current_timestamp`` by default)."""
    return F.unix_seconds(clock if clock is not None else F.current_timestamp())
