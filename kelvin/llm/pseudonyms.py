"""Keyed pseudonyms for personal data, in the format of the original.

Phone, card and social security numbers, IP addresses, dates, e-mail addresses
and credentials are found in a text and replaced by others of the same kind.
A Feistel network under a secret key permutes the values of each kind, so equal
values get equal pseudonyms in every document, different ones stay different,
and the result is again a valid number or date.  Numbers are checked first: a
card number must pass its check digit, a date must exist.  What fails is left
alone.

Everything is a Spark SQL expression.  A null text stays null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"[A-Za-z0-9_%+][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*\.[A-Za-z]{2,}+"
PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
ABROAD = r"\+[2-9]\d{0,2}[ .-]?(?:\(?\d{1,4}\)?[ .-]?){2,5}\d{2,4}"
CARD = r"\d{13,19}|(?:\d{4} ){3}\d{1,7}|(?:\d{4}-){3}\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
DATE = r"\d{4}-\d\d-\d\d|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4}"
CREDENTIAL = (r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{20,}|sk-[0-9A-Za-z_-]{20,}"
              r"|(?i:password|passwd|pwd|secret|token|api_?key) ?[=:] ?[\"']?[^\s,;\"']{4,}")
ANY = (rf"(?<![\w+.@-])(?:{CREDENTIAL}|{EMAIL}|{SOCIAL}|{ADDRESS}|{DATE}|{PHONE}|{ABROAD}|{CARD})"
       r"(?![\w@])")


def _noise(key: str, *parts: Column) -> Column:
    """60 pseudorandom bits of the key and ``parts``, as hexadecimal text."""
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def permute(key: str, high: Column, low: Column, highs: int, lows: int) -> Column:
    """A keyed permutation of the pairs (0..highs-1, 0..lows-1), as a struct ``high, low``."""

    def turn(state: Column, step: Column) -> Column:
        moved = F.conv(F.substring(
            _noise(key, step, F.when(step % 2 == 0, state.low).otherwise(state.high)), 1, 15),
            16, 10).cast("long")
        return F.struct(
            F.when(step % 2 == 0, F.pmod(state.high + moved, F.lit(highs)))
            .otherwise(state.high).cast("long").alias("high"),
            F.when(step % 2 == 1, F.pmod(state.low + moved, F.lit(lows)))
            .otherwise(state.low).cast("long").alias("low"))

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _shift(text: Column, noise: Column) -> Column:
    """Move each digit, a-z and A-Z on within its own range; keep every other character."""

    def one(char: Column, at: Column) -> Column:
        by = F.conv(F.substring(F.sha2(F.concat(noise, at.cast("string")), 256), 1, 8),
                    16, 10).cast("long")
        code = F.ascii(char)

        def within(first: str, size: int) -> Column:
            return F.char(ord(first) + (code - ord(first) + by) % size)

        return (F.when(char.between("0", "9") & (F.length(char) == 1), within("0", 10))
                .when(char.rlike("^[a-z]$"), within("a", 26))
                .when(char.rlike("^[A-Z]$"), within("A", 26)).otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), one), "")


def permute_text(key: str, text: Column) -> Column:
    """A keyed permutation of the texts with the same pattern of digits and letters."""

    def turn(state: Column, step: Column) -> Column:
        return F.struct(
            F.when(step % 2 == 0, _shift(state.left, _noise(key, step, state.right)))
            .otherwise(state.left).alias("left"),
            F.when(step % 2 == 1, _shift(state.right, _noise(key, step, state.left)))
            .otherwise(state.right).alias("right"))

    half = (F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("left"),
                     F.substring(text, half + 1, F.length(text)).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(3)), start, turn,
                       lambda s: F.concat(s.left, s.right))


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a digit text whose last digit is the check digit."""

    def weight(digit: Column, at: Column) -> Column:
        value = digit.cast("int")
        doubled = value * 2 - F.when(value > 4, 9).otherwise(0)
        return F.when(at % 2 == 1, doubled).otherwise(value)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weight), F.lit(0),
                       lambda total, x: total + x)


def _fill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""

    def one(char: Column, at: Column) -> Column:
        seen = F.length(F.regexp_replace(F.substring(pattern, F.lit(1), at + 1), r"\D", ""))
        return F.when(char.rlike(r"^\d$"), F.substring(digits, seen, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(pattern, ""), one), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _card(key: str, value: Column) -> Column:
    digits = _digits(value)
    moved = permute_text(key, F.substring(digits, F.lit(1), F.length(digits) - 1))
    check = F.pmod(-_luhn(F.concat(moved, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(_luhn(digits) % 10 == 0, _fill(value, F.concat(moved, check)))


def _phone(key: str, value: Column) -> Column:
    """The country code stays.

    Numbers whose area code and exchange both begin with 2 to 9 are permuted
    among themselves, and so are all others.
    """
    digits = _digits(value)
    own = F.substring(digits, -10, 10)

    def part(first: int, size: int) -> Column:
        return F.substring(own, first, size).cast("long")

    area, exchange, line = part(1, 3), part(4, 3), part(7, 4)
    moved = permute(key, area - 200, (exchange - 200) * 10_000 + line, 800, 8_000_000)
    usual = F.concat((moved.high + 200).cast("string"), (moved.low + 2_000_000).cast("string"))
    # The others: 200 areas with 1000 exchanges each, then 800 areas with 200 each.
    other = permute(key, F.when(area < 200, area * 1000 + exchange).otherwise(
        200_000 + (area - 200) * 200 + exchange), line, 360_000, 10_000)
    late = other.high - 200_000
    front = F.when(late < 0, other.high).otherwise(
        (F.floor(late / 200) + 200) * 1000 + late % 200)
    return _fill(value, F.concat(
        F.substring(digits, F.lit(1), F.length(digits) - 10),
        F.when((area >= 200) & (exchange >= 200), usual).otherwise(
            F.format_string("%06d%04d", front, other.low))))


def _abroad(key: str, value: Column) -> Column:
    """Numbers with a country code other than 1 keep their first three digits."""
    digits = _digits(value)
    return _fill(value, F.concat(F.substring(digits, 1, 3), permute_text(
        key, F.substring(digits, F.lit(4), F.length(digits)))))


def _social(key: str, value: Column) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001 are valid."""
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("long")
                           for i in (1, 2, 3))
    moved = permute(key, area - F.when(area > 666, 2).otherwise(1),
                    (group - 1) * 9999 + serial - 1, 898, 99 * 9999)
    high = moved.high + F.when(moved.high > 664, 2).otherwise(1)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, F.format_string("%03d-%02d-%04d", high, F.floor(moved.low / 9999) + 1,
                                         moved.low % 9999 + 1))


def _address(key: str, value: Column) -> Column:
    parts = [F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in (1, 2, 3, 4)]
    moved = permute(key, parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65536, 65536)
    return F.when(F.greatest(*parts) < 256, F.concat_ws(".", *(
        x.cast("string") for half in (moved.high, moved.low)
        for x in (F.shiftright(half, 8), half % 256))))


def _date(key: str, value: Column) -> Column:
    """Days are permuted within their century from a year 30 to the next year 29.

    A century with a leap year at its turn has 75 x 487 days, others 92 x 397.
    Dates with slashes are month first, or day first if only that is a date.
    """
    numbers = F.transform(F.split(value, r"[-/.]"), lambda x: x.cast("int"))
    first, second, third = (numbers[i] for i in range(3))
    iso, dotted = value.contains("-"), value.contains(".")
    day_first = dotted | (~iso & (first > 12))
    year = F.when(iso, first).otherwise(third)
    month = F.when(iso | day_first, second).otherwise(first)
    day = F.when(iso, third).when(day_first, first).otherwise(second)
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
    start_year = F.floor((year - 30) / 100) * 100 + 30
    start = F.make_date(start_year.cast("int"), F.lit(1), F.lit(1))
    at = F.datediff(date, start)
    leap = (start_year + 70) % 400 == 0

    def moved(highs: int, lows: int) -> Column:
        return permute(key, F.floor(at / lows), at % lows, highs, lows)

    long_one, short_one = moved(75, 487), moved(92, 397)
    new = F.date_add(start, F.when(leap, long_one.high * 487 + long_one.low).otherwise(
        short_one.high * 397 + short_one.low).cast("int"))
    pattern = F.when(iso, F.date_format(new, "yyyy-MM-dd")).when(
        dotted, F.date_format(new, "dd.MM.yyyy")).when(
        day_first, F.date_format(new, "dd/MM/yyyy")).otherwise(F.date_format(new, "MM/dd/yyyy"))
    return F.when(date.isNotNull() & (year >= 130), pattern)


def _email(key: str, value: Column) -> Column:
    """All but the top-level domain changes."""
    end = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    body = F.substring(value, F.lit(1), F.length(value) - F.length(end))
    return F.concat(permute_text(key, body), end)


def _credential(key: str, value: Column) -> Column:
    """The name or prefix that marks a credential stays."""
    mark = F.regexp_extract(value, r"^(?:AKIA|ASIA|gh[pousr]_|sk-|\w+ ?[=:] ?[\"']?)", 0)
    return F.concat(mark, permute_text(
        key, F.substring(value, F.length(mark) + 1, F.length(value))))


KINDS: tuple[tuple[str, str, Callable[[str, Column], Column]], ...] = (
    ("credential", CREDENTIAL, _credential), ("email", EMAIL, _email),
    ("social", SOCIAL, _social), ("address", ADDRESS, _address), ("date", DATE, _date),
    ("phone", PHONE, _phone), ("abroad", ABROAD, _abroad), ("card", CARD, _card))


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one found value; the value itself if it is not valid."""
    out = F.when(F.lit(False), value)
    for name, pattern, change in KINDS:
        out = out.when(value.rlike(f"^(?:{pattern})$"), change(f"{key}|{name}", value))
    return F.coalesce(out.otherwise(value), value)


def pseudonymise(texts: DataFrame, key: str, text: str = "text",
                 count: str | None = None) -> DataFrame:
    """Replace personal data in ``text``; ``count`` names a column for the number of changes.

    A column of that name is replaced; all other columns stay as they are.
    """
    column = F.col(text)
    # Longer than every other name, so no column of the input is in the way.
    longest = max([*texts.columns, count or ""], key=len)
    old, new = f"{longest}_old", f"{longest}_new"
    # Without a digit or an at sign there is nothing to look for.
    private = column.rlike("[0-9@]|(?i:password|passwd|pwd|secret|token|api_?key) ?[=:]")
    found = F.when(private, F.regexp_extract_all(column, F.lit(ANY), F.lit(0)))
    kept = [F.col(c) for c in texts.columns if c != count]
    marked = texts.select(*kept, found.alias(old)).select(
        *kept, old, F.transform(old, lambda v: pseudonym(key, v)).alias(new))
    joined = F.array_join(F.zip_with(
        F.split(column, ANY, -1), F.col(new),
        lambda between, value: F.concat(between, F.coalesce(value, F.lit("")))), "")
    changed = F.when(F.size(old) > 0, joined).otherwise(column)
    columns = [changed.alias(c) if c == text else F.col(c)
               for c in texts.columns if c != count]
    if count:
        columns.append(F.coalesce(F.size(F.filter(
            F.zip_with(old, new, lambda was, now: was != now), lambda x: x)),
            F.lit(0)).alias(count))
    return marked.select(*columns)
