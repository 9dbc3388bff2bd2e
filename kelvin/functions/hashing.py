"""The 32-bit string hash of the JVM, as a built-in Spark expression.

``h = 31 * h + unit`` over the UTF-16 code units of the text, starting at 0,
wrapping modulo 2^32.  The hash user function scales it: ``h * factor - 10000``
wrapped to a signed 32-bit integer.  Spark's ``hash`` is a different
(Murmur3) function, so the fold is written out: the text is encoded as
UTF-16BE, each 4-hex-digit group is one code unit, and ``aggregate`` folds the
units.  It runs inside generated code, with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 1 << 32


def _signed32(c: Column) -> Column:
    return F.when(c >= F.lit(1 << 31), c - F.lit(_MOD)).otherwise(c)


def string_hash(text: Column) -> Column:
    """Signed 32-bit JVM string hash; null for null text.

    The UTF-16BE bytes are written as hex once and cut into 4-digit code
    units with one regular expression, so the fold touches each unit once.
    """
    units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("(.{4})"), 1)
    folded = F.aggregate(units, F.lit(0).cast("bigint"),
                         lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"),
                                             F.lit(_MOD)))
    return F.when(text.isNotNull(), _signed32(folded))


def scaled_hash(text: Column, factor: int = 23, offset: int = -10000) -> Column:
    """``string_hash(text) * factor + offset`` wrapped to a signed 32-bit INT."""
    raw = F.pmod(string_hash(text) * F.lit(factor) + F.lit(offset), F.lit(_MOD))
    return _signed32(raw).cast("int")
