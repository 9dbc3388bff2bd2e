"""Projections, filters and routing of readings into named outputs.

Routing tags each row once and derives every output from the tag, so all
outputs come from one pass and every row lands in exactly the outputs its tag
selects.  ``NaN > 30`` is true in Spark, so the threshold test excludes NaN
explicitly; null and NaN readings are never "high".
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_above(temp: Column, threshold: float) -> Column:
    """True only for a real temperature strictly above ``threshold``."""
    return F.coalesce((temp > F.lit(threshold)) & ~F.isnan(temp), F.lit(False))


def tag_high_low(df: DataFrame, threshold: float = 30.0, temp: str = "temperature",
                 out: str = "tag", high: str = "high", low: str = "low") -> DataFrame:
    """Add ``out``: ``high`` above the threshold, else ``low``."""
    return df.withColumn(out, F.when(is_above(F.col(temp), threshold), F.lit(high))
                         .otherwise(F.lit(low)))


def side_output(df: DataFrame, threshold: float = 30.0, temp: str = "temperature",
                main: str = "main", side: str = "low", out: str = "output") -> DataFrame:
    """Every row with ``out`` naming its output: ``main`` above the threshold, else ``side``."""
    return tag_high_low(df, threshold, temp, out, high=main, low=side)


def select_tags(tagged: DataFrame, tags: list[str], tag: str = "tag") -> DataFrame:
    """Rows whose tag is one of ``tags`` (a split stream's ``select``)."""
    return tagged.where(F.col(tag).isin(tags))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def tagged_selections(tagged: DataFrame, selections: dict[str, list[str]],
                      tag: str = "tag", out: str = "selection") -> DataFrame:
    """Union of named selections of a tagged frame, duplicates kept.

    ``selections`` maps a selection name to the tags it takes.  The union is
    written as one ``explode`` over the matching selection names, so the
    input is scanned once however many selections there are.
    """
    names = F.array(*[F.when(F.col(tag).isin(tags), F.lit(name))
                      for name, tags in selections.items()])
    return tagged.withColumn(out, F.explode(F.filter(names, lambda x: x.isNotNull())))


def id_prefix(df: DataFrame, prefix: str, col: str = "id") -> DataFrame:
    """Rows whose id begins with ``prefix`` exactly (case-sensitive, untrimmed)."""
    return df.where(F.col(col).startswith(prefix))


def label(df: DataFrame, col: str = "id", suffix: str = "temperature",
          out: str = "label") -> DataFrame:
    """Add ``<id> <suffix>``, a one-to-one reshape of each row."""
    return df.withColumn(out, F.concat(F.col(col), F.lit(" " + suffix)))
