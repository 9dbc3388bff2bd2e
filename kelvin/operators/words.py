"""Tokenising text lines and counting words.

Lines are cut at one literal separator character (a space by default, a
comma as the other common case); tabs, no-break spaces and punctuation stay
inside tokens and case is kept.  Two cutting rules are offered:

* ``split_keep_inner``: empty tokens between separators and before a leading
  separator are kept, empty tokens at the end of the line are dropped, an
  empty line gives one empty token and a line of only separators gives none
  (the JVM's ``String.split`` rule, used by the batch word count);
* ``split_non_empty``: every empty token is dropped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelvin.operators.scan import Fold, running


def _quoted(sep: str) -> str:
    return re.escape(sep)


def split_keep_inner(line: Column, sep: str = " ") -> Column:
    """Tokens of ``line`` with trailing empty tokens removed."""
    q = _quoted(sep)
    body = F.regexp_replace(line, f"(?:{q})+$", "")
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(body == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(body, q, -1)))


def split_non_empty(line: Column, sep: str = " ") -> Column:
    """Tokens of ``line`` with every empty token removed."""
    return F.array_remove(F.split(line, _quoted(sep), -1), "")


def tokens(df: DataFrame, line: str = "line", keep: list[str] | None = None,
           sep: str = " ", out: str = "word", pos: str = "pos") -> DataFrame:
    """One row per non-empty token, with its 0-based position among them."""
    keep = list(keep or [])
    return df.select(*keep, F.posexplode(split_non_empty(F.col(line), sep)).alias(pos, out))


def word_count(df: DataFrame, line: str = "line", sep: str = " ",
               keep_empty: bool = True) -> DataFrame:
    """``word, count`` for every distinct token; partial counts are combined map-side."""
    split = split_keep_inner if keep_empty else split_non_empty
    words = df.select(F.explode(split(F.col(line), sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(df: DataFrame, line: str = "line", line_order: str = "line_id",
                       sep: str = " ", **scan_options) -> DataFrame:
    """Each token occurrence with the count of its word so far.

    Order is the line order, then the position in the line.  The count is a
    running count per word; frequent words are split across buckets of the
    line order so that no word lands in a single task.
    """
    occurrences = tokens(df, line, [line_order], sep)
    counted = running(occurrences, ["word"], [line_order, "pos"],
                      [Fold("count", "count", F.lit(1))], **scan_options)
    return counted.select("word", "count", line_order, "pos")


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """Words whose rank is at most ``k``; rank is 1 plus the number of larger counts.

    Ties at the cut are all kept.  The window has no partition key, but it only
    ever sees the few rows that survive a per-partition top-``k`` limit.
    """
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("count"))))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
