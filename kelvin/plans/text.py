"""Word-count jobs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelvin.operators import words
from kelvin.session import run_dir
from kelvin.sources import tables


def _lines(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return tables.read_table(spark, folder, "text_lines", cols)


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every space-separated token (inner empty tokens included), written as a table."""
    counts = words.word_count(_lines(spark, folder, ["line"]), keep_empty=True)
    path = run_dir(spark, "word-counts")
    counts.write.mode("append").parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


BATCH_WORD_COUNT_SQL = """SELECT word, count(*) AS count FROM (
    SELECT unnest(CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                       ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM text_lines)
GROUP BY word"""


def tokenize_lines(spark: SparkSession, folder: str, sep: str = " ") -> DataFrame:
    """One row per non-empty token with its position in the line."""
    return words.tokens(_lines(spark, folder, ["line_id", "line"]), keep=["line_id"], sep=sep) \
        .select("line_id", "pos", "word")


_TOKENS_CTE = """toks AS (
    SELECT line_id, list_filter(string_split(line, ' '), lambda x: x <> '') AS t FROM text_lines
), occ AS (
    SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
    FROM toks)"""

TOKENIZE_LINES_SQL = f"""WITH {_TOKENS_CTE} SELECT line_id, pos, word FROM occ"""


def streaming_word_count_table(spark: SparkSession, folder: str, **scan) -> DataFrame:
    """Each token occurrence with its word's count so far (table form)."""
    out = words.running_word_count(_lines(spark, folder, ["line_id", "line"]), **scan)
    return out.select("word", "count")


STREAMING_WORD_COUNT_SQL = f"""WITH {_TOKENS_CTE}
SELECT word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS count FROM occ"""


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words, ties at the cut included."""
    counts = words.word_count(_lines(spark, folder, ["line"]), keep_empty=False)
    return words.top_words(counts, k)


TOP_WORDS_SQL = f"""WITH {_TOKENS_CTE}, c AS (SELECT word, count(*) AS count FROM occ GROUP BY word)
SELECT word, count, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, rank() OVER (ORDER BY count DESC) AS rank FROM c) WHERE rank <= 20"""
