"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes a session, the documents that
the step before kept and the folder with the other tables.  ``run`` writes the
result of every step to the shared folder and reads it back for the next one.
All steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm import (benchmark_leaks, languages, near_copies, packing, pseudonyms)
from kelvin.llm.queries import PSEUDONYM_KEY
from kelvin.session import run_dir
from kelvin.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without a letter.

    The classifier learns from the labelled documents.  Without any label, every
    text with a letter stays.
    """
    model = languages.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify(docs, model, language="_language", score="_score")
    return found.where(F.col("_language") != languages.UNDETERMINED).select(*docs.columns)


def _new_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have: it is longer than all of its names."""
    return "_" + max(docs.columns, key=len)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the smallest id.

    If some ids are null or repeat, rows are told apart by a hash of id and text,
    and the smallest hash stays.  Rows equal in both count as one.
    """
    unclear = not docs.groupBy("doc_id").count().where(
        F.col("doc_id").isNull() | (F.col("count") > 1)).isEmpty()
    key = _new_name(docs)
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text") if unclear else F.col("doc_id"))
    found = near_copies.classes(near_copies.find_copies(rows, key), key)
    kept = rows.join(found.where(F.col("class_id") != F.col(key)), key, "left_anti")
    if unclear:
        kept = kept.dropDuplicates([key])
    return kept.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item of eight words or more.

    Shorter items are in too many clean documents.  Rows are told apart by a
    hash of id and text, as ids may be null or repeat.
    """
    key = _new_name(docs)
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    leaks = benchmark_leaks.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), key,
                                       least_words=benchmark_leaks.EDITED_WORDS)
    return rows.join(leaks.select(key).distinct(), key, "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put keyed pseudonyms in the place of personal data, and count the characters anew."""
    changed = pseudonyms.pseudonymise(docs, spark.conf.get(PSEUDONYM_KEY, "trial"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 1024, ids included."""
    return packing.pack(docs, packing.read_ranks(packing.default_ranks_path()), with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", keep_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = run_dir(spark, "pipeline")
        stage(spark, docs, sf_dir).write.mode("append").parquet(path)
        docs = spark.read.parquet(path)
    return docs
