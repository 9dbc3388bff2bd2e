"""Language identification: multinomial naive Bayes over hashed character n-grams.

``train`` counts n-grams of all labelled texts on Spark and returns a small
matrix of log probabilities; ``identify`` broadcasts it and scores texts in
Arrow batches.  The matrix has one row per hash bucket and one column per
language, so its size does not depend on the corpus.

Texts are lower-cased, and ASCII characters other than letters count as a
space.  Null texts and texts without a letter get the language ``und`` with
score 0.  Rows without a label take no part in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelvin.llm.text_arrays import chunks
from kelvin.session import ship_package

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` are log probabilities; the last bucket weighs nothing."""

    languages: list[str]
    weights: np.ndarray
    sizes: tuple[int, ...]


def _buckets(data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...],
             n_buckets: int) -> Iterator[np.ndarray]:
    """For each n-gram size, the bucket of the n-gram that starts at each byte.

    N-grams that would leave their text, or start with two spaces, fall into
    the extra bucket ``n_buckets``.
    """
    letters = ((data >= 97) & (data <= 122)) | (data >= 128)
    plain = np.where(letters, data, 32).astype(np.uint32)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    blank = (plain == 32) & (np.concatenate([plain[1:], [32]]) == 32)
    for n in sizes:
        code = np.full(len(data), n, np.uint32)
        for i in range(n):
            code = code * np.uint32(0x01000193) + np.concatenate(
                [plain[i:], np.zeros(min(i, len(plain)), np.uint32)])
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1)
        bucket = (code >> np.uint32(8)).astype(np.int64) % n_buckets
        bucket[(left < n) | blank] = n_buckets
        yield bucket


def train(texts: DataFrame, text: str = "text", label: str = "lang",
          sizes: tuple[int, ...] = (2, 3, 4), n_buckets: int = 1 << 14,
          smoothing: float = 0.5) -> LanguageModel:
    """Fit the model to every row that has a text and a label."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            for first, end, data, offsets in chunks(pc.utf8_lower(batch.column(0))):
                grams = list(_buckets(data, offsets, sizes, n_buckets))
                lengths = np.diff(offsets)
                for name in set(labels[first:end]):
                    own = np.repeat(labels[first:end] == name, lengths)
                    total = found.setdefault(name, np.zeros(n_buckets + 1, np.int64))
                    for gram in grams:
                        total += np.bincount(gram[own], minlength=n_buckets + 1)
        for name, total in found.items():
            used = np.flatnonzero(total[:n_buckets])
            yield pa.RecordBatch.from_pydict({
                "label": pa.array([name] * len(used), pa.string()),
                "bucket": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})

    labelled = texts.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).cast("string").alias("label"))
    counts = (labelled.mapInArrow(count, "label string, bucket int, n long")
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts.column("label").to_pylist()))
    table = np.zeros((n_buckets, len(names)))
    if names:
        columns = pc.index_in(counts.column("label"), pa.array(names)).to_numpy()
        table[counts.column("bucket").to_numpy(), columns] = counts.column("n").to_numpy()
    table += smoothing
    weights = np.vstack([np.log(table / table.sum(axis=0)), np.zeros((1, len(names)))])
    return LanguageModel(names, weights.astype(np.float32), sizes)


def _posteriors(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Probability of each language for each text."""
    out = np.zeros((len(texts), len(model.languages)))
    size = max(50_000, 4_000_000 // max(1, len(model.languages)))
    for first, end, data, offsets in chunks(pc.utf8_lower(texts), size):
        if not len(data):
            continue
        filled = np.flatnonzero(np.diff(offsets))
        for gram in _buckets(data, offsets, model.sizes, len(model.weights) - 1):
            for i in range(len(model.languages)):
                out[first + filled, i] += np.add.reduceat(
                    model.weights[:, i][gram], offsets[filled], dtype=np.float64)
    out = np.exp(out - out.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def identify(texts: DataFrame, model: LanguageModel, text: str = "text",
             language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the most probable language of each text and its probability.

    A column of ``texts`` that has the name of a new one is replaced.
    """
    ship_package(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> pa.Array:
        known = shared.value
        column = pc.fill_null(column, "")
        readable = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
        names = np.full(len(column), UNDETERMINED, object)
        best = np.zeros(len(column))
        if known.languages and len(column):
            odds = _posteriors(known, column)
            names[readable] = np.array(known.languages, object)[odds.argmax(axis=1)][readable]
            best[readable] = odds.max(axis=1)[readable]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(best, pa.float64())], ["language", "score"])

    kind = T.StructType([T.StructField("language", T.StringType()),
                         T.StructField("score", T.DoubleType())])
    found: Column = F.arrow_udf(predict, kind)(F.col(text))
    keep = [c for c in texts.columns if c not in (language, score)]
    return (texts.select(*keep, found.alias("_found"))
            .select(*keep, F.col("_found.language").alias(language),
                    F.col("_found.score").alias(score)))
