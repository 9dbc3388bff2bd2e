"""Language-model scores from a log-frequency Bloom filter.

The filter holds how often every run of two and three words occurs in the
corpus, rounded down to steps of a logarithmic scale: a run at level 3 is
inserted as (run, 1), (run, 2) and (run, 3).  Asking for one level after the
other until an answer is no gives the rounded count back.

With ``p(word)`` as the smoothed share of the word in the corpus, and ``f2`` and
``f3`` as the discounted shares of the pairs and triples that go on with this word,

``p(word | two words before) = (1 - a - b) * p(word) + a * f2 + b * f3``.

A text's probability is the mean over several ``(a, b)``: text that repeats the
corpus is told by its triples, new text by its words.  The discount makes runs
that occur once less likely than repeated ones.

No run is left out, however large the corpus.  The filter is therefore not held
in memory: it is one file that Spark copies to every executor, whose Python
workers map it and share its pages.  It takes about a quarter of the size of the
texts, and the executors' disks must have room for it.  What is broadcast besides
it are the exact counts of at most ``common_words`` words.

Words are runs of bytes other than white space, with A-Z lower-cased; every
text ends with one more token.  A null text is an empty one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.text_arrays import WordHasher, chunks, mix
from kelvin.session import run_dir, ship_package

END = np.uint64(0x1F3D5B79A2C4E680)
SCALE = 1.5
HASHES = 5
BITS_PER_ENTRY = 8
DISCOUNT = 0.75
SEGMENT_TOKENS = 1_000_000
SEGMENTS_PER_FILE = 4
TASK_TOKENS = 1_000_000
PORTION = 500_000


def levels(counts: np.ndarray) -> np.ndarray:
    """Number of logarithmic steps up to each count; 1 for a count of 1."""
    return np.floor(np.log(np.maximum(counts, 1)) / np.log(SCALE) + 1e-9).astype(np.int64) + 1


def level_count(level: np.ndarray) -> np.ndarray:
    """The lowest count at a level; 0 for level 0."""
    return np.where(level > 0, np.ceil(SCALE ** (level - 1.0) - 1e-9), 0.0)


def sequences(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher
              ) -> tuple[np.ndarray, np.ndarray]:
    """All tokens, and where each text begins."""
    words, firsts = hasher(data, offsets)
    return np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


def run_keys(tokens: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pair and the triple that end in each token.  Texts begin after an end."""
    first, second = np.full(len(tokens), END), np.full(len(tokens), END)
    first[1:], second[2:] = tokens[:-1], tokens[:-2]
    second[begins[:-1]] = END
    pairs = mix(first * np.uint64(0xD6E8FEB86659FD93) + tokens)
    return pairs, mix(mix(second) * np.uint64(0xA0761D6478BD642F) + pairs)


def _positions(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> Iterator[np.ndarray]:
    """The key's bits at one level, within a segment of ``sizes`` bits."""
    code = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = (code >> np.uint64(32)) | np.uint64(1)
    for i in range(HASHES):
        place = (code + np.uint64(i) * step) & np.uint64(0xFFFFFFFF)
        yield ((place * np.uint64(sizes) if isinstance(sizes, int) else place * sizes)
               >> np.uint64(32)).astype(np.int64)


def segment_bits(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter of different ``keys``, with room for each at all of its levels."""
    top = levels(counts)
    size = -(-int(top.sum()) * BITS_PER_ENTRY // 8) * 8
    bits = np.zeros(size, np.uint8)
    for level in range(1, int(top.max()) + 1):
        for at in _positions(keys[top >= level], level, size):
            bits[at] = 1
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class CountFilter:
    """Segments of a Bloom filter in one file; a key's hash names the segment with its bits.

    ``ends`` holds where each segment ends in the file, after a leading 0.
    """

    file: str
    ends: np.ndarray

    def open(self) -> np.ndarray:
        """The executor's copy of the file, mapped and not read."""
        if not self.ends[-1]:
            return np.zeros(1, np.uint8)
        return np.memmap(SparkFiles.get(self.file), np.uint8, "r")

    def counts(self, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The rounded-down count of each key; 0 if it is not there."""
        segment = (keys % np.uint64(len(self.ends) - 1)).astype(np.int64)
        # One segment after the other, so that its pages are used while they are at hand.
        left = np.argsort(segment, kind="stable")
        first = self.ends[segment]
        sizes = ((self.ends[segment + 1] - first) * 8).astype(np.uint64)
        left = left[sizes[left] > 0]
        level = np.zeros(len(keys), np.int64)
        step = 0
        while len(left):
            step += 1
            there = np.ones(len(left), bool)
            start = first[left]
            for at in _positions(keys[left], step, sizes[left]):
                there &= (bits[start + (at >> 3)] >> (at & 7).astype(np.uint8)) & 1 > 0
            left = left[there]
            level[left] = step
        return level_count(level)


@dataclass(frozen=True)
class NgramModel:
    """``common``: sorted hashes of frequent words, with exact ``common_counts``."""

    common: np.ndarray
    common_counts: np.ndarray
    filter: CountFilter
    tokens: int
    words: int
    counts_path: str

    def word_share(self, counts: np.ndarray) -> np.ndarray:
        """Share of a word in the corpus, with 0.1 added to every count."""
        return (counts + 0.1) / (self.tokens + 0.1 * (self.words + 1))


def _exact(common: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place in ``common``, and whether it is there."""
    if not len(common):
        return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
    at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
    return at, common[at] == tokens


def _word_counts(texts: DataFrame, text: str) -> DataFrame:
    """How often each word occurs: ``key, n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                keys, n = np.unique(sequences(data, offsets, hasher)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)],
                                                 ["key", "n"])

    return (texts.select(text).mapInArrow(run, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")))


def _slices(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` cut at ``ends`` into one binary value each."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _build_filter(texts: DataFrame, text: str, common: np.ndarray, tokens: int) -> CountFilter:
    """Count all runs and rare words, segment by segment, and hand the filter to the executors.

    A task counts its own runs first and sends each segment one row with all of
    them.  A segment takes about ``SEGMENT_TOKENS`` tokens' runs at any corpus size.
    """
    spark = texts.sparkSession
    segments = -(-tokens // SEGMENT_TOKENS) or 1
    frequent = spark.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        held: list[np.ndarray] = []

        def totals() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            segment = (keys % np.uint64(segments)).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            own, first = np.unique(segment[order], return_index=True)
            ends = np.append(first, len(keys))
            return pa.RecordBatch.from_arrays(
                [pa.array(own), _slices(keys[order], ends),
                 _slices(n[order].astype(np.uint32), ends)], ["segment", "keys", "counts"])

        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0), PORTION):
                words, begins = sequences(data, offsets, hasher)
                held += [words[~_exact(frequent.value, words)[1]], *run_keys(words, begins)]
                if sum(map(len, held)) >= 2 * TASK_TOKENS:
                    yield totals()
        if held:
            yield totals()

    def build(rows: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(rows.column(c).to_pylist()), kind)
                        for c, kind in (("keys", np.uint64), ("counts", np.uint32)))
        order = np.argsort(keys)
        keys, first = np.unique(keys[order], return_index=True)
        total = np.add.reduceat(counts[order].astype(np.int64), first)
        return pa.table({"segment": rows.column("segment")[:1],
                         "bits": pa.array([segment_bits(keys, total)], pa.binary())})

    path = run_dir(spark, "filter")
    (texts.select(text).mapInArrow(run, "segment long, keys binary, counts binary")
     .groupBy("segment").applyInArrow(build, "segment long, bits binary")
     .write.mode("append").option("maxRecordsPerFile", SEGMENTS_PER_FILE).parquet(path))
    return _send_out(spark.read.schema("segment long, bits binary").parquet(path), segments)


def _send_out(built: DataFrame, segments: int) -> CountFilter:
    """One file of all segments, which Spark copies to every executor.

    The driver reads the segments partition by partition, so it never holds them all.
    """
    sizes = np.zeros(segments, np.int64)
    for row in built.select("segment", F.octet_length("bits").alias("size")).toLocalIterator():
        sizes[row["segment"]] = row["size"]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    path = os.path.join(tempfile.mkdtemp(prefix="ngrams-"), f"ngrams-{uuid.uuid4().hex}")
    with open(path, "wb") as file:
        for row in built.toLocalIterator():
            file.seek(int(ends[row["segment"]]))
            file.write(row["bits"])
    built.sparkSession.sparkContext.addFile(path)
    return CountFilter(os.path.basename(path), ends)


def train(texts: DataFrame, text: str = "text", common_words: int = 500_000) -> NgramModel:
    """Count the words and runs of all ``texts``.

    The counts of words are written to the shared folder.  Those of the most
    frequent ones, ``common_words`` at most, are part of the model.
    """
    spark = texts.sparkSession
    ship_package(spark)
    path = run_dir(spark, "words")
    _word_counts(texts, text).write.mode("append").parquet(path)
    counts = spark.read.schema("key long, n long").parquet(path)
    # Counts are grouped by their first three digits, so the list stays short.
    unit = F.pow(F.lit(10.0), F.greatest(F.length(F.col("n").cast("string")) - 3, F.lit(0)))
    histogram = (counts.groupBy((F.floor(F.col("n") / unit) * unit).cast("long").alias("least"))
                 .agg(F.count("*").alias("words"), F.sum("n").alias("tokens"))
                 .orderBy(F.desc("least")).collect())
    held, least = 0, None
    for row in histogram:
        held += row["words"]
        if held > common_words:
            break
        least = row["least"]
    table = counts.where(F.col("n") >= F.lit(least)).toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    tokens = sum(row["tokens"] for row in histogram)
    return NgramModel(keys[order], table.column("n").to_numpy()[order],
                      _build_filter(texts, text, keys[order], tokens), tokens,
                      sum(row["words"] for row in histogram), path)


def score(texts: DataFrame, model: NgramModel, text: str = "text",
          weights: tuple[tuple[float, float], ...] = ((0.0, 0.0), (0.2, 0.0), (0.1, 0.8))
          ) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score``; ``text`` goes.

    ``base_score`` is the log10 probability under exact single-word counts and
    ``n_known`` the number of tokens that the corpus has.  Rare words are looked
    up in the table of counts by a join, since only frequent ones are sent out.
    Words that the filter has never seen need no look-up.  ``weights`` are the
    shares of pairs and triples in the mixtures.  Columns of these names are replaced.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    names = ["n_tokens", "n_known", "base_score", "score"]
    keep = [c for c in texts.columns if c not in (*names, text)]

    def run(column: pa.Array) -> pa.Array:
        known = shared.value
        bits = known.filter.open()
        hasher = WordHasher()
        out = np.zeros((len(column), 4))
        rare_of, rare = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for first, end, data, offsets in chunks(column, PORTION):
            tokens, begins = sequences(data, offsets, hasher)
            starts = begins[:-1]
            at, exact = _exact(known.common, tokens)
            count = np.zeros(len(tokens))
            count[exact] = known.common_counts[at[exact]]
            count[~exact] = known.filter.counts(bits, tokens[~exact])
            exact |= count == 0
            share = known.word_share(count)
            base = np.where(exact, np.log10(share), 0.0)
            pairs, triples = run_keys(tokens, begins)
            # The end token goes before every first word, as often as it ends a text.
            previous = np.concatenate([count[-1:], count[:-1]])
            previous[starts] = count[begins[1:] - 1]
            pair = np.minimum(known.filter.counts(bits, pairs), np.minimum(previous, count))
            # Two ends before a first word are as frequent as one.
            before = np.concatenate([pair[-1:], pair[:-1]])
            before[starts] = previous[starts]
            triple = np.zeros(len(tokens))
            likely = pair > 0
            triple[likely] = known.filter.counts(bits, triples[likely])
            triple = np.minimum(triple, np.minimum(before, pair))
            follows = [np.maximum(n - DISCOUNT, 0) / np.maximum(context, 1)
                       for n, context in ((pair, previous), (triple, before))]
            totals = np.stack([np.add.reduceat(np.log10(
                (1 - a - b) * share + a * follows[0] + b * follows[1]), starts)
                for a, b in weights])
            top = totals.max(axis=0)
            chance = top + np.log10(np.mean(10.0 ** (totals - top), axis=0))
            out[first:end] = np.stack(
                [np.diff(begins), *(np.add.reduceat(x, starts)
                                    for x in ((exact & (count > 0)).astype(float), base)),
                 chance], axis=1)
            owner = np.repeat(np.arange(first, end), np.diff(begins))
            rare_of.append(owner[~exact])
            rare.append(tokens[~exact])
        ends = np.searchsorted(np.concatenate(rare_of), np.arange(len(column) + 1))
        return pa.StructArray.from_arrays(
            [pa.array(out[:, 0].astype(np.int64)), pa.array(out[:, 1].astype(np.int64)),
             pa.array(out[:, 2]), pa.array(out[:, 3]),
             pa.LargeListArray.from_arrays(ends, np.concatenate(rare).view(np.int64)).cast(
                 pa.list_(pa.int64()))], [*names, "rare"])

    kind = ("struct<n_tokens: long, n_known: long, base_score: double, score: double, "
            "rare: array<long>>")
    path = run_dir(spark, "scores")
    (texts.select(*keep, F.arrow_udf(run, kind)(F.col(text)).alias("_got"))
     .select(*keep, "_got.*", F.monotonically_increasing_id().alias("_row"))
     .write.mode("append").parquet(path))
    scored = spark.read.parquet(path)
    words = spark.read.schema("key long, n long").parquet(model.counts_path)
    count = F.coalesce("n", F.lit(0))
    share = (count + 0.1) / (model.tokens + 0.1 * (model.words + 1))
    rest = (scored.select("_row", F.explode("rare").alias("key")).join(words, "key", "left")
            .groupBy("_row").agg(F.sum(F.log10(share)).alias("_base"),
                                 F.count("n").alias("_known")))
    return (scored.join(rest, "_row", "left").select(
        *keep, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"), "score"))
