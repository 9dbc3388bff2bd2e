"""Near copies: documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

1.  Documents with the same set of runs form one group, so thousands of exact
    copies are one candidate.
2.  Each group gets a MinHash signature.  Groups that agree on a whole band of
    it share a bucket.  In small buckets all pairs are candidates.  In crowded
    ones every member is first paired with the bucket's first only, in the
    bucket itself and in finer buckets made from more of the signature.
3.  A candidate's signatures are compared a few values at a time.  As soon as
    the posterior probability that the pair reaches the threshold is below a
    tolerance, it is dropped.  The rest are verified by their exact sets.
4.  Linked groups are joined into classes.
5.  Members of a crowded bucket that are still in different classes are compared
    in blocks.  A block returns only links that join two classes, never all
    pairs.  The largest class of a bucket is not compared with itself, so a
    bucket that is one class by then costs nothing.

``link_counts`` then counts each document's links exactly: members of a class
are compared in blocks that return counts, never pairs.

Texts of one to four words have one run of all their words.  Documents without
words, null texts included, are alone in their class.  Documents that share a
key count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelvin.llm.text_arrays import WordHasher, chunks, mix, runs
from kelvin.session import run_dir, ship_package

THRESHOLD = 0.8
RUN = 5
BANDS = 25
ROWS = 5
VALUES = BANDS * ROWS
SMALL_BUCKET = 8
FINER = (3, 8)
COMPARED_AT_ONCE = 25
TOLERANCE = 1e-5
BLOCK = 256
BROADCAST_ROWS = 1_000_000

_FACTORS = (mix(np.arange(1, VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(
    np.uint32) | np.uint32(1)


def run_sets(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> list[np.ndarray]:
    """The sorted set of hashed runs of each text."""
    hashes, firsts = runs(*hasher(data, offsets), RUN)
    return [np.unique(hashes[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]


def minhash(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``VALUES`` minima for each set; the sets must not be empty."""
    flat = np.concatenate(sets)
    begins = np.cumsum([0, *map(len, sets[:-1])])
    halves = flat.astype(np.uint32), (flat >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), VALUES), np.uint32)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(halves[i % 2] * factor, begins)
    return out


def least_matches(compared: int) -> int:
    """Fewest equal values of ``compared`` with which a pair is still worth a look.

    With a uniform prior, the posterior probability of a similarity of at least
    t after m of n equal values is that of at most m successes in n + 1 trials
    of chance t.
    """
    chance, total = (1 - THRESHOLD) ** (compared + 1), 0.0
    for m in range(compared + 1):
        total += chance
        if total >= TOLERANCE:
            return m
        chance *= (compared + 1 - m) / (m + 1) * THRESHOLD / (1 - THRESHOLD)
    return compared


def plausible(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows may belong to a pair over the threshold, deciding as early as possible."""
    alive = np.arange(len(left))
    equal = np.zeros(len(left), np.int64)
    for first in range(0, VALUES, COMPARED_AT_ONCE):
        part = slice(first, first + COMPARED_AT_ONCE)
        equal[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
        alive = alive[equal[alive] >= least_matches(min(first + COMPARED_AT_ONCE, VALUES))]
    out = np.zeros(len(left), bool)
    out[alive] = True
    return out


def similar(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold."""
    if min(len(left), len(right)) < THRESHOLD * max(len(left), len(right)):
        return False
    at = np.minimum(np.searchsorted(right, left), len(right) - 1)
    both = int((right[at] == left).sum())
    return both >= THRESHOLD * (len(left) + len(right) - both)


def _rows(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """A binary column of equally long values as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


@dataclass(frozen=True)
class Copies:
    """``members``: key, group; ``groups``: group, copies, signature; ``sets``: group, runs
    of the groups that were compared; ``classes``: group, class, without a class's smallest."""

    members: DataFrame
    groups: DataFrame
    sets: DataFrame
    classes: DataFrame


def _staged(rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(rows.sparkSession, name)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _only(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in the staged ``ids``.  A short list of ids (at most 8 MB) goes to
    every executor, so the rows stay where they are; with a longer one, both sides are shuffled."""
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return rows.join(ids.toDF(key), key, "left_semi")


def _ends(pairs: DataFrame) -> DataFrame:
    """Every group that is part of a pair."""
    return _staged(pairs.select(F.explode(F.array("a", "b")).alias("group")).distinct(), "ends")


def _signatures(texts: DataFrame) -> DataFrame:
    """``key, set_a, set_b, signature`` for every text with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column(1)):
                sets = run_sets(data, offsets, hasher)
                filled = [i for i, s in enumerate(sets) if len(s)]
                if not filled:
                    continue
                sets = [sets[i] for i in filled]
                # Sums do not depend on order, so they identify the set.
                names = [np.array([mix(s + np.uint64(i)).sum(dtype=np.uint64) for s in sets])
                         for i in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first).take(pa.array(filled)),
                     *(pa.array(x.view(np.int64)) for x in names),
                     pa.array([row.tobytes() for row in minhash(sets)], pa.binary())],
                    ["key", "set_a", "set_b", "signature"])

    return texts.mapInArrow(run, "key long, set_a long, set_b long, signature binary")


def _buckets(groups: DataFrame, extra: int) -> DataFrame:
    """``group, band, bucket``: a group's bands, each with ``extra`` values more."""

    def run(column: pa.Array) -> pa.Array:
        values = _rows(column, np.uint32, VALUES).astype(np.uint64)
        out = np.empty((len(values), BANDS), np.uint64)
        for band in range(BANDS):
            key = np.full(len(values), band + 1, np.uint64)
            for i in range(ROWS + extra):
                key = mix(key * np.uint64(31) + values[:, (band * ROWS + i) % VALUES])
            out[:, band] = key
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * BANDS,
                                        out.ravel().view(np.int64))

    keys = F.arrow_udf(run, T.ArrayType(T.LongType()))(F.col("signature"))
    return groups.select("group", F.explode(keys).alias("bucket"))


def _candidates(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a < b`` of groups to compare, and ``group, bucket`` of the crowded buckets."""
    buckets = _buckets(groups, 0)
    shared = (buckets.groupBy("bucket").agg(F.min("group").alias("a"), F.count("*").alias("n"))
              .where(F.col("n") > 1))
    placed = _staged(buckets.join(shared, "bucket"), "buckets")
    pairs = placed.select("a", F.col("group").alias("b"))
    small = placed.where(F.col("n").between(3, SMALL_BUCKET))
    pairs = pairs.union(small.select("bucket", F.col("group").alias("a")).join(
        small.select("bucket", F.col("group").alias("b")), "bucket").select("a", "b"))
    crowded = placed.where(F.col("n") > SMALL_BUCKET).select("group", "bucket")
    within = groups.join(crowded.select("group").distinct(), "group", "left_semi")
    for extra in FINER:
        finer = _buckets(within, extra)
        first = (finer.groupBy("bucket").agg(F.min("group").alias("a"), F.count("*").alias("n"))
                 .where(F.col("n") > 1).select("bucket", "a"))
        pairs = pairs.union(finer.join(first, "bucket").select("a", F.col("group").alias("b")))
    return pairs.where(F.col("a") < F.col("b")).distinct(), crowded


def _joining_links(crowded: DataFrame, known: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that join different classes of ``known`` within a crowded bucket.

    Members outside a bucket's largest class fill the first blocks, those of the
    largest class the others.  Each of the first blocks meets every block.
    """
    rows = crowded.join(known, "group", "left").withColumn("class", F.coalesce("class", "group"))
    sizes = (rows.groupBy("bucket", "class").agg(F.count("*").alias("n")).groupBy("bucket")
             .agg(F.sum("n").alias("size"), F.max(F.struct("n", "class")).alias("main"))
             .where(F.col("size") > F.col("main.n"))
             .select("bucket", F.col("main.class").alias("main"),
                     F.ceil((F.col("size") - F.col("main.n")) / BLOCK).alias("first_blocks"),
                     F.ceil(F.col("main.n") / BLOCK).alias("main_blocks")))
    outside, place = F.col("class") != F.col("main"), F.xxhash64("group")
    blocks = (rows.join(sizes, "bucket")
              .withColumn("own", F.when(outside, F.pmod(place, "first_blocks")).otherwise(
                  F.col("first_blocks") + F.pmod(place, "main_blocks")))
              .withColumn("last", F.col("first_blocks") - 1
                          + F.when(outside, F.col("main_blocks")).otherwise(0))
              .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
              .join(sets, "group")
              .select("bucket", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), "own", "group", "class", "runs"))

    def link(block: pa.Table) -> pa.Table:
        group, part, own = (block.column(c).to_numpy() for c in ("group", "class", "own"))
        low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
        sets = [np.frombuffer(x, np.uint64) for x in block.column("runs").to_pylist()]
        signatures = minhash(sets)
        part, found = part.copy(), []
        for i in np.flatnonzero(own == low):
            others = np.flatnonzero((own == high) & (part != part[i])
                                    & ((low != high) | (group > group[i])))
            near = others[plausible(np.broadcast_to(signatures[i], (len(others), VALUES)),
                                    signatures[others])]
            for j in near:
                if part[j] != part[i] and similar(sets[i], sets[j]):
                    part[part == part[j]] = part[i]
                    found.append((group[i], group[j]))
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ends.min(axis=1), "b": ends.max(axis=1)})

    return blocks.groupBy("bucket", "low", "high").applyInArrow(link, "a long, b long").distinct()


def connect(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component: ``group, class``, without the smallest.

    Every round hangs the neighbours of a node on its smallest neighbour, first
    the larger and then the smaller ones, until only stars are left.  The number
    of rounds grows with the logarithm of the longest path.
    """
    def smallest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("a").agg(F.min("b").alias("least"))

    edges, before = links.select(F.col("b").alias("a"), F.col("a").alias("b")), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        large = _staged(large, "components")
        hung = large.join(smallest(large), "a")
        edges = _staged(hung.select("a", F.col("least").alias("b")).union(
            hung.where(F.col("b") != F.col("least")).select(
                F.col("b").alias("a"), F.col("least").alias("b"))).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("group"), F.col("b").alias("class"))
        before = now


def find_copies(texts: DataFrame, key: str = "doc_id", text: str = "text") -> Copies:
    """Group equal texts and link similar ones; ``key`` must be a whole number."""
    spark = texts.sparkSession
    ship_package(spark)
    source = texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    signed = _staged(_signatures(source), "signatures")
    groups = _staged(signed.groupBy("set_a", "set_b").agg(
        F.min("key").alias("group"), F.count_distinct("key").alias("copies"),
        F.min("signature").alias("signature")), "groups")
    members = signed.select("key", "set_a", "set_b").join(
        groups.select("set_a", "set_b", "group"), ["set_a", "set_b"]).select("key", "group")

    def likely(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(plausible(*(_rows(x, np.uint32, VALUES) for x in (left, right))))

    signature = groups.select("group", "signature")
    pairs, crowded = _candidates(signature)
    pairs = _staged(pairs, "candidates")
    near = _only(signature, _ends(pairs), "group")
    pairs = _staged(pairs.join(near.toDF("a", "left"), "a").join(near.toDF("b", "right"), "b")
                    .where(F.arrow_udf(likely, T.BooleanType())("left", "right"))
                    .select("a", "b"), "pairs")

    def read(column: pa.Array) -> pa.Array:
        hasher = WordHasher()
        return pa.array([s.tobytes() for _, _, data, offsets in chunks(column)
                         for s in run_sets(data, offsets, hasher)], pa.binary())

    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similar(*(np.frombuffer(x, np.uint64) for x in pair)) for pair in
                         zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.bool_())

    compared = _staged(_ends(pairs).union(crowded.select("group")).distinct(), "compared")
    sets = _staged(_only(source, compared, "key").select(
        F.col("key").alias("group"), F.arrow_udf(read, T.BinaryType())("text").alias("runs"))
        .groupBy("group").agg(F.min("runs").alias("runs")), "sets")
    links = _staged(pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
                    .where(F.arrow_udf(verify, T.BooleanType())("left", "right"))
                    .select("a", "b"), "links")
    known = connect(links)
    more = _staged(_joining_links(crowded, known, sets), "links")
    if not more.isEmpty():
        known = connect(known.select(F.col("class").alias("a"), F.col("group").alias("b"))
                        .union(more))
    return Copies(members, groups.select("group", "copies", "signature"), sets, known)


def classes(copies: Copies, key: str = "doc_id") -> DataFrame:
    """``key, class_id`` of every document with words; the id is the smallest key in the class."""
    return (copies.members.distinct().join(copies.classes, "group", "left")
            .select(F.col("key").alias(key), F.coalesce("class", "group").alias("class_id")))


def link_counts(copies: Copies, key: str = "doc_id") -> DataFrame:
    """``key, links``: how many other documents are similar to each one, equal ones included."""
    linked = copies.classes.union(copies.classes.select("class", "class").distinct())
    blocks = F.ceil(F.col("size") / BLOCK)
    sizes = linked.groupBy("class").agg(F.count("*").alias("size"))
    rows = (linked.join(sizes, "class").withColumn("own", F.pmod(F.xxhash64("group"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .join(copies.groups, "group").join(copies.sets, "group")
            .select("class", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), "own", "group", "copies",
                    "signature", "runs"))

    def count(block: pa.Table) -> pa.Table:
        group, n, own = (block.column(c).to_numpy() for c in ("group", "copies", "own"))
        low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
        signatures = _rows(block.column("signature"), np.uint32, VALUES)
        sets = [np.frombuffer(x, np.uint64) for x in block.column("runs").to_pylist()]
        total = np.zeros(len(group), np.int64)
        for i in np.flatnonzero(own == low):
            others = np.flatnonzero((own == high) & ((low != high) | (group > group[i])))
            near = others[plausible(np.broadcast_to(signatures[i], (len(others), VALUES)),
                                    signatures[others])]
            for j in near:
                if similar(sets[i], sets[j]):
                    total[i] += n[j]
                    total[j] += n[i]
        return pa.table({"group": group, "links": total})

    found = (rows.groupBy("class", "low", "high").applyInArrow(count, "group long, links long")
             .groupBy("group").agg(F.sum("links").alias("links")))
    return (copies.members.distinct().join(copies.groups.select("group", "copies"), "group")
            .join(found, "group", "left").select(
                F.col("key").alias(key),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
