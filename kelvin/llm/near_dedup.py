"""Near-duplicate removal: one document stays of every group linked by similar word runs.

Two documents are linked if their sets of three-word runs have a Jaccard
similarity of 0.85 or more.

1.  One hash of every run serves as a whole MinHash signature: it picks a bin, and
    every bin keeps its smallest value.  An empty bin takes the value of the first
    filled one in an order of its own, so signatures of short texts agree as often
    as those of long ones.
2.  Bins are cut into bands.  Documents that agree on a band share a bucket.
    Documents with equal sets count as one, so copies add nothing here.
3.  A bucket is a star: every member is a candidate for the smallest one only.  Large
    buckets have a star for each part of their members, and one that joins the
    centres.  So there are never more candidates than members, and no task holds a
    whole bucket.
4.  Candidates are confirmed on their full sets, and links joined into components.
5.  Two members can be similar without being similar to their centre.  So the members
    outside a bucket's largest component are compared, in blocks, with all members of
    other components.  A block returns only links that join components, so here too
    the links are never more than the members.

A pair at the threshold shares a bucket with a probability of 0.9999997.  Texts of
one or two words have one run of all their words.  Documents without words, null
texts included, are linked with nothing.  Rows that repeat an id are documents of
their own, with a row each in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelvin.llm.near_copies import connect
from kelvin.llm.text_arrays import WordHasher, chunks, mix, runs
from kelvin.session import ship_package, staged

RUN = 3
PERCENT = 85
BANDS = 32
ROWS = 6
BINS = BANDS * ROWS
STARS = 16
BLOCK = 256
SENT_ROWS = 200_000

# Row i is the order in which bin i asks the others for a value; it asks itself first.
_ORDER = mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS)
np.fill_diagonal(_ORDER, 0)



def signature(runs_of_text: np.ndarray) -> np.ndarray:
    """The values of all bins for a sorted set of hashed runs, which must not be empty."""
    places = ((runs_of_text >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    # The set is sorted, so places are too, and a bin's first run is its smallest.
    filled, first = np.unique(places, return_index=True)
    giver = _ORDER[:, filled].argmin(axis=1)
    return runs_of_text[first][giver]


def buckets(signatures: np.ndarray) -> np.ndarray:
    """One key for every band of each signature."""
    bands = signatures.reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(ROWS):
        key = mix(key * np.uint64(31) + bands[:, :, i])
    return key


def similar(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold."""
    small, large = sorted((left, right), key=len)
    if 100 * len(small) < PERCENT * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    both = int((large[at] == small).sum())
    return 100 * both >= PERCENT * (len(left) + len(right) - both)


def _text_sets(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray]]:
    """Row and set of every text in the second column."""
    for first, _, data, offsets in chunks(batch.column(1)):
        hashes, begins = runs(*hasher(data, offsets), RUN)
        for i in range(len(begins) - 1):
            yield first + i, np.unique(hashes[begins[i]:begins[i + 1]])


def _set_name(values: np.ndarray) -> tuple[int, int]:
    """Two sums that identify a set."""
    return tuple(int(mix(values + np.uint64(i)).sum(dtype=np.uint64).view(np.int64))
                 for i in (1, 2))


def _signed(texts: DataFrame) -> DataFrame:
    """``key, n_shingles, set_a, set_b, buckets`` of every document, without buckets if empty."""
    kind = texts.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [values for _, values in _text_sets(batch, hasher)]
            names = np.array([_set_name(values) for values in sets], np.int64).reshape(-1, 2)
            filled = np.array([len(values) > 0 for values in sets], bool)
            keys = buckets(np.array([signature(v) for v in sets if len(v)],
                                    np.uint64).reshape(-1, BINS))
            ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(v) for v in sets], pa.int64()),
                 pa.array(names[:, 0]), pa.array(names[:, 1]),
                 pa.ListArray.from_arrays(ends, keys.ravel().view(np.int64))],
                ["key", "n_shingles", "set_a", "set_b", "buckets"])

    return texts.mapInArrow(run, f"key {kind}, n_shingles long, set_a long, set_b long, "
                                 "buckets array<long>")


def _sent_if_few(buckets: DataFrame) -> DataFrame:
    """A short table (at most 8 MB) goes to every executor, so that no bucket is gathered."""
    return F.broadcast(buckets) if buckets.count() <= SENT_ROWS else buckets


def _stars(placed: DataFrame) -> DataFrame:
    """Candidate pairs ``a < b``: members of a bucket with a centre, and centres with theirs."""
    part = F.pmod(F.xxhash64("node"), F.lit(STARS))
    near = placed.withColumn("a", F.min("node").over(Window.partitionBy("bucket", part)))
    centres = near.where("node = a").select("bucket", "node").withColumn(
        "a", F.min("node").over(Window.partitionBy("bucket")))
    return (near.select("a", F.col("node").alias("b")).union(
        centres.select("a", F.col("node").alias("b"))).where("a < b").distinct())


def _sets(texts: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, runs``: the full sets of the given nodes, each read from one of its documents."""
    wanted = groups.join(nodes, "node", "left_semi").select("key", "set_a", "set_b", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            names = list(zip(*(batch.column(i).to_pylist() for i in (2, 3)), strict=True))
            # Another text under the same id has another set.
            kept = [(row, values.tobytes()) for row, values in _text_sets(batch, hasher)
                    if _set_name(values) == names[row]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(4).take(pa.array([row for row, _ in kept], pa.int64())),
                 pa.array([values for _, values in kept], pa.binary())], ["node", "runs"])

    same = texts["key"].eqNullSafe(wanted["key"])
    return (texts.join(wanted, same).select(texts["key"], "text", "set_a", "set_b", "node")
            .mapInArrow(run, "node long, runs binary").groupBy("node")
            .agg(F.min("runs").alias("runs")))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    def check(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similar(*(np.frombuffer(x, np.uint64) for x in pair)) for pair in
                         zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.bool_())

    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .where(F.arrow_udf(check, T.BooleanType())("left", "right")).select("a", "b"))


def _joining_links(groups: DataFrame, known: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of one bucket that are in different components so far.

    Buckets of two were compared in full.  Elsewhere, members outside the
    largest component fill the first blocks and the others the rest; each of the
    first blocks meets every block.
    """
    rows = groups.join(known.toDF("node", "class"), "node", "left").select(
        "node", F.coalesce("class", "node").alias("class"), F.explode("buckets").alias("bucket"))
    several = staged(rows.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("size > 2 and low < high").select("bucket"), "mixed-buckets")
    rows = staged(rows.join(_sent_if_few(several), "bucket"), "mixed-members")
    mixed = staged(
        rows.groupBy("bucket", "class").agg(F.count("*").alias("n")).groupBy("bucket")
        .agg(F.sum("n").alias("size"), F.max(F.struct("n", "class")).alias("main"))
        .select("bucket", F.col("main.class").alias("main"),
                F.ceil((F.col("size") - F.col("main.n")) / BLOCK).alias("first"),
                F.ceil(F.col("main.n") / BLOCK).alias("rest")), "mixed-buckets")
    outside, place = F.col("class") != F.col("main"), F.xxhash64("node")
    own = F.when(outside, F.pmod(place, "first")).otherwise(F.col("first") + F.pmod(place, "rest"))
    last = F.col("first") - 1 + F.when(outside, F.col("rest")).otherwise(0)
    blocks = (rows.join(_sent_if_few(mixed), "bucket").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
              .join(sets, "node")
              .select("bucket", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), "own", "node", "class", "runs"))

    def link(block: pa.Table) -> pa.Table:
        nodes, classes, own = (block.column(c).to_numpy() for c in ("node", "class", "own"))
        low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
        sets = [np.frombuffer(x, np.uint64) for x in block.column("runs").to_pylist()]
        sizes, classes, links = np.array([len(s) for s in sets]), classes.copy(), []
        for i in np.flatnonzero(own == low):
            near = ((own == high) & (classes != classes[i])
                    & (100 * np.minimum(sizes, sizes[i]) >= PERCENT * np.maximum(sizes, sizes[i])))
            for j in np.flatnonzero(near):
                if classes[i] != classes[j] and similar(sets[i], sets[j]):
                    classes[classes == classes[j]] = classes[i]
                    links.append((nodes[i], nodes[j]))
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ends.min(axis=1), "b": ends.max(axis=1)})

    return blocks.groupBy("bucket", "low", "high").applyInArrow(link, "a long, b long").distinct()


def deduplicate(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id, kept`` of every document.

    ``component_id`` is the smallest key among the documents that links lead to,
    the document itself included.  The document with that key is the one kept.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = staged(_signed(texts), "signatures")
    groups = staged(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("key").alias("key"), F.min("buckets").alias("buckets")).withColumn(
            "node", F.monotonically_increasing_id()), "groups")
    placed = groups.select("node", F.explode("buckets").alias("bucket"))
    pairs = staged(_stars(placed), "candidates")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = staged(_sets(texts, groups.drop("buckets"), ends), "sets")
    links = staged(_confirmed(pairs, sets), "links")
    known = connect(links)
    more = staged(_joining_links(groups, known, sets), "links")
    if not more.isEmpty():
        known = connect(links.union(more))
    linked = groups.select("set_a", "set_b", "node", "key").join(
        known.toDF("node", "class"), "node", "left").withColumn(
            "class", F.coalesce("class", "node"))
    smallest = linked.groupBy("class").agg(F.min("key").alias("component_id"))
    components = linked.join(smallest, "class").select("set_a", "set_b", "component_id")
    alone = signed.where("n_shingles = 0").withColumn("component_id", F.col("key"))
    columns = ["key", "n_shingles", "component_id"]
    return (signed.where("n_shingles > 0").join(components, ["set_a", "set_b"]).select(columns)
            .union(alone.select(columns))
            .select(F.col("key").alias(key), "n_shingles", "component_id",
                    F.col("key").eqNullSafe(F.col("component_id")).alias("kept")))
