"""Even shards by a histogram sort.

Rows are ordered by a key in which equal texts are neighbours.  To find where a
shard must end, the job counts the exact bytes and rows below candidate key
boundaries over all partitions, and refines the candidates around each target
until a boundary meets the tolerance.  Only then do rows move, once.

The key is 62 bits: 40 from the group (equal texts) and 22 from the row.  A
boundary between two groups is taken if it is near enough to its target;
otherwise the group is cut between rows, so a group that holds a third of all
rows is spread over several shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kelvin.session import run_dir, ship_package

KEY_BITS = 62
GROUP_BITS = 40
COUNTED_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class Splitters:
    """Boundaries: a range holds the keys from ``keys[i]`` up to the next boundary."""

    keys: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray


def group_key(group: Column, row: Column) -> Column:
    """The sort key: rows of a group are neighbours, in an order of their own."""
    high = F.shiftrightunsigned(F.xxhash64(group), 64 - GROUP_BITS)
    low = F.shiftrightunsigned(F.xxhash64(row, F.lit(1)), 64 - (KEY_BITS - GROUP_BITS))
    return F.shiftleft(high, KEY_BITS - GROUP_BITS).bitwiseOR(low)


def find_splitters(keyed: DataFrame, n_ranges: int, tolerance: float) -> Splitters:
    """Boundaries that cut ``keyed`` (key, size) into ranges of nearly equal bytes.

    Each round counts bytes and rows between neighbouring candidates inside the
    intervals that still hold a target, in one aggregation of bounded size.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    targets = np.arange(1, n_ranges) * (total / n_ranges)
    slack = tolerance * total / n_ranges
    best = np.full((n_ranges - 1, 3), np.inf)
    # Per target: the prefix of the interval that holds it, and bytes and rows below it.
    inside = np.zeros((n_ranges - 1, 3), np.int64)
    waiting = np.arange(n_ranges - 1)
    shift = KEY_BITS
    while len(waiting) and shift and total:
        prefixes = np.unique(inside[waiting, 0])
        bits = min(shift, max(1, int(np.log2(COUNTED_AT_ONCE / len(prefixes)))))
        rows = keyed
        if shift < KEY_BITS:
            wanted = keyed.sparkSession.createDataFrame(
                pa.table({"prefix": pa.array(prefixes)}))
            rows = keyed.join(F.broadcast(wanted),
                              F.shiftright("key", shift) == F.col("prefix"), "left_semi")
        shift -= bits
        found = (rows.groupBy(F.shiftright("key", shift).alias("cell"))
                 .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
                 .toArrow().sort_by("cell"))
        cells, sizes, counts = (found.column(c).to_numpy() for c in ("cell", "size", "n"))
        owner = cells >> bits
        for i in waiting:
            first, end = np.searchsorted(owner, [inside[i, 0], inside[i, 0] + 1])
            below = inside[i, 1] + np.concatenate([[0], np.cumsum(sizes[first:end])])
            rows_below = inside[i, 2] + np.concatenate([[0], np.cumsum(counts[first:end])])
            near = int(np.argmin(np.abs(below - targets[i])))
            if abs(below[near] - targets[i]) < abs(best[i, 1] - targets[i]):
                at = cells[first + near] if first + near < end else cells[end - 1] + 1
                best[i] = int(at) << shift, below[near], rows_below[near]
            hold = min(max(int(np.searchsorted(below, targets[i], side="right")) - 1, 0),
                       end - first - 1)
            inside[i] = cells[first + hold], below[hold], rows_below[hold]
        waiting = waiting[np.abs(best[waiting, 1] - targets[waiting]) > slack]
    best[np.isinf(best)] = 0
    best = np.maximum.accumulate(np.vstack([np.zeros((1, 3)), best]), axis=0)
    return Splitters(*(best[:, i].astype(np.int64) for i in range(3)))


def shard_by_bytes(rows: DataFrame, n_shards: int, size: Column, group: Column, row: Column,
                   tolerance: float = 0.005, rows_per_range: int = 4_000_000) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot``, a row's place in its shard from 0.

    ``size`` is a row's bytes, ``group`` says which rows should stay together
    and ``row`` tells rows of a group apart.  A shard is sorted in ranges of
    about ``rows_per_range`` rows, so no task holds a whole shard.  Rows that
    are equal in every column share a key and stay together.  Columns named
    ``shard`` or ``slot`` are replaced.  The rows are first written to the
    shared folder, so that all rounds read the same keys.
    """
    spark = rows.sparkSession
    ship_package(spark)
    staged = run_dir(spark, "shards")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    rows.select(*(F.col(c) for c in kept), group_key(group, row).alias("_key"),
                size.cast("long").alias("_size")).write.mode("append").parquet(staged)
    staged_rows = spark.read.parquet(staged)
    keyed = staged_rows.select(F.col("_key").alias("key"), F.col("_size").alias("size"))
    per_shard = max(1, -(-staged_rows.count() // (n_shards * rows_per_range)))
    found = find_splitters(keyed, n_shards * per_shard, tolerance)
    bounds = spark.sparkContext.broadcast(found)
    # Rows of a shard that lie in earlier ranges.
    ahead = found.rows_below - np.repeat(found.rows_below[::per_shard], per_shard)

    def locate(keys: pa.Array) -> pa.Array:
        edges = bounds.value.keys
        at = np.searchsorted(edges, keys.to_numpy(zero_copy_only=False), side="right") - 1
        return pa.StructArray.from_arrays([pa.array(at), pa.array(ahead[at])],
                                          ["part", "ahead"])

    kind = T.StructType([T.StructField("part", T.LongType()),
                         T.StructField("ahead", T.LongType())])
    order = Window.partitionBy("_at.part").orderBy("_key", *(
        F.col(c) for c in kept if isinstance(staged_rows.schema[c].dataType, T.LongType)))
    return (staged_rows.withColumn("_at", F.arrow_udf(locate, kind)("_key"))
            .select(*kept, (F.col("_at.part") / per_shard).cast("int").alias("shard"),
                    (F.row_number().over(order) - 1 + F.col("_at.ahead")).alias("slot")))
