"""The trie of conversation prefixes: which openings conversations share, and what that saves.

Training on conversations with a common opening computes that opening again and
again.  The trie has one node for each distinct sequence of first turns, with
the number of conversations below it and the text that sharing it would save.

It is built by halving depths.  A stretch of depths is cut in the middle, the
prefixes that end at the cut get names, and the trie above the cut and the
forests below it are built in the same way.  The cuts don't depend on the data:
depth ``m`` cuts the stretch that reaches ``s`` turns up and down from it, where
``s`` is the largest power of two that divides ``m``.  So all levels of the
recursion run side by side in the same few Spark stages, however long the
longest conversation is:

1.  The turns of every upper half, from ``m - s + 1`` to ``m``, are combined
    into one hash for each conversation.
2.  A prefix is a chain of such halves, one for each binary digit of its depth,
    so its name is the combination of their hashes.  Equal names are one node.
3.  The forest below a cut node sums up its own nodes.  The cut node then grafts
    that total on every node of the trie above it that leads to it.

A turn takes part in as many halves as its depth has digits.  No step gathers a
conversation, or the members of a node, in one place.

Names are 128-bit hashes.  Turns are ordered by their number, nulls first, and
turns of equal number by role and text.  A null role or text counts as empty.
Rows without a conversation id are left out.  Without conversations there are no
nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.operators.scan import Fold, running
from kelvin.session import ship_package, staged

# Ids of conversations that end at one node are hashed in portions of this range of ids.
IDS_AT_ONCE = 4096
_FIRST = -(1 << 63)


def number_turns(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                 text: str = "text", **scan) -> DataFrame:
    """``key, depth, role, text``: every conversation's turns, numbered from 1 without gaps."""
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key), F.coalesce(F.col(order).cast("long"), F.lit(_FIRST)).alias("_order"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))
    return running(rows, [key], ["_order", "role", "text"],
                   [Fold("depth", "count", F.lit(1))], **scan).drop("_order")


def _digits(n: Column) -> Column:
    """The places of the binary digits of ``n``, from 0."""
    return F.sequence(F.lit(0), F.length(F.bin(n)) - 1)


def _shifted(n: Column, places: Column, name: str) -> Column:
    return F.call_function(name, n, places)


def upper_halves(depth: Column, last: Column) -> Column:
    """The cuts, down to depth ``last``, whose upper half holds a turn at ``depth``."""
    def above(place: Column) -> Column:
        return _shifted(depth - 1, place, "shiftright")

    cuts = F.transform(F.filter(_digits(last), lambda p: above(p) % 2 == 0),
                       lambda p: _shifted(above(p) + 1, p, "shiftleft"))
    return F.filter(cuts, lambda cut: cut <= last)


def chain(depth: Column) -> Column:
    """The cuts whose upper halves add up to the first ``depth`` turns."""
    def above(place: Column) -> Column:
        return _shifted(depth, place, "shiftright")

    return F.transform(F.filter(_digits(depth), lambda p: above(p) % 2 == 1),
                       lambda p: _shifted(above(p), p, "shiftleft"))


def _name(a: Column | str, b: Column | str) -> Column:
    return F.struct(F.bit_xor(a).alias("a"), F.bit_xor(b).alias("b"))


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv, last, depth, bytes, name, parent`` of every prefix of every conversation.

    ``last`` is the conversation's number of turns.  The empty prefix is named (0, 0).
    """
    hashed = turns.select("conv", "depth", F.octet_length("text").cast("long").alias("bytes"),
                          F.xxhash64("depth", "role", "text").alias("a"),
                          F.xxhash64(F.lit("b"), "text", "role", "depth").alias("b"))
    hashed = staged(hashed, "turns")
    lengths = conversations.join(hashed.groupBy("conv").agg(F.max("depth").alias("last")),
                                 "conv", "left").select("conv", F.coalesce(
                                     "last", F.lit(0)).alias("last"))
    sized = hashed.join(lengths, "conv")
    halves = sized.select("conv", "a", "b", F.explode(upper_halves(
        F.col("depth"), F.col("last"))).alias("cut")).groupBy("conv", "cut").agg(
            F.bit_xor("a").alias("half_a"), F.bit_xor("b").alias("half_b"))
    named = (sized.withColumn("cut", F.explode(chain(F.col("depth")))).join(halves, ["conv", "cut"])
             .groupBy("conv", "last", "depth", "bytes", "a", "b")
             .agg(_name("half_a", "half_b").alias("name")))
    parent = F.struct(F.col("name.a").bitwiseXOR(F.col("a")).alias("a"),
                      F.col("name.b").bitwiseXOR(F.col("b")).alias("b"))
    none = F.lit(0).cast("long")
    roots = lengths.select("conv", "last", none.alias("depth"), none.alias("bytes"),
                           F.struct(none.alias("a"), none.alias("b")).alias("name"),
                           F.lit(None).cast("struct<a: long, b: long>").alias("parent"))
    return staged(named.select("conv", "last", "depth", "bytes", "name", parent.alias("parent"))
                  .union(roots), "prefixes")


def _nodes(prefixes: DataFrame) -> DataFrame:
    """``name, parent, conv, depth, n_convs, n_children, saved`` of every node, by itself."""
    nodes = prefixes.groupBy("name").agg(
        F.min("parent").alias("parent"), F.min("conv").alias("conv"),
        F.min("depth").alias("depth"), F.min("bytes").alias("bytes"),
        F.count("*").alias("n_convs"))
    nodes = staged(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("name")).agg(
        F.count("*").alias("n_children"))
    return staged(nodes.join(children, "name", "left").select(
        "name", "parent", "conv", "depth", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), "nodes")


def _below(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``name, leaves, saved``: totals over all nodes below each node, itself left out."""
    names = prefixes.select("conv", F.col("depth").alias("cut"), "name")
    above = F.concat(chain(F.col("depth") - 1), F.array(F.lit(0).cast("long")))
    forests = (nodes.where("depth > 0")
               .select("conv", (F.col("n_children") == 0).cast("long").alias("leaves"), "saved",
                       F.explode(above).alias("cut"))
               .join(names, ["conv", "cut"]).groupBy("name")
               .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
    depth = F.col("depth")
    reach = F.when(depth == 0, depth).otherwise(depth - depth.bitwiseAND(-depth) + 1)
    return (forests.join(nodes.select("name", "conv", "depth"), "name")
            .select("conv", "leaves", "saved", F.explode(F.sequence(reach, depth)).alias("cut"))
            .join(names, ["conv", "cut"]).groupBy("name")
            .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))


def _ends(prefixes: DataFrame) -> DataFrame:
    """``name, ends_sha256`` of the nodes where conversations end.

    Ids are joined to texts in portions first.  The hash then reads a node's
    portions one after the other, so it never holds all of them.
    """
    portions = (prefixes.where("depth = last")
                .groupBy("name", F.floor(F.col("conv") / IDS_AT_ONCE).alias("portion"))
                .agg(F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(name: tuple[int, int], value) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "a": pa.array([name[0]], pa.int64()), "b": pa.array([name[1]], pa.int64()),
                "ends_sha256": pa.array([value.hexdigest()])})

        open_name, value = None, None
        for batch in batches:
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) == open_name:
                    value.update(b",")
                else:
                    if value is not None:
                        yield row(open_name, value)
                    open_name, value = (a, b), hashlib.sha256()
                value.update(ids.encode())
        if value is not None:
            yield row(open_name, value)

    flat = portions.select("name.a", "name.b", "portion", "ids").repartition("a", "b")
    return flat.sortWithinPartitions("a", "b", "portion").drop("portion").mapInArrow(
        digest, "a long, b long, ends_sha256 string").select(
            F.struct("a", "b").alias("name"), "ends_sha256")


def build(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
          order: str = "turn", role: str = "role", text: str = "text", **scan) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``conversations`` lists the ids of all conversations, for those that have no
    turns; by default they are those of ``turns``.  Returns

    * ``conv_id``, the smallest conversation that begins in this way, and ``depth``, the
      number of turns: together they identify the node;
    * ``parent_conv_id``, the ``conv_id`` of the node one turn shorter (null for the root);
    * ``n_convs``, ``n_children`` and ``n_leaves``: conversations that begin in this way, nodes
      one turn longer, and nodes without children from here on;
    * ``saved_tokens``: UTF-8 bytes of text that need not be processed again if every node
      from here on is computed once;
    * ``ends_sha256``: hash of the ids of the conversations that end here.
    """
    ship_package(turns.sparkSession)
    ids = (turns if conversations is None else conversations).select(F.col(key).alias("conv"))
    numbered = number_turns(turns, key, order, role, text, **scan)
    prefixes = _prefixes(numbered.withColumnRenamed(key, "conv"),
                         ids.where("conv is not null").distinct())
    nodes = _nodes(prefixes)
    root = prefixes.agg(F.min("conv")).first()[0]
    # All nodes of depth 1 have the same parent, so they are not joined with it.
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv").alias("parent_conv"))
    deep = nodes.where("depth > 1").join(parents, "parent").select(*nodes.columns, "parent_conv")
    flat = nodes.where("depth <= 1").select("*", F.when(F.col("depth") == 1, F.lit(root)).alias(
        "parent_conv"))
    below = _below(nodes, prefixes).withColumnRenamed("saved", "saved_below")
    own_leaf = (F.col("n_children") == 0).cast("long")
    return deep.union(flat).join(below, "name", "left").join(_ends(prefixes), "name", "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"),
        "n_convs", "n_children",
        (own_leaf + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
