"""The conversation trie against a direct walk over all prefixes.

All turns are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from kelvin.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name string, depth string"


def walked(rows, extra=()):
    """Every node of the trie, found by listing each conversation's prefixes."""
    turns = collections.defaultdict(list)
    for key in extra:
        turns[key] = []
    for key, turn, role, text, *_ in rows:
        if key is not None:
            turns[key].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {key: tuple(t[2:] for t in sorted(own)) for key, own in turns.items()}
    members = collections.defaultdict(list)
    for key, own in sorted(whole.items()):
        for depth in range(len(own) + 1):
            members[own[:depth]].append(key)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    return {(inside[0], len(node)): (
        members[node[:-1]][0] if node else None, len(inside), children[node], leaves[node],
        saved[node], hashlib.sha256(",".join(
            str(k) for k in inside if len(whole[k]) == len(node)).encode()).hexdigest())
        for node, inside in members.items()}


def found(table):
    rows = table.collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                                  r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("buckets", [1, 5])
def test_trie_of_long_and_odd_conversations(spark, buckets):
    choose = random.Random(4)
    trunk = [("user", f"line {i % 7} é") for i in range(150)]
    rows = []
    for key in range(0, 120, 3):
        kept = choose.choice([0, 1, 2, 3, 31, 32, 33, 64, 100, 150])
        own = trunk[:kept] + [("assistant", f"own {choose.randrange(3)}")] * choose.randrange(4)
        rows += [(key, turn * 2, role, text, "x", "y") for turn, (role, text) in enumerate(own)]
    rows += [(7, None, None, "first", "", ""), (7, 1, "user", None, "", ""),
             (7, 1, "user", None, "", ""), (-5, 3, "user", "line 0 é", "", ""),
             (None, 1, "user", "of nobody", "", "")]
    choose.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(k,) for k in {r[0] for r in rows} | {500, 501, None}],
                                "conv_id long")
    assert found(prefix_trie.build(table, ids, buckets=buckets)) == walked(rows, [500, 501])


def test_many_conversations_of_one_turn_share_a_node(spark):
    rows = [(i, 0, "user", "the same opening", "", "") for i in range(10_000)]
    assert found(prefix_trie.build(spark.createDataFrame(rows, SCHEMA))) == walked(rows)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.build(spark.createDataFrame([], SCHEMA)).count() == 0


def test_halves_add_up_to_every_depth(spark):
    """Each depth is a chain of upper halves that cover its turns exactly once."""
    depths = spark.range(1, 70).select(
        F.col("id"), prefix_trie.upper_halves(F.col("id"), F.lit(69).cast("long")).alias("up"),
        prefix_trie.chain(F.col("id")).alias("chain")).collect()
    holds = {r.id: set(r.up) for r in depths}
    for r in depths:
        assert all(len(holds[turn] & set(r.chain)) == (turn <= r.id) for turn in holds)
