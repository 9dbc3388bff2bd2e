"""Ranked search against a direct computation of every score.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import gc
import math
import random
import re
import weakref

import numpy as np
import pytest

from kelvin.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank string"


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(texts: dict, items: dict, k: int) -> list[tuple]:
    found = {key: collections.Counter(terms_of(t)) for key, t in texts.items() if terms_of(t)}
    documents, total = len(found), sum(sum(c.values()) for c in found.values())
    held = collections.Counter(term for counts in found.values() for term in counts)
    out = []
    for item, text in items.items():
        scores = []
        for key, counts in found.items():
            m = 50 + 50 * sum(counts.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(terms_of(text)) if counts[t])
            scores += [(-score, key)] if score > 0 else []
        out += [(item, place, key, -score) for place, (score, key) in
                enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def random_text(choose: random.Random, size: int) -> str:
    gaps = [" ", "-", ". ", "\n", "_", "'"]
    return "".join(f"{choose.choice('TtéÉ漢')}{int(choose.paretovariate(0.6)) % 3000}"
                   + choose.choice(gaps) for _ in range(size))


@pytest.mark.parametrize("items_at_once", [1000, 20])
def test_ranks_match_direct_scores(spark, items_at_once):
    choose = random.Random(8)
    texts = {i: random_text(choose, choose.choice([1, 5, 40, 200])) for i in range(3000)}
    texts |= {i: "the same text t1 t2" for i in range(4000, 4100)}  # ties
    texts |= {5000: None, 5001: "", 5002: "!? --", 5003: random_text(choose, 50_000)}
    items = {i: random_text(choose, 25) for i in range(60)}
    items |= {90: None, 91: "", 92: "unseenterm", 93: "SAME text"}
    documents = spark.createDataFrame([(k, t, "s", "r") for k, t in texts.items()], SCHEMA)
    table = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = ranked_search.rank(documents.repartition(3), table, k=7, items_at_once=items_at_once)
    assert sorted(map(tuple, found.collect())) == ranked(texts, items, 7)


def test_item_rows_of_one_id_are_one_item(spark):
    documents = spark.createDataFrame([(1, "a b", "", ""), (2, "b c c", "", ""), (None, "a", "", "")],
                                      SCHEMA)
    items = spark.createDataFrame([(5, "a"), (5, "c"), (None, "b")], "item_id long, text string")
    assert sorted(map(tuple, ranked_search.rank(documents, items).collect())) == ranked(
        {1: "a b", 2: "b c c"}, {5: "a c"}, 50)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    documents = spark.createDataFrame([(1, "a", "", "")], SCHEMA)
    assert ranked_search.rank(none, items).count() == 0
    assert ranked_search.rank(documents, items.where("item_id = 2")).count() == 0


def test_a_searched_portion_is_freed_at_once():
    items = ranked_search.item_tree(np.arange(100), np.arange(100) % 7, np.full(7, 5))
    best = ranked_search.Best(100, 3)
    impacts = np.ones((500, 7), np.float32)
    portion = weakref.ref(impacts)
    gc.disable()
    try:
        ranked_search.search(np.arange(500), impacts, items, best)
        del impacts
        assert portion() is None
    finally:
        gc.enable()
    assert best.ids.tolist() == [[0, 1, 2]] * 100
