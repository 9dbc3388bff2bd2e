"""Ranked lexical search: the documents that match each item's terms best.

Every document is ranked for every item of a list, such as a benchmark, by a sum
over the item's terms: how rare the term is among all documents, times how often
the document holds it, damped by repetition and by the document's length.

The search walks two hierarchies at once.  Items are the leaves of one and
documents those of the other, and every node holds the highest value that each
term has below it.  The product of two nodes' maxima bounds all scores between
their leaves.  If it is below the weakest score that still counts for any of the
node's items, the whole batch of pairs is left out, which loses nothing.

1.  One pass over the texts finds the items' terms in every document.
2.  Counts over all documents give the terms' weights.
3.  Each task builds hierarchies over portions of its documents and keeps the best
    few for each item.  A window merges the lists of all tasks.

Items are sent to the executors in portions of at most ``ITEMS_AT_ONCE``, so what
is broadcast stays bounded.  Terms are runs of letters and digits (any character
beyond ASCII counts as one), with A-Z lower-cased, and are compared by 64-bit
hashes.  Null and empty texts have no terms: such documents match nothing and are
not counted, and such items have no results.  Item rows that share an id are one
item with the terms of all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.llm.text_arrays import WordHasher, chunks
from kelvin.session import ship_package, staged

ITEMS_AT_ONCE = 20_000
LEAF = 32
FAN_OUT = 8
PORTION = LEAF * FAN_OUT * FAN_OUT
# Values held for a portion of documents: fewer documents are taken at once if items have many terms.
CELLS = 16_000_000
MOST_IMPACT = 1_000_000

_BYTES = np.arange(256, dtype=np.uint8)
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# Every byte that is not part of a term becomes a space.
_TERMS_ONLY = np.where(_IN_TERM, _BYTES, np.uint8(32))


def term_hashes(column: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, int, np.ndarray,
                                                                      np.ndarray]]:
    """Runs of rows: first row, end row, hashes of their terms, each row's first term."""
    for first, end, data, offsets in chunks(column):
        yield first, end, *hasher(_TERMS_ONLY[data], offsets)


def read_items(items: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, the sorted hashes of all their terms, and pairs (item, term) by position."""
    table = items.toArrow().combine_chunks()
    texts = table.column(1).combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.array([], pa.string())
    ids = table.column(0).to_numpy()
    found = [(first + np.repeat(np.arange(end - first), np.diff(begins)), hashes)
             for first, end, hashes, begins in term_hashes(texts, WordHasher())]
    row, hashes = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.uint64)])
                   for i in (0, 1))
    known, item = np.unique(ids, return_inverse=True)
    terms, term = np.unique(hashes, return_inverse=True)
    pairs = np.unique(np.stack([item[row.astype(np.int64)], term]), axis=1)
    return known, terms, pairs[0], pairs[1]


def _matches(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """``key, n, terms, counts`` of every document with terms: its length and the known ones."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, terms = WordHasher(), shared.value
        for batch in batches:
            for first, end, hashes, begins in term_hashes(batch.column(1), hasher):
                row = np.repeat(np.arange(end - first), np.diff(begins))
                at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                hit = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
                pair, counts = np.unique(row[hit] * len(terms) + at[hit], return_counts=True)
                row, term = np.divmod(pair, max(len(terms), 1))
                ends = np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32)
                n = np.diff(begins)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(n),
                     pa.ListArray.from_arrays(ends, term.astype(np.int32)),
                     pa.ListArray.from_arrays(ends, counts.astype(np.int32))],
                    ["key", "n", "terms", "counts"]).filter(pa.array(n > 0))

    return texts.mapInArrow(run, "key long, n long, terms array<int>, counts array<int>")


def _document_counts(matches: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    found = matches.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n")).toArrow()
    out = np.zeros(terms, np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


def item_tree(item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> tuple:
    """The hierarchy of items as nested tuples ``(items, terms, weights, children)``.

    A leaf's ``weights`` has a row for each item, another node's one row of maxima.
    Items are split by whether they hold the term that divides them most evenly,
    so that items that share terms lie together.
    """
    own = np.unique(item)
    # Whole numbers up to 2^53 are exact in floating point, which multiplies faster.
    exact = np.int64 if weight.sum() * MOST_IMPACT >= 1 << 53 else np.float64
    if len(own) <= LEAF // 2:
        terms, column = np.unique(term, return_inverse=True)
        weights = np.zeros((len(own), len(terms)), exact)
        weights[np.searchsorted(own, item), column] = weight[term]
        return own, terms, weights, ()
    held = np.bincount(term)
    divider = np.abs(held - len(own) / 2).argmin()
    left = np.isin(own, item[term == divider])
    if not len(own) <= 8 * left.sum() <= 7 * len(own):
        left = np.arange(len(own)) < len(own) // 2
    inside = np.isin(item, own[left])
    terms = np.flatnonzero(held)
    return own, terms, weight[terms][None].astype(exact), tuple(
        item_tree(item[part], term[part], weight) for part in (inside, ~inside))


class Best:
    """The best documents of each item so far; equal scores go by the smaller id."""

    def __init__(self, items: int, k: int):
        self.ids = np.full((items, k), np.iinfo(np.int64).max)
        self.scores = np.zeros((items, k), np.int64)

    def add(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each item and a column for each id."""
        for row, item in enumerate(items):
            # A score of 0 never counts, and one equal to the weakest may win by its id.
            near = scores[row] >= max(self.scores[item, -1], 1)
            if near.any():
                all_ids = np.concatenate([self.ids[item], ids[near]])
                all_scores = np.concatenate([self.scores[item], scores[row, near]])
                order = np.lexsort((all_ids, -all_scores))[:self.ids.shape[1]]
                self.ids[item], self.scores[item] = all_ids[order], all_scores[order]


def _products(impacts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return impacts.astype(weights.dtype) @ weights


def _maxima(values: np.ndarray, size: int) -> np.ndarray:
    """Column maxima of every ``size`` rows."""
    return np.maximum.reduceat(values, np.arange(0, len(values), size))


def search(ids: np.ndarray, impacts: np.ndarray, items: tuple, best: Best) -> None:
    """Add a portion of documents to ``best``; ``impacts`` has a row for each document."""
    leaves = _maxima(impacts, LEAF)
    levels = [_maxima(leaves, FAN_OUT), leaves]

    # A stack, as a function that calls itself would keep the portion in memory for long.
    waiting = [(items, 0, np.arange(len(levels[0])))]
    while waiting:
        node, level, nodes = waiting.pop()
        own, terms, weights, children = node
        highest = weights.max(axis=0)
        bounds = _products(levels[level][np.ix_(nodes, terms)], highest)
        near = bounds >= max(best.scores[own, -1].min(), 1)
        # The most promising documents first, so that the weakest scores rise early.
        nodes = nodes[near][np.argsort(-bounds[near])]
        if not len(nodes):
            continue
        if level == 0:
            inside = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            waiting.append((node, 1, inside[inside < len(leaves)]))
        elif children:
            waiting += [(child, level, nodes) for child in reversed(children)]
        else:
            for leaf in nodes:
                # The weakest scores may have risen since the leaf was chosen.
                if _products(levels[1][leaf, terms], highest) >= best.scores[own, -1].min():
                    rows = slice(leaf * LEAF, (leaf + 1) * LEAF)
                    scores = _products(impacts[rows, terms], weights.T)
                    best.add(own, ids[rows], scores.T.astype(np.int64))


def impact(counts: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term adds for each unit of its weight, in whole numbers.

    It grows with the term's count in the document, ever more slowly, and falls
    with the document's length compared with the average.
    """
    damping = 50 + (50 * lengths * documents) // terms
    return (1_000_000_000 * counts) // (1000 * counts + 20 * damping)


def rank(documents: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id",
         text: str = "text", item_key: str = "item_id", item_text: str = "text",
         items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item_id, rank, doc_id, score``.

    Ids are whole numbers.  Documents that share no term with the item are left
    out, and so are documents and items without an id.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    items = items.where(F.col(item_key).isNotNull()).select(
        F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text"))
    parts = max(1, -(-items.count() // items_at_once))
    out = None
    for part in range(parts):
        found = _rank_part(texts, items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part), k)
        out = found if out is None else out.union(found)
    return out.withColumnsRenamed({"id": item_key, "key": key})


def _rank_part(texts: DataFrame, items: DataFrame, k: int) -> DataFrame:
    ids, hashes, item, term = read_items(items)
    matches = staged(_matches(texts, hashes), "matches")
    documents, total = matches.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = _document_counts(matches, len(hashes))
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                       for df in held.tolist()], np.int64)
    tree = item_tree(item, term, weight) if len(item) else None
    shared = texts.sparkSession.sparkContext.broadcast((ids, tree))
    terms = len(hashes)
    portion = max(LEAF, min(PORTION, CELLS // max(terms, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tree = shared.value
        best = Best(len(ids), k)
        for batch in batches:
            if tree is None:
                continue
            for first in range(0, len(batch), portion):
                part = batch.slice(first, portion)
                keys, n = (part.column(i).to_numpy() for i in (0, 1))
                sizes = np.diff(part.column(2).offsets.to_numpy())
                row = np.repeat(np.arange(len(part)), sizes)
                column, counts = (part.column(i).flatten().to_numpy() for i in (2, 3))
                impacts = np.zeros((len(part), terms), np.float32)
                impacts[row, column] = impact(counts.astype(np.int64), n[row], documents, total)
                # Documents with the same strongest term share many others.
                alike = np.argsort(impacts.argmax(axis=1), kind="stable")
                impacts = impacts[alike]
                search(keys[alike], impacts, tree, best)
                del impacts  # before the next portion needs as much
        real = best.scores.ravel() > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, k)[real]), pa.array(best.ids.ravel()[real]),
             pa.array(best.scores.ravel()[real])], ["id", "key", "score"])

    order = Window.partitionBy("id").orderBy(F.desc("score"), "key")
    return (matches.mapInArrow(run, "id long, key long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("id", "rank", "key", "score"))
