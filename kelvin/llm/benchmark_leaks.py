"""Benchmark passages in documents, found by edit distance over words.

A passage counts as leaked if it can be turned into the benchmark item by
changing, adding or dropping at most a fifth of the item's words.

Documents are compared in windows of an item's size.  The CGK random walk
embeds a window so that few edits become few differing places: it reads the
window from the left and, at every step, a random bit that depends on the step
and the word decides whether to move on.  Sampled places of the embedding are
the keys of a locality-sensitive hash; several walks with several samples each
reach the wanted recall.  Windows that share a key with an item are verified
by their exact edit distance.

Windows are placed where they can match at all.  An edit breaks at most three
of an item's runs of three words, so a passage within the allowed edits keeps
all the others, nearly in line; a window starts where such runs put it.

An item of fewer than ``EDITED_WORDS`` words says too little to be told from chance
if it is changed, so it is searched for as it is.
Words are runs of bytes other than white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.text_arrays import CHUNK_BYTES, WordHasher, chunks, mix, runs
from kelvin.session import ship_package

EDITED_WORDS = 8
EDIT_SHARE = 0.2
RUN = 3
WALKS = 8
SAMPLES = 12
PLACES = 2
MAP_BITS = 24


def allowed_edits(n_words: np.ndarray) -> np.ndarray:
    return (np.asarray(n_words) * EDIT_SHARE).astype(np.int64)


def embed(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray,
          walk: int) -> np.ndarray:
    """Sampled places of the walk's embedding, hashed to one key per sample.

    Rows are windows of ``sizes`` words from ``starts``; past ``ends`` there is
    only padding.  A window of ``n`` words is embedded into ``3 n`` places, of
    which the same share is sampled whatever its size.
    """
    steps = 3 * int(sizes.max(initial=0))
    places = np.random.default_rng(walk).random((SAMPLES, PLACES))
    coins = mix(np.arange(1, steps + 1, dtype=np.uint64) + np.uint64(walk << 32)) | np.uint64(1)
    # The step at which each sampled place of each window is due, in order of the steps.
    due = (places.reshape(-1, 1) * (3 * sizes)).astype(np.int64).ravel()
    order = np.argsort(due, kind="stable")
    bounds = np.searchsorted(due[order], np.arange(steps + 1))
    sampled = np.zeros(len(due), np.uint64)
    limit = np.minimum(ends, starts + sizes)
    padded = np.append(words, np.uint64(0))
    at = starts
    for step in range(steps):
        word = padded[np.where(at < limit, at, -1)]
        now = order[bounds[step]:bounds[step + 1]]
        sampled[now] = word[now % len(starts)]
        at = at + (word * coins[step] >> np.uint64(63)).astype(np.int64)
    keys = np.full((SAMPLES, len(starts)), walk + 1, np.uint64)
    for place in sampled.reshape(SAMPLES, PLACES, -1).transpose(1, 0, 2):
        keys = mix(keys * np.uint64(31) + place)
    return mix(keys + np.arange(SAMPLES, dtype=np.uint64)[:, None] * np.uint64(1 << 40)
               + sizes.astype(np.uint64))


def passage_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn some passage of ``text`` into ``item``, and its end."""
    row = np.zeros(len(text) + 1, np.int64)
    along = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        # Words added to the passage: the cheapest start further left plus one for each.
        row = np.minimum.accumulate(new - along) + along
    return int(row.min()), int(row.argmin())


@dataclass(frozen=True)
class Items:
    """Benchmark items with their runs of three words and their hash keys, ready to search."""

    ids: np.ndarray
    words: np.ndarray
    firsts: np.ndarray
    run_map: np.ndarray
    run_keys: np.ndarray
    run_items: np.ndarray
    run_places: np.ndarray
    keys: np.ndarray
    key_items: np.ndarray
    short: tuple[tuple[int, np.ndarray, np.ndarray], ...]

    @classmethod
    def build(cls, ids: np.ndarray, texts: pa.Array, least_words: int = 1) -> Items:
        hasher = WordHasher()
        parts = [hasher(data, offsets) for _, _, data, offsets in chunks(texts)]
        found = [words[f[i]:f[i + 1]] for words, f in parts for i in range(len(f) - 1)]
        kept = [i for i, words in enumerate(found) if len(words) >= EDITED_WORDS]
        sizes = np.array([len(found[i]) for i in kept], np.int64)
        firsts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        words = np.concatenate([found[i] for i in kept] or [np.zeros(0, np.uint64)])
        three, begins = runs(words, firsts, RUN)
        owner = np.repeat(np.arange(len(kept)), np.diff(begins))
        order = np.argsort(three, kind="stable")
        known = np.zeros(1 << MAP_BITS, bool)
        known[three >> np.uint64(64 - MAP_BITS)] = True
        keys = np.concatenate([embed(words, firsts[:-1], firsts[1:], sizes, w)
                               for w in range(WALKS)]).ravel()
        by_key = np.argsort(keys, kind="stable")
        # Short items by their number of words: hashes of the whole item, and where its id is.
        short, all_ids = [], [ids[kept]]
        for size in range(max(least_words, 1), EDITED_WORDS):
            own = [i for i, item in enumerate(found) if len(item) == size]
            if own:
                whole, _ = runs(np.concatenate([found[i] for i in own]),
                                np.arange(len(own) + 1) * size, size)
                sort = np.argsort(whole, kind="stable")
                short.append((size, whole[sort], sort + sum(map(len, all_ids))))
                all_ids.append(ids[own])
        return cls(np.concatenate(all_ids), words, firsts, known, three[order], owner[order],
                   (np.arange(len(three)) - begins[owner])[order], keys[by_key],
                   np.tile(np.arange(len(kept)), WALKS * SAMPLES)[by_key], tuple(short))


def _matches(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``keys``, place in sorted ``table``) of equal keys."""
    left, right = (np.searchsorted(table, keys, side=s) for s in ("left", "right"))
    n = right - left
    first = np.repeat(np.cumsum(n) - n, n)
    return np.repeat(np.arange(len(keys)), n), np.arange(len(first)) - first + np.repeat(left, n)


def search_short(words: np.ndarray, firsts: np.ndarray, items: Items) -> list[tuple]:
    """The first exact copy of each short item in each text, as ``search`` returns them."""
    out = []
    for size, keys, owners in items.short:
        hashes, begins = runs(words, firsts, size)
        hit, entry = _matches(hashes, keys)
        text = np.searchsorted(begins, hit, side="right") - 1
        pairs, first = np.unique(np.stack([text, owners[entry]]), axis=1, return_index=True)
        out += [(t, i, place, size, 0) for t, i, place in
                zip(*pairs.tolist(), (hit - begins[text])[first].tolist(), strict=True)]
    return out


def search(words: np.ndarray, firsts: np.ndarray, items: Items) -> list[tuple]:
    """Leaks in a chunk of texts: ``(text, item, first word, words, edits)``, best per pair."""
    three, begins = runs(words, firsts, RUN)
    near = np.flatnonzero(items.run_map[three >> np.uint64(64 - MAP_BITS)])
    hit, entry = _matches(three[near], items.run_keys)
    if not len(hit):
        return []
    text = np.searchsorted(begins, near[hit], side="right") - 1
    item = items.run_items[entry]
    start = near[hit] - begins[text] + firsts[text] - items.run_places[entry]
    text, item, start = np.unique(np.stack([text, item, start, items.run_places[entry]]),
                                  axis=1)[:3]
    size = np.diff(items.firsts)[item]
    # Enough intact runs whose starts lie no further apart than the allowed edits.
    most = allowed_edits(size)
    later = np.arange(len(start)) + np.maximum(size - RUN + 1 - RUN * most, 1) - 1
    later[later >= len(start)] = -1
    dense = ((later >= 0) & (text[later] == text) & (item[later] == item)
             & (start[later] - start <= most))
    if not dense.any():
        return []
    text, start, size = np.unique(np.stack([text, start, size])[:, dense], axis=1)
    # A window that sticks out of its text begins and ends with it.
    start = np.maximum(start, firsts[text])
    pairs = []
    for walk in range(WALKS):
        keys = embed(words, start, firsts[text + 1], size, walk)
        window, entry = _matches(keys.ravel(), items.keys)
        pairs.append(np.stack([window % len(start), items.key_items[entry]]))
    best: dict[tuple[int, int], tuple] = {}
    for window, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T:
        owner = int(text[window])
        own = items.words[items.firsts[item]:items.firsts[item + 1]]
        most = int(allowed_edits(len(own)))
        known = best.get((owner, item))
        if known and known[4] == 0:
            continue
        begin = int(start[window])
        if np.array_equal(words[begin:min(begin + len(own), int(firsts[owner + 1]))], own):
            best[owner, item] = (owner, int(item), begin - int(firsts[owner]), len(own), 0)
            continue
        first = max(begin - most, int(firsts[owner]))
        last = min(begin + len(own) + most, int(firsts[owner + 1]))
        edits, end = passage_distance(own, words[first:last])
        if edits <= most and (known is None or edits < known[4]):
            _, back = passage_distance(own[::-1], words[first:first + end][::-1])
            best[owner, item] = (owner, int(item), first + end - back - int(firsts[owner]), back,
                                 edits)
    return list(best.values())


def find_leaks(texts: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text",
               items_at_once: int = 20_000, least_words: int = 1) -> DataFrame:
    """One row per document and benchmark item it contains.

    Returns the document's key, the item's key, the passage's first word (from
    0) and number of words, and its edits.  A benchmark of more than
    ``items_at_once`` items is searched for in several passes, so what is sent
    to the executors stays bounded.  Null texts contain nothing; items that
    occur twice are found twice.  Items of fewer than ``least_words`` words are
    left out: by default none are, but an item of a word or two is in many
    documents that have nothing to do with it.
    """
    spark = texts.sparkSession
    ship_package(spark)
    source = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    passes = max(1, -(-benchmark.count() // items_at_once))
    out = None
    for number in range(passes):
        part = benchmark.select(F.col(item_key).cast("long").alias("id"), F.col(item_text))
        if passes > 1:
            part = part.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number)
        table = part.toArrow().combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c
                   for c in table.columns]
        items = spark.sparkContext.broadcast(
            Items.build(columns[0].to_numpy(zero_copy_only=False), columns[1], least_words))

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            known = items.value
            for batch in batches:
                rows = []
                for first, _, data, offsets in chunks(batch.column(1), 4 * CHUNK_BYTES):
                    text = hasher(data, offsets)
                    rows += [(first + owner, *rest) for owner, *rest in
                             search(*text, known) + search_short(*text, known)]
                if rows:
                    found = np.array(rows, np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(found[:, 0])),
                         pa.array(known.ids[found[:, 1]].astype(np.int64)),
                         *(pa.array(found[:, i]) for i in (2, 3, 4))],
                        ["key", "item", "first_word", "n_words", "edits"])

        found = source.mapInArrow(
            run, f"key {kind}, item long, first_word long, n_words long, edits long")
        out = found if out is None else out.union(found)
    return out.withColumnsRenamed({"key": key, "item": item_key})
