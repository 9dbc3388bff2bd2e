"""Allow or block web addresses by rules and by the words in them.

Rules come first: a rule names a host and the start of a path, fits that host
and its subdomains, and the longest fitting rule decides.  Other addresses are
judged by a multinomial naive Bayes classifier over words.  Hosts run words
together (``cheappillsonline``), so each part of a host or path is cut into the
most probable sequence of dictionary words (unigram Viterbi) before it is
scored.

The dictionary is a word list in order of frequency, with the words for unwanted
topics added; its probabilities follow from the ranks and from how often each
word stands alone in the addresses.
The classifier is trained on all addresses: those with a word that names an
unwanted topic are examples to block, the others to allow.  So it learns the
words that go along with such topics.  A null address, or one without ``://``,
has an empty host and path.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelvin.session import ship_package

WORDS_FILE = "word_bpe_49k.json"

# Words that name topics no training corpus wants: gambling, adult content, pharmacy and loan
# spam, advertising and tracking hosts, malware and pirated copies.
UNWANTED_WORDS = (
    "ads", "adserver", "adult", "advert", "adware", "backlinks", "bet", "bets", "betting",
    "bingo", "cams", "casino", "casinos", "cialis", "clickbait", "cracked", "escort", "escorts",
    "gambling", "hentai", "hookup", "jackpot", "keygen", "malware", "nude", "nudes", "payday",
    "phishing", "pills", "poker", "popunder", "porn", "porno", "replica", "roulette", "sex",
    "slots", "spam", "spyware", "torrent", "torrents", "tracker", "viagra", "warez", "xxx",
)


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains and every path that begins with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Word costs for the segmentation and log odds to block for each hashed word."""

    costs: dict[str, float]
    odds: np.ndarray
    prior: float


def read_words(path: str) -> list[str]:
    """Whole words of a tokenizer's vocabulary, most frequent first."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    ranked = sorted(vocabulary, key=vocabulary.get)
    return [w[:-4] for w in ranked if re.fullmatch(r"[a-z]{2,}</w>", w)]


def default_words_path() -> str:
    """The word list in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORDS_FILE)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    return host.encode().lower().decode(), path


def segment(text: str, costs: dict[str, float], longest: int = 24) -> list[str]:
    """The cheapest cut of ``text`` into words; letters that fit no word form pieces."""
    unknown = max(costs.values(), default=1.0)
    best = [(0.0, 0, True)]
    for end in range(1, len(text) + 1):
        # A letter outside the dictionary costs as much as the rarest word.
        choice = (best[end - 1][0] + unknown, end - 1, False)
        for start in range(max(0, end - longest), end - 1):
            cost = costs.get(text[start:end])
            if cost is not None and best[start][0] + cost < choice[0]:
                choice = (best[start][0] + cost, start, True)
        best.append(choice)
    words, end = [], len(text)
    while end:
        _, start, known = best[end]
        if not known:
            while start and not best[start][2]:
                start = best[start][1]
        words.append(text[start:end])
        end = start
    return words[::-1]


def url_words(host: str, path: str, cut) -> list[str]:
    """Words of host and path; every number counts as the same word."""
    parts = re.findall(r"[a-z]+|[0-9]+|[^\x00-\x7f]+", f"{host} {path}".lower())
    return [w for p in parts for w in (["0"] if p.isdigit() else cut(p))]


def _slot(word: str, size: int) -> int:
    code = 2166136261
    for byte in word.encode():
        code = (code ^ byte) * 16777619 & 0xFFFFFFFF
    return (code ^ code >> 15) % size


def _cutter(costs: dict[str, float]):
    """Segmentation that remembers recent parts, as hosts repeat."""
    return lru_cache(maxsize=50_000)(lambda part: tuple(segment(part, costs)))


def word_costs(urls: DataFrame, url: str, words: Sequence[str]) -> dict[str, float]:
    """Negative log probabilities: rank frequencies plus counts in the addresses."""
    known = urls.sparkSession.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))
    alone = (urls.select(F.explode(F.split(F.lower(url), "[^a-z]+")).alias("word"))
             .groupBy("word").count().join(F.broadcast(known), "word", "left_semi").toArrow())
    counts = {w: 1e6 / rank for rank, w in enumerate(words, 1)}
    for word, n in zip(*(alone.column(c).to_pylist() for c in ("word", "count")), strict=True):
        counts[word] += n
    total = sum(counts.values())
    return {w: math.log(total / n) for w, n in counts.items()}


def keep_whole(costs: dict[str, float], words: Sequence[str]) -> dict[str, float]:
    """``costs`` with each of ``words`` cheap enough not to be cut into others."""
    costs, letter = dict(costs), max(costs.values(), default=1.0)
    for word in words:
        parts = segment(word, costs)
        if parts != [word]:
            costs[word] = 0.9 * sum(costs.get(p, letter * len(p)) for p in parts)
    return costs


def train(urls: DataFrame, words: Sequence[str], url: str = "url",
          unwanted: Sequence[str] = UNWANTED_WORDS, size: int = 1 << 16,
          background: float = 100.0) -> UrlModel:
    """Fit the classifier to all addresses.

    A class's word probabilities are drawn towards those of all addresses with
    the weight of ``background`` words, so rare words decide nothing.
    """
    spark = urls.sparkSession
    ship_package(spark)
    known = set(words)
    costs = keep_whole(word_costs(urls, url, [*words, *(w for w in unwanted if w not in known)]),
                       unwanted)
    shared = spark.sparkContext.broadcast(costs)
    topics = frozenset(unwanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = _cutter(shared.value)
        found = np.zeros((size + 1, 2), np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                tokens = url_words(*split_url(value), cut)
                side = int(not topics.isdisjoint(tokens))
                found[size, side] += 1
                for token in tokens:
                    found[_slot(token, size), side] += 1
        used = np.flatnonzero(found.any(axis=1))
        yield pa.RecordBatch.from_pydict({
            "slot": pa.array(used, pa.int32()), "allow": pa.array(found[used, 0]),
            "block": pa.array(found[used, 1])})

    counts = (urls.select(F.col(url)).mapInArrow(count, "slot int, allow long, block long")
              .groupBy("slot").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
              .toArrow())
    table = np.zeros((size + 1, 2))
    table[counts.column("slot").to_numpy()] = np.stack(
        [counts.column(c).to_numpy() for c in ("allow", "block")], axis=1)
    urls_of = table[size] + 1
    table = table[:size]
    share = table.sum(axis=1) / max(1.0, table.sum())
    chance = (table + background * share[:, None]) / (table.sum(axis=0) + background)
    seen = share > 0
    odds = np.zeros(size)
    odds[seen] = np.log(chance[seen, 1] / chance[seen, 0])
    return UrlModel(costs, odds, float(np.log(urls_of[1] / urls_of[0])))


def judge(urls: DataFrame, rules: Sequence[Rule], model: UrlModel,
          url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``odds``.

    ``odds`` are the classifier's log odds to block; it blocks above 0.  Columns
    of these names are replaced.
    """
    spark = urls.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def fitting(host: str, path: str) -> Rule | None:
        ends = [host, *(host[m.end():] for m in re.finditer(r"\.", host))]
        return max((r for end in ends for r in by_host.get(end, ()) if path.startswith(r.path)),
                   key=lambda r: len(r.text), default=None)

    def decide(column: pa.Array) -> pa.Array:
        known = shared.value
        cut = _cutter(known.costs)
        out = []
        for value in column.to_pylist():
            host, path = split_url(value)
            odds = known.prior + sum(known.odds[_slot(w, len(known.odds))]
                                     for w in url_words(host, path, cut))
            rule = fitting(host, path)
            verdict = rule.verdict if rule else "block" if odds > 0 else "allow"
            out.append((host, path, rule.text if rule else None, verdict, float(odds)))
        columns = list(zip(*out, strict=True)) or [()] * 5
        kinds = [pa.string()] * 4 + [pa.float64()]
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names = ["host", "path", "rule", "verdict", "odds"]
    kind = T.StructType([T.StructField(n, T.StringType()) for n in names[:4]]
                        + [T.StructField("odds", T.DoubleType())])
    keep = [c for c in urls.columns if c not in names]
    found: Column = F.arrow_udf(decide, kind)(F.col(url))
    return (urls.select(*keep, found.alias("_judged"))
            .select(*keep, *(F.col(f"_judged.{n}").alias(n) for n in names)))
