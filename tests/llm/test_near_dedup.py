"""Near-duplicate components against all pairs compared directly.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from kelvin.llm import near_dedup

SCHEMA = "doc_id long, text string, node string, component_id string"


def words_of(seed: int, size: int) -> list[str]:
    choose = random.Random(seed)
    return [f"w{choose.randrange(5000)}" for _ in range(size)]


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))}


def components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {key: shingles(text) for key, text in texts.items()}
    smallest = {key: key for key in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((smallest[a], smallest[b]))
                smallest = {k: low if v == high else v for k, v in smallest.items()}
    return {key: (len(sets[key]), smallest[key]) for key in texts}


def found(spark, texts):
    rows = near_dedup.deduplicate(spark.createDataFrame(
        [(key, text, "n", "c") for key, text in texts.items()], SCHEMA)).collect()
    assert len(rows) == len(texts) and all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_components_match_all_pairs(spark):
    texts, key = {}, 1000
    for family in range(25):  # chains of small changes, some beyond the threshold
        words = words_of(family, 12 + 9 * family)
        for step in range(8):
            texts[key] = ("  " if step % 2 else "\n").join(words).title()
            key -= 3
            words[(step * 37) % len(words)] = f"changed{family}x{step}"
    for size in range(1, 12):  # very short texts
        texts |= {2000 + 10 * size + i: " ".join(words_of(i % 2, size)) for i in range(4)}
    texts |= {1: None, 2: "", 3: " \t\n", 4: "one", 5: "One", 6: "one two", 7: "a b",
              8: " ".join(words_of(77, 60_000)), 9: " ".join(words_of(77, 60_000) + ["end"])}
    assert found(spark, texts) == components(texts)


def test_variants_that_only_resemble_a_text_in_the_middle(spark):
    """The text that links all others has neither the smallest nor the largest id."""
    base = words_of(5, 300)
    texts = {600: " ".join(base)}
    for i in range(400):
        words = list(base)
        for at in random.Random(i).sample(range(10, 290), 6):
            words[at] = f"variant{i}at{at}"
        texts[i if i < 200 else 500 + i] = " ".join(words)
    assert {component for _, component in found(spark, texts).values()} == {0}


def test_signatures_estimate_similarity():
    """Bins of short and long sets agree as often as the sets are similar."""
    choose = np.random.default_rng(3)
    for size in (6, 40, 3000):
        agreed = []
        for _ in range(60):
            values = choose.integers(0, 1 << 63, size + size // 5, dtype=np.uint64)
            left, right = np.sort(values[:size]), np.sort(values[size // 5:])
            agreed.append((near_dedup.signature(left) == near_dedup.signature(right)).mean())
        shared = size - size // 5
        assert np.mean(agreed) == pytest.approx(shared / (2 * size - shared), abs=0.06)


def test_repeated_ids_stay_documents_of_their_own(spark):
    text = " ".join(words_of(1, 30))
    rows = [(1, text, "", ""), (1, "another text of its own", "", ""), (2, text, "", ""),
            (1, text, "", ""), (None, text, "", ""),
            (None, "a text without id " * 9, "", ""), (None, "a text without id " * 8, "", "")]
    got = near_dedup.deduplicate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in got), key=str) == [
        (0, 28, 1), (0, 4, None), (0, 4, None), (1, 28, 1), (1, 28, 1), (1, 3, 1), (2, 28, 1)]


def test_no_documents(spark):
    assert near_dedup.deduplicate(spark.createDataFrame([], SCHEMA)).count() == 0
