"""Stages of the corpus pipeline on odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "score"]


def words(seed: int, size: int = 60) -> str:
    choose = random.Random(seed)
    return " ".join("".join(choose.choices("abcdefgh", k=5)) for _ in range(size))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "aa", None, len(t or ""), "own") for i, t in rows], SCHEMA)


@pytest.fixture()
def folder(spark, scratch):
    items = [(1, words(500, 40)), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    return scratch


def test_near_copies_with_plain_ids(spark, folder):
    docs = documents(spark, [(3, words(1)), (2, words(1) + " more"), (7, words(2)), (8, None)])
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == COLUMNS
    assert {r.doc_id for r in kept.collect()} == {2, 7, 8}


def test_near_copies_with_null_and_repeated_ids(spark, folder):
    docs = documents(spark, [(None, words(1)), (None, words(2)), (5, words(3)), (5, words(4)),
                             (5, words(4)), (6, words(3))])
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder).collect()
    assert sorted(r.text for r in kept) == sorted(words(i) for i in (1, 2, 3, 4))


def test_benchmark_leaks_go_and_others_stay(spark, folder):
    leak = f"{words(6, 30)} {words(500, 40)} {words(7, 30)}"
    docs = documents(spark, [(1, leak), (2, words(8)), (None, words(9)), (4, None), (5, ""),
                             (None, leak), (2, leak)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == COLUMNS
    assert sorted(r.text or "" for r in kept.collect()) == sorted([words(8), words(9), "", ""])


def test_every_stage_takes_an_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).count() == 0


def test_whole_run_keeps_clean_documents(spark, folder):
    rows = [*((i, words(i)) for i in range(20)), (20, words(3)), (21, None), (22, "123 456"),
            (None, words(40)), (24, words(500, 40))]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).toPandas()
    found = set(packed.doc_id.dropna())
    assert len(found & {3, 20}) == 1  # either of the two copies
    assert found - {3, 20} == set(range(20)) - {3}
    assert packed.doc_id.isna().any()
