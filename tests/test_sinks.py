"""Sinks: keyed stores through an injected client, CSV tables, callbacks."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from kelvin.plans import outputs
from kelvin.sinks import files, stores


class FileHashClient:
    """Writes each hset batch as one JSON file: a stand-in store for tests."""

    def __init__(self, folder):
        self.folder = folder

    def hset_many(self, name, mapping):
        path = os.path.join(self.folder, f"{name}-{uuid.uuid4().hex}.json")
        with open(path, "w", encoding="utf-8") as fh:
            json.dump(mapping, fh)

    def close(self):
        pass


class FileIndexClient(FileHashClient):
    def bulk(self, index, docs):
        path = os.path.join(self.folder, f"{index}-{uuid.uuid4().hex}.json")
        with open(path, "w", encoding="utf-8") as fh:
            json.dump(docs, fh)


def _read_all(folder):
    out = []
    for f in sorted(os.listdir(folder)):
        with open(os.path.join(folder, f), encoding="utf-8") as fh:
            out.append(json.load(fh))
    return out


def test_hash_sink_keeps_last_write_per_field(spark, scratch):
    rows = [(1, "a", 1.0), (2, "a", 2.0), (3, "b", 30.0), (3, "b", 30.0)]
    df = spark.createDataFrame(rows, "seq BIGINT, id STRING, temperature DOUBLE")
    last = stores.last_per_key(df, "id", "seq", ["temperature"]).select(
        F.col("id").alias("field"), F.col("temperature").cast("string").alias("value"))
    for _ in range(2):  # a replay writes the same values again
        stores.write_hash(last, "sensor_temp", lambda: FileHashClient(scratch))
    merged = {}
    for part in _read_all(scratch):
        merged.update(part)
    assert merged == {"a": "2.0", "b": "30.0"}


def test_index_sink_uses_document_ids(spark, scratch):
    df = spark.createDataFrame([("reading-1", "a", "1.0"), ("reading-2", "b", "NaN")],
                               "doc_id STRING, id STRING, temperature STRING")
    stores.write_index(df, "sensor", lambda: FileIndexClient(scratch))
    docs = [d for part in _read_all(scratch) for d in part]
    assert sorted(d["_id"] for d in docs) == ["reading-1", "reading-2"]
    assert all("doc_id" not in d["_source"] for d in docs)


def test_csv_table_refuses_updating_results(spark, scratch):
    df = spark.createDataFrame([("sensor_1", 1.5)], "a STRING, b DOUBLE")
    with pytest.raises(ValueError):
        files.insert_into_csv_table(df, os.path.join(scratch, "t"), ["id", "temperature"],
                                    output_mode="update")
    target = os.path.join(scratch, "t")
    files.insert_into_csv_table(df, target, ["id", "temperature"])
    files.insert_into_csv_table(df, target, ["id", "temperature"])
    back = files.read_csv_table(spark, target, "id STRING, temperature DOUBLE")
    assert back.count() == 2


def test_csv_overwrite_replaces_earlier_files(spark, scratch):
    target = os.path.join(scratch, "out")
    files.write_csv(spark.range(5).selectExpr("'x' AS id", "id AS ts", "1.0 AS t"), target)
    files.write_csv(spark.range(2).selectExpr("'y' AS id", "id AS ts", "2.0 AS t"), target,
                    mode="overwrite")
    back = files.read_csv_table(spark, target, "id STRING, timestamp BIGINT, temperature DOUBLE")
    assert sorted(r.id for r in back.collect()) == ["y", "y"]


def test_csv_tables_keep_every_text(spark, scratch):
    # Made-up ids with characters that have a meaning in CSV.
    ids = ["", " ", " a ", "\ttab\t", 'say "x"', '"', "a,b", "line\nbreak", "\r\n", "back\\slash\\",
           "\\", "\\n", "null", "#x", "é漢", None]
    rows = spark.createDataFrame([(i, float(n)) for n, i in enumerate(ids)], "a string, b double")
    files.write_csv(rows, os.path.join(scratch, "plain"))
    plain = files.read_csv_table(spark, os.path.join(scratch, "plain"), "id string, t double")
    files.insert_into_csv_table(rows, os.path.join(scratch, "path"), ["id", "t"])
    table = files.declare_csv_table(spark, "texts_kept", "id string, t double",
                                    os.path.join(scratch, "table"))
    rows.createOrReplaceTempView("texts_given")
    spark.sql(f"INSERT INTO {table} SELECT a, b FROM texts_given")
    for found in (plain, spark.table(table), files.read_csv_table(
            spark, os.path.join(scratch, "path"), "id string, t double")):
        assert {r.t: r.id for r in found.collect()} == {float(n): i for n, i in enumerate(ids)}


def test_readings_replace_what_a_folder_held(spark, sf001, scratch):
    target = os.path.join(scratch, "out")
    counts = [outputs.readings_csv_overwrite(spark, sf001, target).count() for _ in range(2)]
    assert counts[0] == counts[1] > 0


def test_upsert_documents_stream_keeps_latest_per_key(spark, sf001, scratch):
    import pyarrow.parquet as pq

    from kelvin.plans import ingest
    from kelvin.sources import lines as line_parser
    from kelvin.sources import tables
    from kelvin.streaming import runner

    table = pq.read_table(os.path.join(sf001, "sensor_lines.parquet"))
    target = os.path.join(scratch, "data", "sensor_lines.parquet")
    os.makedirs(target)
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(target, f"p{i}.parquet"))
    src = tables.stream_table(spark, os.path.join(scratch, "data"), "sensor_lines", 1)
    good = line_parser.valid_readings(line_parser.parse_lines(src, keep=["line_id"]))
    counts = good.groupBy("id").agg(F.count(F.lit(1)).alias("count"))
    out = os.path.join(scratch, "index")
    os.makedirs(out)
    q = stores.upsert_documents_stream(counts, "sensor", lambda: FileIndexClient(out), "id",
                                       os.path.join(scratch, "chk"))
    runner.finish(q)
    final = {}
    for part in sorted(_read_all_by_time(out), key=lambda p: p[0]):
        for doc in part[1]:
            final[doc["_id"]] = json.loads(doc["_source"]["doc"])
    expected = {r.id: r["count"] for r in ingest.count_per_sensor_upsert_index(spark, sf001)
                .collect()}
    assert {k: v["count"] for k, v in final.items()} == expected
    assert all(v["id"] == k for k, v in final.items())


def _read_all_by_time(folder):
    out = []
    for f in os.listdir(folder):
        path = os.path.join(folder, f)
        with open(path, encoding="utf-8") as fh:
            out.append((os.path.getmtime(path), json.load(fh)))
    return out


def test_append_only_table_refuses_updating_stream(spark, sf001, scratch):
    from kelvin.sources import tables
    from kelvin.streaming import aggregates

    src = tables.stream_table(spark, sf001, "sensor_readings")
    counts = aggregates.group_count_stream(src)
    with pytest.raises(Exception):
        q = files.insert_into_csv_table(counts, os.path.join(scratch, "t"), ["id", "cnt"],
                                        checkpoint=os.path.join(scratch, "chk"))
        q.awaitTermination(60)
        q.stop()


def test_console_output_is_labelled(spark, capsys):
    from kelvin.sinks.console import show_labeled

    show_labeled(spark.createDataFrame([("sensor_1", 35.8)], "id STRING, t DOUBLE"), "high")
    printed = capsys.readouterr().out
    assert "label" in printed and "high" in printed and "sensor_1" in printed


def test_folder_store_keeps_one_row_per_key_after_replays(spark, scratch):
    kind = "id string, version long, t double"
    first = spark.createDataFrame([("a", 5, 1.0), ("b", 5, None)], kind)
    second = spark.createDataFrame([("a", 4, 2.0), ("b", 5, 3.0), ("c", 1, 4.0)], kind)
    for batch, rows in ((0, first), (1, second), (1, second), (0, first)):
        stores.put_in_folder(rows, f"{scratch}/store", batch)
    last = stores.read_folder(spark, f"{scratch}/store", kind, "id")
    assert sorted(map(tuple, last.collect())) == [("a", 4, 2.0), ("b", 5, 3.0), ("c", 1, 4.0)]
    newest = stores.read_folder(spark, f"{scratch}/store", kind, "id", version="version")
    assert {r.id: r.t for r in newest.collect()} == {"a": 1.0, "b": None, "c": 4.0}


class VersionedIndexClient:
    """One file per document, replaced only by a greater version, as a search store does it."""

    def __init__(self, folder):
        self.folder = folder

    def bulk(self, index, docs):
        for doc in docs:
            path = os.path.join(self.folder, f"{index}-{doc['_id']}.json")
            if os.path.exists(path):
                with open(path, encoding="utf-8") as fh:
                    if json.load(fh)["_version"] >= doc["_version"]:
                        continue
            with open(path, "w", encoding="utf-8") as fh:
                json.dump(doc, fh)

    def close(self):
        pass


def test_versioned_index_keeps_the_newest_document(spark, scratch):
    batches = ([("a", 5, 20.0), ("b", 3, 21.0)], [("a", 4, 99.0), ("b", 7, 22.5), ("c", 1, None)],
               [("a", 5, 98.0)])
    for rows in batches:  # the second batch brings an older "a", the third a repeated version
        df = spark.createDataFrame(rows, "doc_id string, ts long, temperature double")
        stores.write_index(df, "sensor", lambda: VersionedIndexClient(scratch), version="ts")
    docs = _read_all(scratch)
    assert {d["_id"]: (d["_version"], d["_source"]) for d in docs} == {
        "a": (5, {"ts": 5, "temperature": 20.0}), "b": (7, {"ts": 7, "temperature": 22.5}),
        "c": (1, {"ts": 1, "temperature": None})}
