"""Per-reading watermarks and late-data outcomes on a worked example."""

from __future__ import annotations


from kelvin.operators import lateness

# seq, event time; 15 s windows, 3 s delay, 60 s lateness, one key.
ROWS = [(1, 5), (2, 17), (3, 10), (4, 18), (5, 12), (6, 78), (7, 14), (8, 16)]
EXPECTED = {1: (None, "on_time"), 2: (2, "on_time"), 3: (14, "on_time"), 4: (14, "on_time"),
            5: (15, "late_update"), 6: (15, "on_time"), 7: (75, "too_late"),
            8: (75, "late_update")}


def test_worked_example(spark):
    df = spark.createDataFrame([(s, "k", t) for s, t in ROWS],
                               "seq BIGINT, id STRING, timestamp BIGINT")
    for buckets in (1, 3):
        marked = lateness.with_watermark(df, 3, buckets=buckets)
        out = lateness.classify_tumbling(marked, 15, 60).collect()
        got = {r.seq: (r.watermark, r.outcome) for r in out}
        assert got == EXPECTED


def test_ascending_and_sliding(spark):
    df = spark.createDataFrame([(s, "k", t) for s, t in ROWS],
                               "seq BIGINT, id STRING, timestamp BIGINT")
    behind = {r.seq: r.behind for r in lateness.ascending_watermark(df).collect()}
    assert behind == {1: False, 2: False, 3: True, 4: False, 5: True, 6: False, 7: True, 8: True}
    marked = lateness.with_watermark(df, 1)
    late = marked.where(lateness.too_late_sliding(marked, 10, 5, 60)).select("seq").collect()
    assert [r.seq for r in late] == []
    marked = lateness.with_watermark(df.union(df.sparkSession.createDataFrame(
        [(9, "k", 1)], df.schema)), 1)
    late = marked.where(lateness.too_late_sliding(marked, 10, 5, 60)).select("seq").collect()
    assert [r.seq for r in late] == [9]
