"""Plan shape: no window over the whole table in one task, filters reach the scan."""

from __future__ import annotations

from kelvin.plans import event_windows, keyed_state


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_watermark_is_bucketed(spark, sf01):
    plan = _plan(event_windows.late_row_classification(spark, sf01))
    # Every window is partitioned: by bucket for the within-bucket scan.
    for line in plan.splitlines():
        if "Window [" in line:
            assert "_bucket" in line, line


def test_keyed_scan_partitions_by_key(spark, sf01):
    plan = _plan(keyed_state.running_min_by(spark, sf01))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "[id#" in line or "id#" in line.split("],")[-2], line


def test_bucketed_scan_reads_its_input_once(spark, sf01):
    found = keyed_state.running_min_by(spark, sf01, rows_per_bucket=12_000)
    assert found.count() > 0
    found.collect()
    plan = _plan(found).split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
