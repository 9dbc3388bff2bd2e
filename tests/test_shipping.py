"""Python workers that can't import the package get a copy of it."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import kelvin

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from kelvin.functions.accumulators import MeanTemperature
from kelvin.session import build_session, ship_package
spark = build_session("local[2]", conf={{"spark.checkpoint.dir": {scratch!r}}})
ship_package(spark)
shared = spark.sparkContext.broadcast(MeanTemperature())

def run(batches):
    for batch in batches:
        value = shared.value.add(shared.value.create(), {{"temperature": batch["t"].to_numpy()}})
        yield batch.iloc[:1].assign(t=float(value[0]))

print("rows", spark.range(5).selectExpr("double(id) AS t").coalesce(1).mapInPandas(
    run, "t double").first()[0])
"""


def test_broadcast_objects_reach_workers_without_the_package(scratch):
    root = str(Path(kelvin.__file__).parents[1])
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep)
             if p and os.path.abspath(p) != root]
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root, scratch=scratch)],
                          cwd=scratch, env=os.environ | {"PYTHONPATH": os.pathsep.join(paths)},
                          capture_output=True, text=True, timeout=300, check=False)
    assert "rows 5.0" in done.stdout, done.stderr[-2000:]
