"""Spark session settings and the shared working folder.

Jobs that cut lineage, run a stream to completion or stage output for an
external store write below one folder: the one the cluster names in
``spark.checkpoint.dir``.  On a local master with no such setting, a fresh
folder is created once per session, so that tests and single-machine runs work
without configuration.  On a cluster the setting is required.
"""

from __future__ import annotations

import os
import shutil
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kelvin",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job here relies on.

    Event times are UTC instants, so the session time zone is UTC.  Adaptive
    execution re-plans joins and partition counts at run time, and the RocksDB
    state store backs the stateful streaming operators.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Event-time columns are UTC instants; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged output.

    Reads ``spark.checkpoint.dir``.  Only a local master may fall back to a
    fresh temporary folder, which is then recorded in the session so that all
    later calls agree.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="kelvin-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def staged(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written below the work folder and read back, which cuts their lineage.

    What is used several times is then computed once, and survives lost executors.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package usable in Python workers.

    Operators that run Python outside the driver refer to functions and classes
    in this package, and some broadcast them.  Executors and stream runners need
    not have it installed: they get a copy with the session's files.
    """
    name = __name__.split(".")[0]
    cloudpickle.register_pickle_by_value(sys.modules[name])
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        source = os.path.dirname(os.path.abspath(__file__))
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix=f'{name}-')}/{name}", "zip",
                                      os.path.dirname(source), name)
        context.addPyFile(archive)
        _SHIPPED.add(context.applicationId)


_SHIPPED: set[str] = set()
