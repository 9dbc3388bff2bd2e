"""Stream jobs whose result depends on the order of their rows.

Spark reads new files by modification time, which need not be the order of the
rows in them, and sources deliver some rows twice.  So a job first lands its
input once, in whatever order it comes.  Then it takes everything that landed
since its last run as one batch, in which the rows can be put in order.  A row
that lands in a later run than its successors is late; each job says what it
does with late rows, and none drops them unseen.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kelvin.streaming import runner


def landed(source: DataFrame, base: str, **identity) -> DataFrame:
    """Land what ``source`` has to offer, each row once, and return the landed rows as a stream.

    A run that reads this stream to its end gets all new rows in one micro-batch.
    ``identity`` tells ``runner.write_once`` which columns identify and date a row.
    """
    runner.finish(runner.write_once(source, f"{base}/landed", f"{base}/chk-landed", **identity))
    rows = source.sparkSession.readStream.schema(runner.with_hour(source.schema))
    return rows.parquet(f"{base}/landed").select(*source.columns)


def each_run(source: DataFrame, base: str, step: Callable[[DataFrame, int], None],
             **identity) -> None:
    """Call ``step(rows, number)`` with all rows that landed since the last run, if any."""
    runner.finish(landed(source, base, **identity).writeStream.foreachBatch(step)
                  .option("checkpointLocation", f"{base}/chk-steps")
                  .trigger(availableNow=True).start())


class Steps:
    """The tables that the steps of a job wrote, with the state they left.

    Every attempt at a step writes into a new folder, and counts only once its
    entry is written.  A step repeated after a failure therefore starts from
    the state before it and neither loses nor repeats rows.  State is a table
    like any other, so it does not depend on the number of cores or partitions.
    """

    _ENTRY = "step long, folder string"

    def __init__(self, spark: SparkSession, base: str):
        self.base = base
        self._enter(spark, [])

    def _enter(self, spark: SparkSession, entries: list[tuple[int, str]]) -> None:
        (spark.createDataFrame(entries, self._ENTRY).coalesce(1)
         .write.mode("append").parquet(f"{self.base}/steps"))

    def _folders(self, spark: SparkSession) -> dict[int, str]:
        entries = spark.read.schema(self._ENTRY).parquet(f"{self.base}/steps").collect()
        return {e.step: e.folder for e in sorted(entries)}

    def done(self, spark: SparkSession, step: int) -> bool:
        return step in self._folders(spark)

    def write(self, spark: SparkSession, step: int, **tables: DataFrame) -> None:
        folder = f"{self.base}/step-{step}-{uuid.uuid4().hex[:12]}"
        for name, rows in tables.items():
            rows.write.parquet(f"{folder}/{name}")
        self._enter(spark, [(step, folder)])

    def _read(self, spark: SparkSession, folders: list[str], name: str,
              schema: str) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(f"{f}/{name}" for f in folders))

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """What all steps wrote as table ``name``."""
        return self._read(spark, list(self._folders(spark).values()), name, schema)

    def latest(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """What the last step wrote as table ``name``."""
        return self._read(spark, list(self._folders(spark).values())[-1:], name, schema)
