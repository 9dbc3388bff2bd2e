"""Running streaming queries to completion and reading their committed output.

Jobs here read bounded inputs as streams (``availableNow``), so they finish on
their own; the same query runs continuously with a processing-time trigger.
Output and checkpoints live in one run folder below the session's work folder;
rerunning with the same folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def ensure_state_store(spark) -> None:
    """Use the RocksDB state store, which keyed state processors need.

    Only a session still on the default in-memory store is switched; a store
    chosen by the cluster is left alone.
    """
    current = spark.conf.get(_STATE_STORE, None)
    if current in (None, "", _DEFAULT_STORE):
        spark.conf.set(_STATE_STORE, _ROCKSDB)


def finish(*queries: StreamingQuery) -> None:
    """Wait for bounded queries to end and surface any failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")


def with_hour(schema: StructType) -> StructType:
    """The columns of the files that ``write_once`` makes."""
    return StructType([*schema.fields, StructField("hour", LongType())])


def write_once(df: DataFrame, path: str, checkpoint: str, key: tuple[str, ...] = ("seq",),
               clock: str = "arrival_ts") -> StreamingQuery:
    """Append a stream to Parquet files, leaving out rows whose ``key`` is there already.

    Copies of a row share its ``clock``, which is never null, so each micro-batch
    is compared with the rows written for its own hours only.  No row is late:
    files may arrive in any order.  A batch that is repeated after a restart adds
    what is missing.
    """
    schema = with_hour(df.schema)
    df.sparkSession.createDataFrame([], schema).write.mode("append").partitionBy(
        "hour").parquet(path)

    def append(batch: DataFrame, _: int) -> None:
        hour = F.floor(F.unix_seconds(clock) / 3600).cast("long").alias("hour")
        rows = batch.distinct().select("*", hour)
        written = hours_of(batch.sparkSession.read.schema(schema).parquet(path),
                           [r.hour for r in batch.select(hour).distinct().collect()])
        (rows.join(written.select("hour", *key), ["hour", *key], "left_anti")
         .select(*schema.names).write.mode("append").partitionBy("hour").parquet(path))

    return (df.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def hours_of(landed: DataFrame, hours: list[int]) -> DataFrame:
    """The rows of some hours; Spark opens no other hour's folder."""
    return landed.where(F.col("hour").isin(hours))


def write_parquet(df: DataFrame, path: str, checkpoint: str,
                  partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to Parquet files, exactly once per committed micro-batch."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def with_end_marker(spark, source: DataFrame, folder: str, marker: dict) -> DataFrame:
    """``source`` followed by one marker row, for bounded runs of event-time jobs.

    The marker (for example a far-future event time with a null key) moves
    the watermark past every open window and pending timer once the input is
    consumed, so they are emitted; jobs drop the marker's own output.  The
    marker is written once to ``folder`` and read as a second stream.
    """
    import os

    row = [tuple(marker.get(f.name) for f in source.schema.fields)]
    marker_dir = f"{folder}/end-of-input"
    if not os.path.exists(marker_dir.removeprefix("file:")) or "://" in folder:
        spark.createDataFrame(row, source.schema).write.mode("ignore").parquet(marker_dir)
    tail = spark.readStream.schema(source.schema).parquet(marker_dir)
    return source.unionByName(tail)
