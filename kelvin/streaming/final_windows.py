"""Event-time windows over a stream, each emitted once when final, with the
watermark advanced per reading.

Spark advances a stream's watermark once per micro-batch.  Here a reading is
late when the greatest event time among *all earlier readings* (in arrival
order) minus the delay has reached its window's end, exactly as in the table
form.  Two streaming queries do it:

1. The readings that landed since the last run form one batch (see
   ``ordered``), to which the per-reading rule is applied in ``seq`` order: the
   greatest event time of earlier batches (one number per batch, kept in a
   small table beside the output) combined with the prefix scan inside the
   batch.  A reading that lands in a later run is judged by what came before.  The batch's kept readings and its greatest event time are written
   under the batch id; a batch replayed after a failure rewrites only the
   folders of that batch, which this job wrote itself.
2. A streaming window aggregation over the kept readings, in ``append`` mode.
   Its own watermark never passes the per-reading one, so it drops none of
   the kept readings, and a window it emits can receive no later kept reading:
   each window appears once, final.

For a bounded run, ``flush`` adds one far-future marker row after the input
is consumed; it moves the watermark past every open window, which is then
emitted, and its own window never closes.  Readings dropped as late are
written beside the kept ones, as the job's late output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.operators import lateness
from kelvin.operators.windows import exact_avg
from kelvin.streaming import ordered, runner

KEPT_SCHEMA = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"
_MAXES = "batch BIGINT, max_ts BIGINT"
_FAR_FUTURE = 253402300799  # 9999-12-31 23:59:59 UTC


class PerReadingLateFilter:
    """``foreachBatch`` function keeping the readings that are not late.

    With ``size`` a reading is late when the watermark has reached the end of
    the last window holding it (tumbling, or sliding by ``slide``) plus
    ``lateness``; without it, when the watermark has reached the reading's own
    event time.

    Beside the kept readings it records the greatest event time of each batch.
    """

    def __init__(self, base: str, size: int | None, delay: int, lateness: int = 0,
                 slide: int | None = None):
        self.base, self.size, self.delay, self.lateness = base, size, delay, lateness
        self.slide = slide or size

    def _earlier(self, spark: SparkSession, batch_id: int) -> int | None:
        maxes = f"{self.base}/maxes"
        spark.createDataFrame([], _MAXES).write.mode("append").parquet(f"{maxes}/none")
        found = spark.read.schema(_MAXES).option("recursiveFileLookup", "true").parquet(maxes)
        return found.where(F.col("batch") < batch_id).agg(F.max("max_ts")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earlier_ts = self._earlier(batch.sparkSession, batch_id)
        rows = batch.select("seq", "id", "timestamp", "temperature").persist()
        try:
            marked = lateness.with_watermark(rows, 0, out="_before")
            seen = F.greatest(F.col("_before"), F.lit(earlier_ts).cast("bigint"))
            if self.size is None:
                # Row rule: a reading at or behind the watermark is late.
                end = F.col("timestamp")
            else:
                # The last window holding the reading ends latest.
                end = lateness.tumbling_start(F.col("timestamp"), self.slide) + self.size
            late = F.coalesce(seen - self.delay >= end + self.lateness, F.lit(False))
            kept = marked.where(~late).drop("_before")
            kept.write.mode("overwrite").parquet(f"{self.base}/kept/batch={batch_id:012d}")
            too_late = marked.where(late).withColumn("watermark", seen - self.delay)
            too_late.drop("_before").write.mode("overwrite").parquet(
                f"{self.base}/late/batch={batch_id:012d}")
            rows.agg(F.lit(batch_id).cast("bigint").alias("batch"),
                     F.max("timestamp").alias("max_ts")).write.mode("append").parquet(
                f"{self.base}/maxes/{batch_id:012d}")
        finally:
            rows.unpersist()


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    """The late output of a run: readings too late for their window, with the watermark."""
    return spark.read.schema(KEPT_SCHEMA + ", watermark BIGINT").option(
        "recursiveFileLookup", "true").parquet(f"{base}/late")


def final_windows(spark: SparkSession, source: DataFrame, base: str, size: int = 10,
                  delay: int = 1, flush: bool = True, lateness: int = 0,
                  aggs: list | None = None) -> DataFrame:
    """Run both stages over ``source`` (a readings stream) and return the emitted windows.

    Output: ``id, window_start`` and the aggregates (by default ``cnt`` and
    ``avg_temp``); ``late_rows(spark, base)`` gives the readings dropped as
    late.  With ``lateness`` a window accepts late updates for that long after
    it fires and is emitted once, with its corrected content, when that time
    has passed.
    """
    ordered.each_run(source, base, PerReadingLateFilter(base, size, delay, lateness))
    if flush:
        spark.createDataFrame([(-1, None, _FAR_FUTURE, None)], KEPT_SCHEMA) \
            .write.mode("ignore").parquet(f"{base}/kept/end-of-input")
    kept = (spark.readStream.schema(KEPT_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(f"{base}/kept"))
    timed = kept.withColumn("ts", F.timestamp_seconds("timestamp")) \
        .withWatermark("ts", f"{delay + lateness} seconds")
    if aggs is None:
        aggs = [F.count(F.lit(1)).alias("cnt"), exact_avg(F.col("temperature")).alias("avg_temp")]
    windows = timed.groupBy("id", F.window("ts", f"{size} seconds").alias("w")).agg(*aggs)
    out = windows.select("id", F.col("w.start").alias("window_start"),
                         *[c for c in windows.columns if c not in ("id", "w")])
    runner.finish(runner.write_parquet(out, f"{base}/out", f"{base}/chk-out"))
    return spark.read.parquet(f"{base}/out").where(F.col("id").isNotNull())
