"""Text files that roll by size and by time.

Every part file lies in a folder of its own below its bucket:
``bucket=<value>/part=<batch>-<slot>-<share>-<number>``.  A part is closed as soon as it
holds ``max_bytes``, so it is longer than that by less than one line, and holds
lines whose clocks lie in the same slot of ``max_seconds``.  Spark moves a
batch's files to their place when all of its tasks are done: a failed task
leaves nothing behind that a reader could see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# A slot is dealt to several tasks if it has more bytes than this many full parts.
PARTS_PER_TASK = 8


def with_parts(lines: DataFrame, clock: str, max_bytes: int, max_seconds: int,
               batch: int = 0) -> DataFrame:
    """``bucket, part, value`` for the columns ``bucket``, ``value`` and ``clock`` of ``lines``.

    A busy slot is shared out by a hash of its lines, so no task holds a whole one.
    """
    sized = lines.select(
        "bucket", "value", F.col(clock).alias("clock"),
        F.floor(F.unix_seconds(clock) / max_seconds).alias("slot"),
        (F.coalesce(F.octet_length("value"), F.lit(0)) + 1).cast("long").alias("size"))
    shares = sized.groupBy("bucket", "slot").agg(
        F.ceil(F.sum("size") / (PARTS_PER_TASK * max_bytes)).alias("shares"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("bucket", "slot")]
    dealt = sized.alias("s").join(shares.alias("t"), same).select(
        "s.*", F.pmod(F.xxhash64("clock", "value"), "shares").alias("share"))
    before = F.coalesce(F.sum("size").over(
        Window.partitionBy("bucket", "slot", "share").orderBy("clock", "value")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return dealt.select("bucket", F.concat_ws(
        "-", F.lit(str(batch)), F.coalesce(F.col("slot").cast("string"), F.lit("none")),
        F.col("share").cast("string"), F.floor(before / max_bytes).cast("string")).alias("part"),
        "value")


def stream_rolling_lines(lines: DataFrame, path: str, checkpoint: str, clock: str,
                         max_bytes: int = 128 << 20, max_seconds: int = 900) -> StreamingQuery:
    """Write the stream's ``value`` texts below ``path``, one folder for each ``bucket``.

    A batch that is repeated after a restart replaces its own parts and no
    others.  ``checkpoint`` numbers the batches, so it belongs to ``path``.
    """
    def write(batch: DataFrame, number: int) -> None:
        (with_parts(batch, clock, max_bytes, max_seconds, number)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "part").text(path))

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
