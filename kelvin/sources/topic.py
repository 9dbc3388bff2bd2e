"""Topic records: decoding payloads and reading a topic as a stream.

Records carry ``key, value, topic, partition, offset, timestamp`` as a
message-queue consumer sees them; ``(partition, offset)`` identifies one.
The same columns come from Spark's Kafka source, so these functions work on a
live topic (``kafka_stream``) and on landed copies of a topic alike.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.sources.lines import parse_text


def utf8_text(value: Column) -> Column:
    """The payload as UTF-8 text; null when it is null or not valid UTF-8."""
    raw = value.cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def decode_records(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records with their payload decoded and parsed as a CSV reading.

    Adds ``text`` and the parsed ``bad, id, timestamp, temperature``; the
    record's own ``timestamp`` (producer time) is kept as ``record_ts``.
    """
    keep = list(keep if keep is not None else ["partition", "offset", "timestamp"])
    renamed = [F.col(c).alias("record_ts") if c == "timestamp" else F.col(c) for c in keep]
    names = ["record_ts" if c == "timestamp" else c for c in keep]
    staged = df.select(*renamed, utf8_text(F.col("value")).alias("text"))
    return parse_text(staged, "text", names + ["text"])


def kafka_stream(spark: SparkSession, servers: str, topic: str, group_id: str,
                 starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to a live topic under a consumer group.

    Progress is kept in the query's checkpoint, so a restarted query resumes
    after the last committed offsets.  Needs Spark's Kafka connector on the
    class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("kafka.group.id", group_id)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def first_offsets(records: DataFrame, start: str | datetime | dict[int, int],
                  begun: bool = False) -> dict[int, int]:
    """Where to begin in each topic partition of ``records``: one number for each partition.

    ``start`` is ``earliest``, ``latest`` (only what comes after these records), a time
    (the first record sent at or after it, and all behind it) or the offsets
    themselves; partitions that they leave out begin at their earliest record.
    ``begun`` tells that reading began before these records came, so a partition that
    is new by then is read from its beginning even with ``latest``.
    """
    offset, partitions = F.col("offset"), records.groupBy("partition")
    if isinstance(start, datetime):
        found = partitions.agg(F.min(F.when(F.col("timestamp") >= F.lit(start), offset)))
    elif start == "latest" and not begun:
        found = partitions.agg(F.max(offset) + 1)
    elif start in ("earliest", "latest") or isinstance(start, dict):
        found = partitions.agg(F.min(offset))
    else:
        raise ValueError(f"no place to start from: {start!r}")
    given = start if isinstance(start, dict) else {}
    return {p: given.get(p, first) for p, first in found.collect() if first is not None}


def unread(records: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Records at or after their partition's offset; partitions without one give nothing."""
    if not offsets:
        return records.where(F.lit(False))
    place = F.create_map(*(F.lit(x) for pair in offsets.items() for x in pair))
    return records.where(F.col("offset") >= F.try_element_at(place, F.col("partition")))
