"""Publishing rows to a message topic.

Rows become ``key``/``value`` records, the columns Spark's Kafka sink
expects: the value is a text form of the row (a record string or CSV), the
key optionally a column such as the sensor id, which keeps one sensor's
records in one topic partition and so in order.  The writers need Spark's
Kafka connector on the class path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def records(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """``key, value`` records (UTF-8 text) for a topic."""
    return df.select((key.cast("string") if key is not None else F.lit(None).cast("string"))
                     .alias("key"), value.cast("string").alias("value"))


def publish(df: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Write a table's records to ``topic``."""
    writer = (df.write.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str,
                   **options: str) -> StreamingQuery:
    """Write a stream's records to ``topic``; the checkpoint tracks committed batches."""
    writer = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic).option("checkpointLocation", checkpoint))
    for k, v in options.items():
        writer = writer.option(k, v)
    return writer.start()
