"""User callbacks as sinks, for tables and streams.

A callback sink gets each output row with a resource opened once per
partition (a connection, a file) and closed after the partition, also when
the callback fails.  For a stream the same callback runs per micro-batch
through ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from kelvin.session import ship_package


def foreach_partition(df: DataFrame, open_fn: Callable[[], object],
                      process: Callable[[object, Row], None],
                      close_fn: Callable[[object], None] | None = None) -> None:
    """Run ``process(resource, row)`` for every row, one resource per partition."""
    ship_package(df.sparkSession)

    def run(rows):
        resource = open_fn()
        try:
            for row in rows:
                process(resource, row)
        finally:
            if close_fn is not None:
                close_fn(resource)

    df.foreachPartition(run)


def foreach_stream(df: DataFrame, open_fn: Callable[[], object],
                   process: Callable[[object, Row], None],
                   close_fn: Callable[[object], None] | None, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """The streaming form: the callback runs over each micro-batch's rows."""
    writer = (df.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _id: foreach_partition(batch, open_fn, process,
                                                                  close_fn)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
