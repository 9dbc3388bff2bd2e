"""Showing results under a label, for tables and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def show_labeled(df: DataFrame, label: str, n: int = 20) -> None:
    """Print the first ``n`` rows with a leading ``label`` column."""
    df.select(F.lit(label).alias("label"), *df.columns).show(n, truncate=False)


def console_stream(df: DataFrame, label: str, checkpoint: str, n: int = 20,
                   output_mode: str = "append") -> StreamingQuery:
    """Print each micro-batch of a stream under ``label``."""
    return (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: show_labeled(batch, f"{label}#{batch_id}", n))
            .start())
