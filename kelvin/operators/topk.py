"""Per-group top-k by value (a table aggregate that emits several rows per group).

Ranks are consecutive (``row_number``): equal values take separate ranks and
every real value ranks, negatives included, with no placeholder rows.  Spark
applies the ``rank <= k`` limit inside each partition before the shuffle
(window group limit), so only ``k`` rows per group and partition move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: list[str], value: str, k: int = 2,
          tie_break: str | None = "seq", rank: str = "rank") -> DataFrame:
    """Rows holding the ``k`` highest ``value`` per group, with their rank."""
    order = [F.desc(value)] + ([F.asc(tie_break)] if tie_break else [])
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("int"))
