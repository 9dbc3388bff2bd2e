"""Running aggregates in a key's order that stay balanced when one key is hot.

A running aggregate ("lowest so far", "count so far", "previous value") is a
window over ``ROWS UNBOUNDED PRECEDING`` per key.  Spark runs such a window in
one task per key, so a sensor that sends a third of all readings would put a
third of the data into one task.  ``running`` avoids that with a two-level
prefix scan:

1. Cut the order column into buckets of about ``rows_per_bucket`` rows, at
   approximate quantiles, so every bucket holds a similar share of all rows.
2. Shuffle once by ``(key, bucket)``; drop re-delivered copies there and run
   the window inside each ``(key, bucket)`` group.
3. Fold each group into one partial row, take the prefix of those partials
   across earlier buckets of the same key (a table of at most
   ``keys x buckets`` rows), and join it back.  Where copies are dropped, both
   steps read the same shuffled rows, so the input is scanned once.

The number of tasks in step 2 follows the number of buckets, so a
task's share of rows does not grow with the table, and its memory stays bounded.

The aggregates are associative (sum, count, min, max, last, recent), so combining the
prefix of earlier buckets with the in-bucket window gives exactly the
single-window result.  When the data fits one bucket the plain window is used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
# Key and bucket in one struct.  It is never null, so a join on it adds no filters to one of its
# sides, which would keep the sides from sharing a shuffle; and null keys meet like others.
GROUP = "_bucket_group"
DEFAULT_ROWS_PER_BUCKET = 1_000_000
TASKS_PER_BUCKET = 4
_OPS = ("sum", "count", "min", "max", "last", "recent")


@dataclass(frozen=True)
class Fold:
    """One running aggregate.

    ``op`` is ``sum``, ``count``, ``min``, ``max``, ``last`` (the value of
    ``expr`` on the latest row of the frame, nulls included) or ``recent`` (the
    values on its latest ``size`` rows, oldest first, nulls included).  With
    ``inclusive=False`` the frame ends at the row before the current one, which
    gives "previous" and "greatest so far, before this row"; ``recent`` always
    includes the current row.  ``expr`` must not use the key columns.
    """

    name: str
    op: str
    expr: Column | str
    inclusive: bool = True
    size: int = 0

    def __post_init__(self):
        if self.op not in _OPS:
            raise ValueError(f"unknown fold {self.op!r}; use one of {_OPS}")
        if self.op == "recent" and (self.size < 1 or not self.inclusive):
            raise ValueError("recent needs a size of 1 or more and includes the current row")

    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def _agg(fold: Fold, order: list[str]) -> Column:
    value = fold.column()
    if fold.op == "sum":
        return F.sum(value)
    if fold.op == "count":
        return F.count(value)
    if fold.op == "min":
        return F.min(value)
    if fold.op == "max":
        return F.max(value)
    return F.max(F.struct(*[F.col(c) for c in order], value.alias("v")))


def _over(fold: Fold, order: list[str], w) -> Column:
    """The in-partition running value of ``fold`` for window ``w`` (ordered, no frame).

    ``last`` needs no aggregate: up to and including a row it is the row
    itself, and up to the row before it is ``lag``; both are cheaper than a
    running ``max`` over a growing frame.
    """
    if fold.op == "last":
        current = F.struct(*[F.col(c) for c in order], fold.column().alias("v"))
        return current if fold.inclusive else F.lag(current).over(w)
    if fold.op == "recent":
        return F.collect_list(F.struct(fold.column().alias("v"))).over(
            w.rowsBetween(1 - fold.size, Window.currentRow))
    frame = w.rowsBetween(Window.unboundedPreceding,
                          Window.currentRow if fold.inclusive else -1)
    return _agg(fold, order).over(frame)


def _prefix(fold: Fold, total: Column, w) -> Column:
    """The totals of all earlier buckets, combined; ``w`` holds a key's buckets in order."""
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    if fold.op == "recent":
        # Every bucket has a row at least, so ``size`` buckets have enough of them.
        return F.flatten(F.collect_list(total).over(w.rowsBetween(-fold.size, -1)))
    if fold.op in ("sum", "count"):
        return F.sum(total).over(before)
    if fold.op == "min":
        return F.min(total).over(before)
    return F.max(total).over(before)


def _combine(fold: Fold, before: Column, within: Column) -> Column:
    if fold.op == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if fold.op == "sum":
        return (F.when(before.isNull(), within)
                .when(within.isNull(), before)
                .otherwise(before + within))
    if fold.op == "min":
        return F.least(before, within)
    if fold.op == "recent":
        both = F.concat(before, within)
        return F.slice(both, F.greatest(F.size(both) - fold.size, F.lit(0)) + 1, fold.size)
    return F.greatest(before, within)


def _finish(fold: Fold, value: Column) -> Column:
    return value.getField("v") if fold.op in ("last", "recent") else value


def bucket_count(df: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 min_buckets: int = 1, rows: int | None = None) -> int:
    """Buckets needed to keep each at about ``rows_per_bucket`` rows.

    ``rows`` may give an upper bound known without a pass over ``df`` (such as
    the source table's row count from file footers); otherwise ``df`` is
    counted.
    """
    if rows is None:
        rows = df.count()
    return max(int(min_buckets), math.ceil(rows / max(1, rows_per_bucket)), 1)


def add_bucket(df: DataFrame, order_col: str, buckets: int,
               out: str = BUCKET) -> DataFrame:
    """Add a bucket number that never decreases as ``order_col`` grows.

    Boundaries are approximate quantiles of the order column, so buckets hold
    similar row counts whatever the spread of the values.  Only the boundary
    list (one number per bucket) reaches the driver.
    """
    if buckets <= 1:
        return df.withColumn(out, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    probe = df.select(F.col(order_col).cast("double").alias("_o"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = probe.approxQuantile("_o", probs, 1.0 / (4 * buckets))
    inner = sorted({c for c in cuts if not math.isnan(c)})
    if not inner:  # no rows, or one order value only
        return df.withColumn(out, F.lit(0))
    splits = [-math.inf] + inner + [math.inf]
    tmp = "_order_as_double"
    staged = df.withColumn(tmp, F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out,
                          handleInvalid="keep").transform(staged)
    return bucketed.withColumn(out, F.col(out).cast("int")).drop(tmp)


def running(df: DataFrame, keys: list[str], order: list[str], folds: list[Fold], *,
            distinct_on: list[str] | None = None,
            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
            min_buckets: int = 1, buckets: int | None = None,
            keep_bucket: bool = False, rows: int | None = None) -> DataFrame:
    """Add one column per fold: the running aggregate per key in ``order``.

    ``order`` must identify a row within its key; its first column is numeric
    and decides the bucket.  ``distinct_on`` names columns whose equal values
    mark copies of one row, and copies must agree in every column; they are
    dropped after the shuffle, where they meet, so de-duplication costs no
    extra exchange.  With no ``keys`` the
    scan runs over the whole table, still split into balanced buckets.

    A frame from an earlier scan with ``keep_bucket=True`` is scanned with the
    same buckets, so chained scans share one bucketing and one partitioning.
    """
    keys = list(keys)
    order = list(order)
    columns = [c for c in df.columns if c != GROUP]
    reuse = GROUP in df.columns
    nb = 2 if reuse else (buckets if buckets is not None
                          else bucket_count(df, rows_per_bucket, min_buckets, rows))
    if nb <= 1 and keys:
        parts = df
        if distinct_on:
            parts = df.repartition(*keys).distinct()
        w = Window.partitionBy(*keys).orderBy(*order)
        for fold in folds:
            parts = parts.withColumn(fold.name, _finish(fold, _over(fold, order, w)))
        return parts

    parts = df.drop(*keys)
    if not reuse:
        parts = add_bucket(df, order[0], max(nb, 1)).withColumn(
            GROUP, F.struct(*keys, BUCKET)).drop(*keys, BUCKET)
        parts = parts.repartition(nb * TASKS_PER_BUCKET, GROUP)
    if distinct_on:
        parts = parts.distinct()

    w = Window.partitionBy(GROUP).orderBy(*order)
    within = parts
    for i, fold in enumerate(folds):
        within = within.withColumn(f"_within_{i}", _over(fold, order, w))

    last = F.struct(*order)
    totals = within.groupBy(GROUP).agg(*[
        (F.max_by(f"_within_{i}", last) if fold.op == "recent" else _agg(fold, order))
        .alias(f"_total_{i}") for i, fold in enumerate(folds)])
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    prefix = totals.select("*", f"{GROUP}.*").select(GROUP, *[
        _prefix(fold, F.col(f"_total_{i}"), across).alias(f"_before_{i}")
        for i, fold in enumerate(folds)])

    out = within.join(prefix, GROUP, "left")
    new = {fold.name: _finish(fold, _combine(fold, F.col(f"_before_{i}"), F.col(f"_within_{i}")))
           for i, fold in enumerate(folds)}
    return out.select(
        *[F.col(f"{GROUP}.{c}").alias(c) if c in keys else F.col(c)
          for c in columns if c not in new],
        *[value.alias(name) for name, value in new.items()], *([GROUP] if keep_bucket else []))
