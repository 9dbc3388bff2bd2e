"""User-defined functions for the DataFrame API and SQL.

Scalar and table functions are registered as SQL functions
(``CREATE TEMPORARY FUNCTION ... RETURN``): Spark inlines their bodies into
the plan, so they run in generated code like any built-in and are callable
from SQL, including ``LATERAL`` joins.

Aggregates follow the accumulator pattern (create, accumulate, merge, get
value).  ``ColumnAggregate`` states the accumulator as built-in aggregate
columns and the result as an expression over them, so Spark merges partial
accumulators map-side.  ``register_pandas_aggregate`` offers the same function
to SQL as a grouped-aggregate pandas UDF, which sees whole groups in Python and
is the slower path.

``map_partitions_with_setup`` runs a user map, flat-map or filter with
per-task setup and teardown over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.session import ship_package

# The JVM string hash of ``s`` folded over UTF-16 code units, unsigned.
_HASH_BODY = """CASE WHEN s IS NULL THEN NULL ELSE (
    CASE WHEN length(hex(encode(s, 'UTF-16BE'))) = 0 THEN CAST(0 AS BIGINT)
    ELSE aggregate(
        transform(sequence(0, length(hex(encode(s, 'UTF-16BE'))) DIV 4 - 1),
                  i -> CAST(conv(substring(hex(encode(s, 'UTF-16BE')), i * 4 + 1, 4), 16, 10)
                            AS BIGINT)),
        CAST(0 AS BIGINT), (h, u) -> pmod(h * 31 + u, 4294967296)) END) END"""


def register_hash_code(spark: SparkSession, name: str = "hash_code", factor: int = 23,
                       offset: int = -10000) -> str:
    """Register ``name(s STRING) -> INT``: the string hash times ``factor`` plus ``offset``."""
    signed = f"(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END)"
    scaled = f"pmod({signed} * {int(factor)} + ({int(offset)}), 4294967296)"
    body = (f"SELECT CAST(CASE WHEN r >= 2147483648 THEN r - 4294967296 ELSE r END AS INT) "
            f"FROM (SELECT {scaled} AS r FROM (SELECT {_HASH_BODY} AS h))")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN ({body})")
    return name


def register_split(spark: SparkSession, name: str = "split_words", sep: str = "_") -> str:
    """Register table function ``name(s STRING) -> (word STRING, length INT)``.

    Cuts at every ``sep``; empty pieces at the end are dropped, other empty
    pieces are kept, an empty string gives one empty piece and a string of
    only separators gives none.  ``length`` counts code points.
    """
    q = sep.replace("\\", "\\\\").replace("'", "\\'")
    rx = "\\\\" + q if not q.isalnum() else q
    body_str = f"regexp_replace(s, '({rx})+$', '')"
    pieces = (f"CASE WHEN s = '' THEN array('') WHEN {body_str} = '' THEN array() "
              f"ELSE split({body_str}, '{rx}', -1) END")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
              f"RETURNS TABLE(word STRING, length INT) "
              f"RETURN SELECT w, CAST(char_length(w) AS INT) FROM "
              f"(SELECT explode({pieces}) AS w)")
    return name


@dataclass(frozen=True)
class ColumnAggregate:
    """An accumulator-based aggregate stated with built-in aggregate columns.

    ``fields`` maps accumulator field names to a function of the input column
    giving that field's aggregate (for example ``sum`` and ``count``);
    ``result`` turns the accumulator fields into the final value.  Partial
    accumulators are merged by Spark, map-side first.
    """

    fields: dict[str, Callable[[Column], Column]]
    result: Callable[[dict[str, Column]], Column]

    def __call__(self, value: Column | str) -> Column:
        col = F.col(value) if isinstance(value, str) else value
        acc = {name: make(col) for name, make in self.fields.items()}
        return self.result(acc)


def _real(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


# Mean of the real (not null, not NaN) values; null when there are none.
average = ColumnAggregate(
    fields={"sum": lambda c: F.sum(_real(c).cast("decimal(38,18)")),
            "count": lambda c: F.count(_real(c))},
    result=lambda acc: acc["sum"].cast("double") / acc["count"])


@dataclass(frozen=True)
class TableAggregate:
    """An aggregate that gives several rows for each group, in three parts of the user's own.

    ``accumulate`` names the accumulators and gives each as an aggregate of the
    rows; ``merge`` gives each as an aggregate of partial accumulators; ``emit``
    turns the merged accumulators into structs, one for each output row.  Any
    split of a group's rows must lead to the same accumulators.
    """

    accumulate: Callable[[], dict[str, Column]]
    merge: Callable[[dict[str, Column]], dict[str, Column]]
    emit: Callable[[dict[str, Column]], list[Column]]


_TABLE_AGGREGATES: dict[str, TableAggregate] = {}


def register_table_aggregate(name: str, aggregate: TableAggregate) -> str:
    """Make ``aggregate`` available to ``table_aggregate`` under ``name``."""
    _TABLE_AGGREGATES[name] = aggregate
    return name


def table_aggregate(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the emitted columns of a registered table aggregate.

    Each partition's rows of a group are accumulated first, then merged.
    """
    found = _TABLE_AGGREGATES[name]
    parts = df.withColumn("_part", F.spark_partition_id()).groupBy(*keys, "_part").agg(
        *(column.alias(field) for field, column in found.accumulate().items()))
    fields = {field: F.col(field) for field in parts.columns if field not in (*keys, "_part")}
    whole = parts.groupBy(*keys).agg(
        *(column.alias(field) for field, column in found.merge(fields).items()))
    return whole.select(*keys, F.inline(F.array(*found.emit(fields))))


def register_pandas_aggregate(spark: SparkSession, name: str,
                              fn: Callable[[pd.Series], float],
                              return_type: str = "double") -> str:
    """Register a grouped-aggregate pandas UDF ``name(col)`` for SQL."""
    ship_package(spark)
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return name


def pandas_average(values: pd.Series) -> float | None:
    """Mean of the real values of one group (the SQL form of ``average``)."""
    real = values.dropna()
    return float(real.mean()) if len(real) else None


def map_partitions_with_setup(df: DataFrame, setup: Callable[[], object],
                              fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                              schema: str, teardown: Callable[[object], None] | None = None
                              ) -> DataFrame:
    """Apply ``fn(resource, batch)`` to Arrow batches, with setup and teardown per task.

    ``setup`` runs once per task before the first batch and ``teardown`` once
    after the last, even when ``fn`` fails.  ``fn`` may return fewer rows
    (a filter) or more (a flat map) than it receives.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            if teardown is not None:
                teardown(resource)

    return df.mapInPandas(run, schema)
