"""Aggregates written in Python, merged from the parts that tasks computed.

An ``Accumulator`` says how a value is created, takes in rows, merges with another
and gives its result.  Each task adds up its own rows of a group, so only one small
value for each task and group is shuffled, and no task sees a whole hot group.  The
values can also be kept and merged later, which is how sessions that grow together
are corrected.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kelvin.session import ship_package

STATE = "_state"
_ROWS_AT_ONCE = 10_000


class Accumulator(ABC):
    """An aggregate of the user's own.

    Values may be anything that can be pickled.  Merging must not depend on how
    rows were split, so it has to be associative and commutative.  ``returns``
    names and types the result's columns.
    """

    returns: str

    @abstractmethod
    def create(self) -> object:
        """The value of no rows."""

    @abstractmethod
    def add(self, value: object, rows: dict[str, np.ndarray]) -> object:
        """``value`` with some rows of the group; ``rows`` holds an array for each column."""

    @abstractmethod
    def merge(self, left: object, right: object) -> object:
        """One value for the rows of both."""

    @abstractmethod
    def result(self, value: object) -> tuple:
        """The group's result, one entry for each column of ``returns``."""


def _groups(batch: pa.RecordBatch, keys: int) -> list[tuple[int, int]]:
    """Runs of rows with equal keys; nulls are equal to each other."""
    codes = np.stack([column.dictionary_encode(null_encoding="encode").indices.to_numpy()
                      for column in batch.columns[:keys]])
    changes = np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1
    return list(pairwise([0, *changes.tolist(), len(batch)]))


def _fold(batches: Iterator[pa.RecordBatch], keys: int, start, take, finish,
          schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Fold sorted rows group by group; a group may run on over several batches."""
    names, values, current, held = [], [], None, None

    def rows() -> pa.RecordBatch:
        columns = list(zip(*(n + finish(v) for n, v in zip(names, values, strict=True)),
                           strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for batch in batches:
        if not len(batch):
            continue
        arrays = {name: batch.column(i).to_numpy(zero_copy_only=False)
                  for i, name in enumerate(batch.schema.names) if i >= keys}
        groups = _groups(batch, keys)
        starts = pa.array([first for first, _ in groups])
        own = zip(*(batch.column(i).take(starts).to_pylist() for i in range(keys)), strict=True)
        for name, (first, end) in zip(own, groups, strict=True):
            # Only a batch's first group can go on from the batch before.  NaN keys are one
            # group, though NaN is not equal to itself.
            if held is None or first or repr(name) != repr(current):
                if held is not None:
                    names.append(current)
                    values.append(held[0])
                    if len(names) >= _ROWS_AT_ONCE:
                        yield rows()
                        names, values = [], []
                current, held = name, (start(),)
            held = (take(held[0], {n: a[first:end] for n, a in arrays.items()}),)
    if held is not None:
        names.append(current)
        values.append(held[0])
        yield rows()


def _schema(df: DataFrame, keys: list[str], more: str) -> T.StructType:
    return T.StructType([*(df.schema[k] for k in keys), *T.DataType.fromDDL(more).fields])


def partial_values(df: DataFrame, keys: list[str], accumulator: Accumulator) -> DataFrame:
    """``keys, _state``: for each task and group one pickled value."""
    ship_package(df.sparkSession)
    schema = _schema(df, keys, f"{STATE} binary")
    arrow = to_arrow_schema(schema)
    rows = df.select(*keys, *(c for c in df.columns if c not in keys)).sortWithinPartitions(*keys)
    return rows.mapInArrow(lambda batches: _fold(
        batches, len(keys), accumulator.create, accumulator.add,
        lambda value: (pickle.dumps(value),), arrow), schema)


def merged(partials: DataFrame, keys: list[str], accumulator: Accumulator,
           results: bool = True) -> DataFrame:
    """Merge pickled values group by group, into results or (``results=False``) values again."""
    ship_package(partials.sparkSession)
    schema = _schema(partials, keys, accumulator.returns if results else f"{STATE} binary")
    arrow = to_arrow_schema(schema)

    def take(value: object, rows: dict[str, np.ndarray]) -> object:
        for state in rows[STATE]:
            value = accumulator.merge(value, pickle.loads(state))
        return value

    def finish(value: object) -> tuple:
        return tuple(accumulator.result(value)) if results else (pickle.dumps(value),)

    rows = partials.select(*keys, STATE).repartition(*keys).sortWithinPartitions(*keys)
    return rows.mapInArrow(lambda batches: _fold(batches, len(keys), accumulator.create, take,
                                                 finish, arrow), schema)


def results(values: DataFrame, accumulator: Accumulator) -> DataFrame:
    """``values`` with the accumulator's result in place of the pickled value of each row."""
    ship_package(values.sparkSession)
    keys = [c for c in values.columns if c != STATE]
    schema = _schema(values, keys, accumulator.returns)
    arrow = to_arrow_schema(schema)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = zip(*(accumulator.result(pickle.loads(state))
                              for state in batch.column(len(keys)).to_pylist()), strict=True)
                columns = [*batch.columns[:len(keys)], *found]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return values.select(*keys, STATE).mapInArrow(convert, schema)


def accumulate(df: DataFrame, keys: list[str], accumulator: Accumulator) -> DataFrame:
    """``keys`` and the accumulator's result for every group of ``df``.

    The accumulator sees the columns of ``df`` beside the keys, so select those
    that it needs first.
    """
    return merged(partial_values(df, keys, accumulator), keys, accumulator)


class MeanTemperature(Accumulator):
    """How many readings there were, and the mean of their temperatures (null if none is real).

    Temperatures are summed as whole billionths, so no split of the rows changes the result.
    """

    returns = "cnt long, avg_temperature double"

    def create(self) -> tuple[int, int, int]:
        return 0, 0, 0

    def add(self, value: tuple, rows: dict[str, np.ndarray]) -> tuple:
        temperatures = rows["temperature"].astype(float).tolist()
        real = [round(t * 10 ** 9) for t in temperatures if t == t]  # NaN is not equal to itself
        return self.merge(value, (len(temperatures), len(real), sum(real)))

    def merge(self, left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], left[1] + right[1], left[2] + right[2]

    def result(self, value: tuple) -> tuple:
        rows, real, billionths = value
        return rows, billionths / (real * 10 ** 9) if real else None
