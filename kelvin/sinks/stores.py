"""Sinks into keyed external stores: key-value hashes, search indexes, databases.

Every writer first reduces its input to what the store must finally hold
(one row per key where last-write-wins), so partitions never race on a key
and a replayed batch writes the same values again.  Rows then go to the
store from each partition through a client built on the executor by
``client_factory()``: connections are opened once per partition and requests
are batched.  The client is an argument, so jobs run against any store that
offers the few calls used here, and tests pass an in-process client.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.session import ship_package


class HashClient(Protocol):
    def hset_many(self, name: str, mapping: dict[str, str]) -> None: ...
    def close(self) -> None: ...


class IndexClient(Protocol):
    def bulk(self, index: str, docs: list[dict]) -> None: ...
    def close(self) -> None: ...


def last_per_key(df: DataFrame, key: str, order: Column | str,
                 values: list[str]) -> DataFrame:
    """The ``values`` of each key's row with the greatest ``order``.

    ``max_by`` is combined map-side, so a hot key costs one partial row per
    input partition.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    best = F.max_by(F.struct(*[F.col(v) for v in values]), order_col).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{v}").alias(v)
                                                   for v in values])


def _send(rows: Iterable, client_factory: Callable, send: Callable, batch: int) -> None:
    client = client_factory()
    try:
        chunk = []
        for row in rows:
            chunk.append(row)
            if len(chunk) >= batch:
                send(client, chunk)
                chunk = []
        if chunk:
            send(client, chunk)
    finally:
        client.close()


def write_hash(df: DataFrame, name: str, client_factory: Callable[[], HashClient],
               field: str = "field", value: str = "value", batch: int = 1000) -> None:
    """Set ``field -> value`` in hash ``name``; rows must be unique per field."""
    def send(client, chunk):
        client.hset_many(name, {r[field]: r[value] for r in chunk})

    ship_package(df.sparkSession)
    df.select(field, value).foreachPartition(
        lambda rows: _send(rows, client_factory, send, batch))


def write_index(df: DataFrame, index: str, client_factory: Callable[[], IndexClient],
                doc_id: str = "doc_id", batch: int = 500,
                version: str | None = None) -> None:
    """Bulk-index one document per row under ``doc_id``.

    With ``version`` the store keeps a document only if its version is greater
    than the stored one (external versioning); conflicts are skipped.
    """
    def send(client, chunk):
        docs = []
        for r in chunk:
            d = r.asDict()
            doc = {"_id": d.pop(doc_id), "_source": d}
            if version:
                doc["_version"] = d[version]
            docs.append(doc)
        client.bulk(index, docs)

    ship_package(df.sparkSession)
    df.foreachPartition(lambda rows: _send(rows, client_factory, send, batch))


def upsert_documents_stream(df: DataFrame, index: str, client_factory: Callable[[], IndexClient],
                            key: str, checkpoint: str, available_now: bool = True):
    """Keep one JSON document per key of an updating aggregate in an index.

    The query runs in ``update`` mode: each micro-batch carries the changed
    rows, which are written under their key, replacing the stored document.
    A replayed batch writes the same documents again.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(F.col(key).cast("string").alias("doc_id"),
                            F.to_json(F.struct(*[F.col(c) for c in batch.columns])).alias("doc"))
        write_index(docs, index, client_factory)

    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def put_in_folder(df: DataFrame, path: str, batch: int = 0) -> None:
    """Write rows to a keyed store that is a folder, for jobs without a server to write to.

    Nothing is replaced on disk: ``read_folder`` picks each key's row.  So a
    batch that is written again under its number changes nothing.
    """
    df.withColumn("_batch", F.lit(batch)).write.mode("append").parquet(path)


def read_folder(spark: SparkSession, path: str, schema: str, key: str,
                version: str | None = None) -> DataFrame:
    """One row per key of a folder that ``put_in_folder`` wrote.

    The last batch wins.  With ``version`` the greatest version does, and of
    equal ones the first, as in a store with external versions.  The rows of
    one key within a batch must be equal, or differ in their version.
    """
    rows = spark.read.schema(f"{schema}, _batch int").parquet(path)
    columns = [c for c in rows.columns if c != "_batch"]
    order = F.struct(version, -F.col("_batch")) if version else F.col("_batch")
    return last_per_key(rows, key, order, [c for c in columns if c != key]).select(*columns)
