"""Exact top-k search by inner product, in tiles.

Queries and candidates are cut into tiles: matrices of a bounded number of
vectors.  Every pair of tiles is one matrix product, from which each query
keeps its best few; a task merges the lists of its pairs, and a window merges
those of all tasks.  Scores are exact integers.

Vectors that are null, empty or hold a null or non-finite component take no
part.  Vectors of another dimension than the query's are no candidates for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kelvin.session import ship_package, staged


def integer_vectors(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component; null if the vector can't take part."""
    usable = vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(
        vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _tiles(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Rows (id, vector) as matrices of up to ``rows`` vectors of one dimension."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def tile(size: int, ids: list, parts: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "size": pa.array([size], pa.int32()),
                "ids": pa.array([np.concatenate(ids).tobytes()], pa.binary()),
                "matrix": pa.array([np.concatenate(parts).tobytes()], pa.binary())})

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            begins = np.concatenate([[0], np.cumsum(lengths)])
            for size in np.unique(lengths):
                own = np.flatnonzero(lengths == size)
                matrix = flat[begins[own][:, None] + np.arange(size)]
                known = held.setdefault(int(size), ([], []))
                for first in range(0, len(own), rows):
                    known[0].append(ids[own][first:first + rows])
                    known[1].append(matrix[first:first + rows])
                    if sum(map(len, known[0])) >= rows:
                        yield tile(int(size), *known)
                        known = held[int(size)] = ([], [])
        for size, (ids, parts) in held.items():
            if ids:
                yield tile(size, ids, parts)

    return vectors.mapInArrow(
        build, f"{prefix}_size int, {prefix}_ids binary, {prefix}_matrix binary")


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer products; in floating point where that is exact, as it is faster."""
    most = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    if most < 2 ** 53:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    return queries @ candidates.T


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row; equal scores go by the smaller id."""
    if scores.shape[1] > 4 * k:
        # Whatever ties with the k-th score stays in until ids decide.
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
        width = int((scores >= least).sum(axis=1).max())
        if width < scores.shape[1] // 2:
            near = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            ids, scores = np.take_along_axis(ids, near, 1), np.take_along_axis(scores, near, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 20,
                 tile_rows: int = 2048) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both inputs have the columns ``vec_id`` and ``vector`` (whole numbers).  A
    query's own id is no candidate.  Returns ``query_id, rank, vec_id, score``,
    ranks from 1, ties in order of ``vec_id``.  Vectors without an id take no part.
    """
    ship_package(queries.sparkSession)

    def tiles(vectors: DataFrame, prefix: str) -> DataFrame:
        # Written once: each pair of partitions would build them anew.
        known = vectors.where(F.col("vec_id").isNotNull())
        return staged(_tiles(known.select(F.col("vec_id").cast("long"), "vector"), tile_rows,
                             prefix), "tiles")

    pairs = tiles(candidates, "c").crossJoin(tiles(queries, "q"))
    none = -np.iinfo(np.int64).max

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for pair in batch.to_pylist():
                # Compared here: as a join condition it would send all tiles to one task.
                if pair["q_size"] != pair["c_size"]:
                    continue
                own, ids = (np.frombuffer(pair[c], np.int64) for c in ("q_ids", "c_ids"))
                left, right = (np.frombuffer(pair[c], np.int64).reshape(-1, pair["q_size"])
                               for c in ("q_matrix", "c_matrix"))
                scores = _products(left, right)
                scores[own[:, None] == ids] = none
                found = _best(np.broadcast_to(ids, scores.shape), scores, k)
                if pair["q_ids"] in best:
                    found = _best(*(np.hstack(x) for x in zip(best[pair["q_ids"]], found,
                                                              strict=True)), k)
                best[pair["q_ids"]] = found
        for own, (ids, scores) in best.items():
            real = scores.ravel() != none
            yield pa.RecordBatch.from_pydict({
                "query_id": pa.array(np.repeat(np.frombuffer(own, np.int64),
                                               ids.shape[1])[real]),
                "vec_id": pa.array(ids.ravel()[real]), "score": pa.array(scores.ravel()[real])})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
