"""Clusters of vectors around centroids, with the threshold algorithm.

For each dimension, the centroids are sorted by their value.  A vector walks
outward from its own value in all of these lists at once: each step meets the
next nearest centroid of every dimension, and centroids met for the first time
get their exact distance.  A centroid that no list has shown yet is at least as
far away as the sum of all squared steps, so the walk ends when this sum
strictly exceeds the best distance; equal distances go to the smaller number.

All values are whole numbers, so results don't depend on how Spark divides the
work.  Tasks send one sum for each cluster and dimension, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.stored import stored
from aislekit.llm.workers import tidy

#: Vectors that walk together, so that their places fit into the processor's cache.
WALKERS = 1024
#: Components beyond this size could overflow a squared distance.
LARGEST = 1 << 24


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector."""
    parts = [_walk(vectors[k : k + WALKERS], centroids) for k in range(0, len(vectors), WALKERS)]
    return tuple(np.concatenate(found) for found in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _walk(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count, width = centroids.shape
    far = np.iinfo(np.int64).max
    number = np.argsort(centroids, axis=0, kind="stable")
    dimension = np.arange(width)
    # A list's ends are marked by values that are never nearer than a centroid.
    edge = np.full((1, width), 4 * LARGEST)
    lists = np.concatenate([-edge, np.take_along_axis(centroids, number, axis=0), edge])
    best, cluster = np.full(len(vectors), far), np.full(len(vectors), count)
    above = 1 + np.stack([np.searchsorted(lists[1:-1, d], vectors[:, d]) for d in dimension], axis=1)
    below = above - 1
    met = np.zeros((len(vectors), count), dtype=bool)
    rows = np.arange(len(vectors))
    for _ in range(count):
        values = vectors[rows]
        up, down = lists[above[rows], dimension] - values, values - lists[below[rows], dimension]
        rising = up < down
        place = np.where(rising, above[rows], below[rows])
        above[rows] += rising
        below[rows] -= ~rising
        shown = np.zeros((len(rows), count), dtype=bool)
        shown[np.arange(len(rows))[:, None], number[place - 1, dimension]] = True
        shown &= ~met[rows]
        met[rows] |= shown
        for c in np.flatnonzero(shown.any(axis=0)):
            own = rows[shown[:, c]]
            distance = np.square(vectors[own] - centroids[c]).sum(axis=1)
            nearer = (distance < best[own]) | ((distance == best[own]) & (c < cluster[own]))
            best[own[nearer]], cluster[own[nearer]] = distance[nearer], c
        rows = rows[np.square(np.minimum(up, down)).sum(axis=1) <= best[rows]]
        if not len(rows):
            break
    return cluster, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64).reshape(-1, width)


def packed_vectors(vectors: DataFrame, width: int, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """``id`` and the bytes ``v`` of each vector that takes part in clustering."""
    picked = vectors.select(vectors[id_column].alias("id"), vectors[vector_column].cast("array<long>").alias("v"))
    whole = picked.where(f"id is not null and size(v) = {width} and forall(v, x -> x is not null and x between {-LARGEST} and {LARGEST})")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([v.tobytes() for v in values], pa.binary())], names=["id", "v"])

    return stored(whole.mapInArrow(tidy(pack), f"id {picked.schema['id'].dataType.simpleString()}, v binary"), "vectors")


def fit_centroids(packed: DataFrame, width: int, clusters: int, rounds: int, seed: int = 1) -> np.ndarray:
    """Centroids after ``rounds`` rounds; they start at the vectors whose ids have the smallest hashes.

    Each round assigns all vectors and replaces every centroid that has some by
    their mean, rounded down in each dimension."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")).cast("binary"), 256)
    centroids = _matrix(packed.orderBy(order, "v").limit(clusters).select("v").toArrow().column("v"), width)

    def sums_around(centroids: np.ndarray):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, sizes = np.zeros(centroids.shape, dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
            for batch in batches:
                vectors = _matrix(batch.column("v"), width)
                cluster = nearest_centroids(vectors, centroids)[0]
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                sums[found] += np.add.reduceat(vectors[order], first, axis=0) if len(first) else 0
                sizes += np.bincount(cluster, minlength=len(centroids))
            used = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))), pa.array(sums[used].ravel()), pa.array(np.repeat(sizes[used], width))],
                                             names=["cluster", "dimension", "total", "n"])

        return add_up

    for _ in range(rounds if len(centroids) else 0):
        parts = packed.mapInArrow(tidy(sums_around(centroids)), "cluster long, dimension long, total long, n long")
        totals = parts.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()
        centroids = centroids.copy()
        for cluster, dimension, total, n in totals:
            centroids[cluster, dimension] = int(total) // n
    return centroids


def assigned(packed: DataFrame, centroids: np.ndarray, id_column: str = "vec_id") -> DataFrame:
    """The id, ``cluster`` and squared ``distance`` of each packed vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_matrix(batch.column("v"), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=[id_column, "cluster", "distance"])

    return packed.mapInArrow(tidy(assign), f"`{id_column}` {packed.schema['id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, width: int, clusters: int = 16, rounds: int = 3, seed: int = 1, id_column: str = "vec_id", vector_column: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """Clusters of vectors of whole numbers, and their centroids.

    The table has one row for each vector: its id, ``cluster`` (the centroid's
    number) and squared ``distance``.  Rows without an id or vector, with
    another number of components than ``width``, or with a component that is
    null or larger than ``LARGEST``, take no part.  Repeated rows count each;
    with fewer vectors than clusters there are as many centroids as vectors,
    and an empty table gives an empty one.  Other columns are ignored."""
    packed = packed_vectors(vectors, width, id_column, vector_column)
    centroids = fit_centroids(packed, width, clusters, rounds, seed)
    return assigned(packed, centroids, id_column), centroids
