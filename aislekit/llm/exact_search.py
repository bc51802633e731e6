"""Exact search for the highest inner products, with a pivot table.

Every vector keeps its distances to a few pivots.  By the triangle inequality,
the largest difference between a query's and a candidate's pivot distances is a
lower bound of their own distance, and so gives an upper bound of their inner
product.  Candidates are evaluated in the order of this bound, until no
remaining one can reach the results.

Queries and candidates are cut into blocks; each pair of blocks is a task, and
the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislekit.llm.groups import whole_groups
from aislekit.llm.stored import stored
from aislekit.llm.workers import tidy

PIVOTS = 16
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
#: Spark tasks that compare blocks; with more pairs of blocks, each task compares several.
MOST_TASKS = 50_000
#: Queries that are compared together, and candidates whose bounds are computed at a time, so that they stay in the processor's cache.
QUERY_GROUP, TILE = 64, 512
#: Candidates evaluated first; each further step takes twice as many.
FIRST_CANDIDATES = 512


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Packed vectors as rows, filled up with zeros."""
    parts = [np.frombuffer(v, dtype=np.int64) for v in column.to_pylist()]
    found = np.zeros((len(parts), width), dtype=np.int64)
    for row, part in zip(found, parts):
        row[: len(part)] = part
    return found


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(np.square((vectors - p).astype(np.float64)).sum(axis=1)) for p in pivots], axis=1)


def best_in_block(queries: np.ndarray, own: np.ndarray, query_distances: np.ndarray, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray, table: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of the ``count`` best candidates of each
    query; equal scores go to the smaller id.  The queries share one order of
    candidates, by the highest bound that any of them has."""
    bound = np.empty((len(queries), len(ids)))
    lengths = np.square(queries.astype(np.float64)).sum(axis=1)[:, None]
    for k in range(0, len(ids), TILE):
        tile = slice(k, k + TILE)
        least = np.zeros((len(queries), len(norms[tile])))
        gap = np.empty_like(least)
        for from_query, from_candidate in zip(query_distances.T, table[tile].T):
            np.subtract(from_query[:, None], from_candidate, out=gap)
            np.maximum(least, np.abs(gap, out=gap), out=least)
        both = lengths + norms[tile]
        # A little more than the bound, for rounding.
        bound[:, tile] = (both * (1 + 1e-9) - np.square(least, out=least)) / 2 + 1e-3
    order = np.argsort(-bound.max(axis=0))
    lowest = -np.inf if vectors.dtype.kind == "f" else np.iinfo(np.int64).min
    row, found_ids, found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    reached = np.full(len(queries), lowest, dtype=vectors.dtype)
    begins = [0]
    while begins[-1] + FIRST_CANDIDATES * 2 ** (len(begins) - 1) < len(order):
        begins.append(begins[-1] + FIRST_CANDIDATES * 2 ** (len(begins) - 1))
    steps = [order[a:b] for a, b in zip(begins, [*begins[1:], len(order)])] if len(order) else []
    # For each query, the highest bound of a step's candidates and of all later ones.
    ahead = np.maximum.accumulate(np.array([bound[:, chosen].max(axis=1) for chosen in steps[::-1]]), axis=0)[::-1] if steps else []
    for chosen, highest in zip(steps, ahead):
        open_rows = np.flatnonzero(highest >= reached)
        if not len(open_rows):
            break
        scores = queries[open_rows] @ vectors[chosen].T
        others = ids[chosen] != own[open_rows, None]
        scores[~others] = lowest
        limit = reached[open_rows]
        if not len(row) and len(chosen) > count:
            limit = np.partition(scores, -count, axis=1)[:, -count]
        near, at = np.nonzero((scores >= limit[:, None]) & others)
        row, found_ids, found = np.concatenate([row, open_rows[near]]), np.concatenate([found_ids, ids[chosen[at]]]), np.concatenate([found, scores[near, at]])
        best = np.lexsort((found_ids, -found, row))
        row, found_ids, found = row[best], found_ids[best], found[best]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        last = place == count - 1
        reached[row[last]] = found[last]
        row, found_ids, found = row[place < count], found_ids[place < count], found[place < count]
    return own[row], found_ids, found.astype(np.int64)


def highest_products(vectors: DataFrame, queries: DataFrame, count: int = 20, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The ``count`` highest inner products of each query with all other vectors.

    Both tables have an id and an array of whole numbers.  Returns query_id,
    rank (from 1), the candidate's id and score; equal scores rank by id, and a
    query never meets its own id.  Rows without an id or vector, or with a null
    inside it, take no part; repeated rows count once; shorter vectors are
    filled up with zeros.  With fewer candidates, all are returned."""
    def packed(rows: DataFrame, is_query: bool) -> DataFrame:
        valid = rows.select(rows[id_column].cast("long").alias("id"), rows[vector_column].cast("array<long>").alias("v")).where("id is not null and v is not null and not exists(v, x -> x is null)")

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column("v")
                offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
                data = [values[a:b].astype(np.int64).tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(data, pa.binary())], names=["id", "v"])

        return valid.mapInArrow(tidy(pack), "id long, v binary").distinct().withColumn("is_query", F.lit(is_query))

    rows = stored(packed(vectors, False).union(packed(queries, True)), "vectors")
    sizes = {r["is_query"]: r for r in rows.groupBy("is_query").agg(F.count("*").alias("n"), F.max(F.length("v")).alias("bytes")).collect()}
    query_blocks = -(-sizes[True]["n"] // QUERY_BLOCK) if True in sizes else 1
    candidate_blocks = -(-sizes[False]["n"] // CANDIDATE_BLOCK) if False in sizes else 1
    width = max([8, *(r["bytes"] for r in sizes.values())]) // 8
    sample = rows.where("not is_query").orderBy(F.xxhash64("id"), "id", "v").limit(PIVOTS).toArrow()
    pivots = matrix(sample.column("v"), width) if sample.num_rows else np.zeros((1, width), dtype=np.int64)

    def add_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = distances(matrix(batch.column("v"), width), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r.tobytes() for r in table], pa.binary())], names=[*batch.schema.names, "pivots"])

    tabled = rows.mapInArrow(tidy(add_table), "id long, v binary, is_query boolean, pivots binary")
    block = F.when(F.col("is_query"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)) * candidate_blocks).otherwise(F.pmod(F.xxhash64("id"), F.lit(candidate_blocks)))
    others = F.when(F.col("is_query"), F.sequence(F.lit(0), F.lit(candidate_blocks - 1))).otherwise(F.transform(F.sequence(F.lit(0), F.lit(query_blocks - 1)), lambda b: b * candidate_blocks))
    tasks = tabled.select("*", F.explode(others).alias("other")).withColumn("task", (block + F.col("other")).cast("long")).drop("other")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "task"):
            for begin, end in zip(bounds, bounds[1:]):
                own = table.slice(begin, end - begin)
                asks = np.array(own.column("is_query").to_pylist(), dtype=bool)
                ids, data = own.column("id").to_numpy(), matrix(own.column("v"), width)
                near = np.frombuffer(b"".join(own.column("pivots").to_pylist()), dtype=np.float64).reshape(len(ids), -1)
                if float(np.abs(data).max(initial=0)) ** 2 * width < 2**53:
                    data = data.astype(np.float64)  # exact, and much faster
                candidates, rows, table_columns = data[~asks], np.flatnonzero(asks), np.asfortranarray(near[~asks])
                norms = np.square(candidates.astype(np.float64)).sum(axis=1)
                # Queries that are near the same pivot have similar bounds.
                rows = rows[np.argsort(near[rows].argmin(axis=1), kind="stable")]
                for k in range(0, len(rows), QUERY_GROUP):
                    group = rows[k : k + QUERY_GROUP]
                    found = best_in_block(data[group], ids[group], near[group], ids[~asks], candidates, norms, table_columns, count)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "id", "score"])

    found = tasks.repartition(min(query_blocks * candidate_blocks, MOST_TASKS), "task").sortWithinPartitions("task").mapInArrow(tidy(search), "query_id long, id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_column), "score")
