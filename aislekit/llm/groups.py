"""Groups of rows inside tasks, and connected components across them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.stored import stored

#: One of so many members of a block represents its group in all other blocks.
REPRESENTED = 16


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups and the bounds of the groups in them, from
    batches that are sorted by an integer key without nulls."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        begin = int(np.searchsorted(keys, keys[-1]))
        if begin or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            ready = pa.Table.from_batches([*held, batch.slice(0, begin)])
            if ready.num_rows:
                yield ready, group_bounds(ready.column(key).to_numpy())
            held = []
        held.append(batch.slice(begin))
    if held:
        ready = pa.Table.from_batches(held)
        yield ready, group_bounds(ready.column(key).to_numpy())


def group_bounds(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def first_reachable(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` rows, the first row that it is connected with.
    ``linked(row, others)`` tells which others have a link with the row; rows
    that were reached are not compared again."""
    root, rest = np.arange(count), np.arange(count)
    while len(rest) > 1:
        first, rest = int(rest[0]), rest[1:]
        reached = [first]
        while reached and len(rest):
            near = linked(reached.pop(), rest)
            found = rest[near]
            root[found] = first
            reached += found.tolist()
            rest = rest[~near]
    return root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for
    all nodes of ``links`` (columns a and b, no nulls).

    Each round hangs the neighbours of a node under its smallest neighbour,
    first the larger ones, then the smaller ones; the number of rounds grows
    with the logarithm of the longest chain.  Nodes with many links are summed
    up before they are joined back."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("low"))
        hung = both.where("b > a").join(low, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hung.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        joined = hung.join(low, F.col("a") == F.col("node"))
        edges = stored(joined.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                       .select("e.a", "e.b").where("a <> b").distinct(), "links")


def links_within_groups(members: DataFrame, sizes: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that connect all rows of a group that are connected by links between its members.

    ``members`` has an ``id`` for each ``key`` it belongs to, ``sizes`` the number of
    ``blocks`` of each key, and ``compare`` finds the links among the rows (id, task)
    of each task.  A group of one block is one task.  In a larger one, each block
    is compared with itself and with representatives of the whole group first,
    which connects nearly all members of a group of copies.  Rows in the largest
    connected part need no comparison with each other any more; all others are
    then compared with every row of the group.  So the work of a group of copies
    grows with its size, not with its square, and no link is left out.  Only a
    group of mostly different rows still costs the square of its blocks."""
    own = F.pmod(F.xxhash64("id"), "blocks")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    represents = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks") * REPRESENTED) == 0
    placed = members.join(sizes, "key")
    blocks = F.when((F.col("blocks") > 1) & represents, every).otherwise(F.array(own))
    first = stored(compare(placed.select("id", F.explode(F.transform(blocks, lambda b: F.xxhash64("key", b))).alias("task"))), "block-links")
    large = sizes.where("blocks > 1")
    if large.isEmpty():
        return first

    found = components(first)
    parts = members.join(large, "key").join(found, F.col("id") == F.col("node"), "left").select("id", "key", "blocks", F.coalesce("component", "id").alias("component"))
    counted = parts.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = counted.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.max("n").alias("joined"), F.sum("n").alias("n")).where("joined < n")
    open_groups = parts.join(largest, "key").withColumn("apart", F.col("component") != F.col("largest")).withColumn("strips", F.ceil((F.col("n") - F.col("joined")) / F.col("n") * F.col("blocks")))
    # A task is a block of all rows with a strip of those that stand apart.
    with_strips = F.transform(F.sequence(F.lit(0).cast("long"), F.col("strips") - 1), lambda s: F.xxhash64("key", s, own))
    strip = F.pmod(F.xxhash64("id", F.lit(2)), "strips")
    with_blocks = F.when(F.col("apart"), F.transform(every, lambda b: F.xxhash64("key", strip, b))).otherwise(F.array().cast("array<long>"))
    second = open_groups.select("id", F.explode(F.array_distinct(F.concat(with_strips, with_blocks))).alias("task"))
    return first.union(compare(second))
