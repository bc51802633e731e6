"""Slowly changing dimensions and the insert-only ledger, written as
functions that return the next snapshot of a table.

Each function is declarative (joins, aggregations, bucketed ordering) and
idempotent: applying the same batch again returns the same snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions import fingerprint
from aislekit.operators.keys import assign_keys_by_id, max_key
from aislekit.operators.ordering import asc
from aislekit.session import ensure_checkpoint_dir

# Start of every version created by the first (historical) load.
HISTORY_START = dt.date(1900, 1, 1)
#: The keys of so many rows can be sent to every task (about 32 bytes each).
SENT_ROWS = 1_000_000


def scd2_initialize(rows: DataFrame, key: str, attributes: Sequence[str], sk: str, fingerprint_col: str) -> DataFrame:
    """Type-2 dimension from a first load: one row per key (greatest
    fingerprint), current from 1900-01-01, keys 1..n in numeric id order."""
    pick = F.max_by(F.struct(*[F.col(a) for a in attributes]), F.col(fingerprint_col)).alias("_w")
    one = rows.groupBy(key).agg(pick).select(key, *[F.col(f"_w.{a}").alias(a) for a in attributes])
    keyed = assign_keys_by_id(one, sk, key)
    return keyed.select(
        sk, key, *attributes,
        F.lit(HISTORY_START).alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        F.lit(True).alias("is_current"),
    )


def scd2_merge(
    dim: DataFrame, batch: DataFrame, key: str, attributes: Sequence[str], sk: str, fingerprint_col: str,
    batch_date: dt.date, key_offset=None,
) -> DataFrame:
    """Apply one batch of type-2 changes and return the whole next dimension.

    Incoming rows start at their own effective_start_date, else at
    ``batch_date``.  Per (key, start) the highest version (NULL lowest), then
    the greatest fingerprint, wins.  Rows starting on or before the stored
    current start are dropped, as are rows whose attributes equal the
    previous kept version (the stored current one first).  Kept rows become
    versions that end the day before the next kept start; the last is
    current.  A current row that gets successors is closed the day before
    the first new start.  New versions get keys after the stored maximum, in
    numeric id order, then start.  Keys absent from the batch are untouched.
    ``dim`` may hold only the current versions (closed ones never change);
    then ``key_offset`` must give the stored maximum key.

    Plan: the batch is first reduced per (key, start) with a map-side
    combined aggregation, so a key repeated many times costs one row per
    start date.  Current versions of the batch's keys and the reduced batch are
    then hash partitioned by key once; every later step is a window over that
    same partitioning.  Closed versions, and current ones of other keys, never
    move, unless the batch is too large to tell these apart where they are.
    """
    start = F.coalesce(F.col("effective_start_date"), F.lit(batch_date))
    order = F.struct(F.col("version").alias("v"), F.col(fingerprint_col).alias("f"))
    pick = F.max_by(F.struct(*[F.col(a) for a in attributes]), order).alias("_w")
    incoming = batch.withColumn("_start", start).groupBy(key, "_start").agg(pick).select(
        F.lit(None).cast("long").alias(sk), key, *[F.col(f"_w.{a}").alias(a) for a in attributes],
        F.col("_start"), F.lit(None).cast("date").alias("effective_end_date"), F.lit(False).alias("_stored"),
    )
    current = dim.filter(F.col("is_current")).select(
        sk, key, *attributes, F.col("effective_start_date").alias("_start"), "effective_end_date",
        F.lit(True).alias("_stored"),
    )
    unmoved = [dim.filter(~F.coalesce(F.col("is_current"), F.lit(False)))]
    keys = batch.select(F.col(key).alias("_batch_key"))
    if keys.count() <= SENT_ROWS:
        same = F.col(key).eqNullSafe(F.col("_batch_key"))
        unmoved.append(dim.filter(F.col("is_current")).join(F.broadcast(keys), same, "left_anti"))
        current = current.join(F.broadcast(keys), same, "left_semi")

    both = current.unionByName(incoming).repartition(key).withColumn("_afp", fingerprint(list(attributes)))
    by_key = Window.partitionBy(key)
    by_start = Window.partitionBy(key).orderBy(F.col("_stored").desc(), "_start")
    both = both.withColumn("_cur_start", F.max(F.when(F.col("_stored"), F.col("_start"))).over(by_key))
    live = both.filter(F.col("_stored") | F.col("_cur_start").isNull() | (F.col("_start") > F.col("_cur_start")))
    live = live.withColumn("_prev_afp", F.lag("_afp").over(by_start))
    kept = live.filter(F.col("_stored") | F.col("_prev_afp").isNull() | (F.col("_prev_afp") != F.col("_afp")))
    kept = kept.withColumn("_next", F.lead("_start").over(by_start))
    versions = kept.select(
        sk, key, *attributes, F.col("_start").alias("effective_start_date"),
        F.when(F.col("_next").isNull(), F.col("effective_end_date")).otherwise(F.date_sub("_next", 1)).alias(
            "effective_end_date"
        ),
        F.col("_next").isNull().alias("is_current"), "_stored",
    )
    # The versions feed the key sampler and the final write; a reliable
    # checkpoint (in the cluster's checkpoint folder) computes them once.
    ensure_checkpoint_dir(dim.sparkSession)
    versions = versions.checkpoint(eager=True)
    fresh = versions.filter(~F.col("_stored")).drop("_stored", sk)
    offset = max_key(dim, sk) if key_offset is None else key_offset
    fresh = assign_keys_by_id(fresh, sk, key, then=[asc("effective_start_date")], offset=offset)
    cols = [sk, key, *attributes, "effective_start_date", "effective_end_date", "is_current"]
    kept_stored = versions.filter(F.col("_stored")).select(*cols)
    return reduce(DataFrame.unionByName, [*(rows.select(*cols) for rows in unmoved), kept_stored, fresh.select(*cols)])


def scd1_table(rows: DataFrame, key: str, columns: Sequence[str], sk: str) -> DataFrame:
    """Type-1 table after applying every batch of ``rows`` in batch_label
    order: each key holds its latest batch's row; keys are numbered by the
    batch that first brought them, then numeric id order.  Equal to applying
    :func:`scd1_upsert` batch after batch."""
    latest = F.max_by(F.struct(*[F.col(x) for x in columns]), F.col("batch_label")).alias("_w")
    one = rows.groupBy(key).agg(latest, F.min("batch_label").alias("_first_batch")).select(
        key, "_first_batch", *[F.col(f"_w.{x}").alias(x) for x in columns]
    )
    keyed = assign_keys_by_id(one, sk, key, before=[asc("_first_batch")])
    return keyed.select(sk, key, *columns)


def scd1_upsert(table: DataFrame | None, batch: DataFrame, key: str, columns: Sequence[str], sk: str) -> DataFrame:
    """Apply one batch: matched keys take the batch row (NULLs included) and
    keep their key; new keys are numbered after the stored maximum."""
    incoming = batch.select(key, *columns)
    if table is None:
        return assign_keys_by_id(incoming, sk, key).select(sk, key, *columns)
    matched = table.select(sk, key).join(incoming, key)
    untouched = table.join(incoming.select(key), key, "left_anti")
    fresh = incoming.join(table.select(key), key, "left_anti")
    fresh = assign_keys_by_id(fresh, sk, key, offset=max_key(table, sk))
    cols = [sk, key, *columns]
    return untouched.select(*cols).unionByName(matched.select(*cols)).unionByName(fresh.select(*cols))


def ledger_rows(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The ledger's rows without keys: per key, the row of the first batch
    that carried it (plus ``_first_batch``)."""
    first = F.min_by(F.struct(*[F.col(x) for x in columns]), F.col("batch_label")).alias("_w")
    return rows.groupBy(key).agg(first, F.min("batch_label").alias("_first_batch")).select(
        key, "_first_batch", *[F.col(f"_w.{x}").alias(x) for x in columns]
    )


def ledger_table(rows: DataFrame, key: str, columns: Sequence[str], sk: str) -> DataFrame:
    """Insert-only ledger after every batch of ``rows`` in batch_label order:
    each key keeps the row of the first batch that carried it; keys are
    numbered by that batch, then numeric id order.  Equal to applying
    :func:`ledger_append` batch after batch.  Only the keys and their first
    batches are ordered; the other columns stay where the rows of a key are."""
    firsts = rows.groupBy(key).agg(F.min("batch_label").alias("_first_batch"))
    numbers = assign_keys_by_id(firsts, sk, key, before=[asc("_first_batch")]).select(F.col(key).alias("_numbered"), sk)
    # A NULL key equals nothing in the join, so its number is looked up.
    missing = numbers.where("_numbered is null").agg(F.max(sk)).scalar()
    kept = ledger_rows(rows, key, columns)
    return kept.join(numbers, kept[key] == numbers["_numbered"], "left").select(F.coalesce(sk, missing).alias(sk), key, *columns)


def ledger_append(ledger: DataFrame | None, batch: DataFrame, key: str, columns: Sequence[str], sk: str) -> DataFrame:
    """The rows one batch adds to the ledger: keys not yet stored, numbered
    after the stored maximum.  Stored rows never change."""
    incoming = batch.select(key, *columns)
    if ledger is None:
        return assign_keys_by_id(incoming, sk, key).select(sk, key, *columns)
    fresh = incoming.join(ledger.select(key), key, "left_anti")
    return assign_keys_by_id(fresh, sk, key, offset=max_key(ledger, sk)).select(sk, key, *columns)
