"""Global ordering without a single-partition window.

A window with no ``partitionBy`` (a global rank, row number, quartile or
running total) makes Spark move every row into one task.  The functions here
compute the same results in parallel:

1. rows are range-partitioned by the sort keys, and each partition is a bucket:
   a contiguous range of the total order.  The rows are sorted in it and stored
   with their bucket and position, so that all later steps see the same ranges;
2. row numbers inside a bucket follow from the position; running sums take a
   window inside each bucket (``partitionBy(bucket)``);
3. per-bucket totals (one row per bucket, so their size is bounded by the
   bucket count) give each bucket the count and sums of all earlier buckets
   through a broadcast join.

The input is stored once before these steps, so its own plan runs once however
many of them read it.

Results are exact however evenly rows spread over buckets.  Because boundaries
may split a run of rows that share the leading key, a hot key (one value holding
a large share of rows) is spread over several tasks as long as the later keys
tell its rows apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.sources.files import stored_copy

BUCKET = "_order_bucket"
POSITION = "_order_position"
MAX_BUCKETS = 4096
#: So few rows are one bucket: a task sorts them faster than they are divided.
SMALL_ROWS = 100_000
#: A bucket holds about so many rows, however many there are.
ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class SortKey:
    """One sort key: column name, direction and where NULLs go."""

    name: str
    ascending: bool = True
    nulls_first: bool | None = None

    @property
    def nulls_come_first(self) -> bool:
        if self.nulls_first is None:
            return self.ascending
        return self.nulls_first

    def sort_column(self) -> Column:
        c = F.col(self.name)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_come_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_come_first else c.desc_nulls_last()


def asc(name: str, nulls_first: bool = True) -> SortKey:
    return SortKey(name, True, nulls_first)


def desc(name: str, nulls_first: bool = False) -> SortKey:
    return SortKey(name, False, nulls_first)


def _as_keys(keys: Sequence[SortKey | str]) -> list[SortKey]:
    return [k if isinstance(k, SortKey) else asc(k) for k in keys]


def default_bucket_count(df: DataFrame) -> int:
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return max(2, min(MAX_BUCKETS, partitions))


def _with_position(df: DataFrame, keys: Sequence[SortKey | str], buckets: int | None = None) -> DataFrame:
    """``df``, stored with ``_order_bucket``, the index of the contiguous range
    of the order that holds the row, and ``_order_position``, the row's place in
    that range from 0."""
    rows = stored_copy(df, "ordering")
    order = [k.sort_column() for k in _as_keys(keys)]
    count = rows.count() if buckets is None else 0
    if buckets is None and count <= SMALL_ROWS:
        ranges = rows.coalesce(1)
    else:
        ranges = rows.repartitionByRange(buckets or min(MAX_BUCKETS, max(default_bucket_count(df), count // ROWS_PER_BUCKET + 1)), *order)
    # The id holds the partition above its lower 33 bits, and the row's place in it below.
    numbered = ranges.sortWithinPartitions(*order).withColumn("_order_id", F.monotonically_increasing_id())
    place = F.col("_order_id").bitwiseAND(F.lit((1 << 33) - 1))
    return stored_copy(numbered.select(*df.columns, F.shiftright("_order_id", 33).cast("int").alias(BUCKET), place.alias(POSITION)), "ordering")


def with_order_bucket(df: DataFrame, keys: Sequence[SortKey | str], buckets: int | None = None) -> DataFrame:
    """``df``, stored with ``_order_bucket``: the index of the contiguous range
    of the order that holds the row."""
    return _with_position(df, keys, buckets).drop(POSITION)


def cumulative(
    df: DataFrame,
    keys: Sequence[SortKey | str],
    sums: Sequence[str] = (),
    row_number: str = "_row_number",
    total_rows: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Running count and running sums over the whole frame in the given order.

    Adds ``row_number`` (1..n in the order; ties in the keys are broken
    arbitrarily, so pass keys that identify rows), ``_cum_<col>`` for every
    column in ``sums`` (inclusive, rows frame), and optionally the total row
    count and ``_total_<col>`` grand totals.
    """
    keys = _as_keys(keys)
    bucketed = _with_position(df, keys, buckets)
    frame = Window.partitionBy(BUCKET).orderBy(POSITION).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.withColumn("_local_n", F.col(POSITION) + 1)
    for c in sums:
        local = local.withColumn(f"_local_{c}", F.sum(c).over(frame))

    totals = bucketed.groupBy(BUCKET).agg(
        F.count(F.lit(1)).alias("_bucket_n"), *[F.sum(c).alias(f"_bucket_{c}") for c in sums]
    )
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        BUCKET,
        F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0)).alias("_before_n"),
        F.sum("_bucket_n").over(everything).alias("_all_n"),
        *[F.sum(f"_bucket_{c}").over(earlier).alias(f"_before_{c}") for c in sums],
        *[F.sum(f"_bucket_{c}").over(everything).alias(f"_all_{c}") for c in sums],
    )
    # One row per bucket: the broadcast is bounded by the bucket count.
    out = local.join(F.broadcast(offsets), BUCKET)
    out = out.withColumn(row_number, (F.col("_before_n") + F.col("_local_n")).cast("long"))
    for c in sums:
        out = out.withColumn(
            f"_cum_{c}",
            F.when(F.col(f"_before_{c}").isNull(), F.col(f"_local_{c}")).otherwise(
                F.coalesce(F.col(f"_local_{c}") + F.col(f"_before_{c}"), F.col(f"_before_{c}"))
            ),
        )
        out = out.withColumnRenamed(f"_all_{c}", f"_total_{c}")
    if total_rows:
        out = out.withColumnRenamed("_all_n", total_rows)
    drop = [BUCKET, POSITION, "_local_n", "_before_n"] + [f"_local_{c}" for c in sums] + [f"_before_{c}" for c in sums]
    if not total_rows:
        drop.append("_all_n")
    return out.drop(*drop)


def global_rank(df: DataFrame, value: str, descending: bool = True, rank_col: str = "rank") -> DataFrame:
    """SQL RANK() over the whole frame: 1 + the number of rows with a strictly
    better value; ties share a rank and leave gaps.

    Rows are first collapsed to distinct values with their counts, so a value
    shared by many rows costs one row in the ordering step.
    """
    df = stored_copy(df, "ranking")
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_value_rows"))
    key = desc(value) if descending else asc(value)
    ranked = cumulative(counts, [key], sums=["_value_rows"], row_number="_distinct_pos")
    ranked = ranked.select(
        F.col(value).alias("_rank_value"),
        (F.col("_cum__value_rows") - F.col("_value_rows") + 1).cast("int").alias(rank_col),
    )
    return df.join(ranked, df[value].eqNullSafe(ranked["_rank_value"])).drop("_rank_value")


def running_total_with_ties(
    df: DataFrame, value: str, measure: str, descending: bool = True, out: str = "running_total"
) -> DataFrame:
    """Running sum of ``measure`` in ``value`` order with a RANGE frame: rows
    with equal ``value`` share one cumulative total.  Also adds
    ``_grand_total`` (sum over all rows)."""
    df = stored_copy(df, "running-total")
    grouped = df.groupBy(value).agg(F.sum(measure).alias("_value_sum"))
    key = desc(value) if descending else asc(value)
    cum = cumulative(grouped, [key], sums=["_value_sum"], row_number="_distinct_pos")
    cum = cum.select(
        F.col(value).alias("_range_value"),
        F.col("_cum__value_sum").alias(out),
        F.col("_total__value_sum").alias("_grand_total"),
    )
    return df.join(cum, df[value].eqNullSafe(cum["_range_value"])).drop("_range_value")


def equal_count_tiles(row_number: Column, total: Column, tiles: int) -> Column:
    """NTILE: with n rows and k tiles the first n mod k tiles hold n div k + 1 rows."""
    k = F.lit(tiles)
    q = F.floor(total / k)
    r = total - q * k
    big = r * (q + 1)
    return F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((row_number - big - 1) / q) + 1
    ).cast("int")


def number_within_groups(
    df: DataFrame, groups: Sequence[str], order: Sequence[SortKey | str], out: str = "row_number"
) -> DataFrame:
    """ROW_NUMBER() OVER (PARTITION BY groups ORDER BY order) that stays
    parallel when one group holds a large share of the rows: rows are numbered
    in the global order (groups, order) and each group's first number is
    subtracted."""
    keys = [asc(g) for g in groups] + _as_keys(order)
    numbered = cumulative(df, keys, row_number="_global_n")
    firsts = numbered.groupBy(*groups).agg(F.min("_global_n").alias("_group_first"))
    firsts = firsts.withColumnsRenamed({g: f"_g_{g}" for g in groups})
    joined = numbered.join(firsts, [numbered[g].eqNullSafe(firsts[f"_g_{g}"]) for g in groups])
    return joined.withColumn(out, (F.col("_global_n") - F.col("_group_first") + 1).cast("int")).drop(
        "_global_n", "_group_first", *[f"_g_{g}" for g in groups]
    )


def dense_rank_within_groups(df: DataFrame, groups: Sequence[str], value: str, out: str = "dense_rank") -> DataFrame:
    """DENSE_RANK() OVER (PARTITION BY groups ORDER BY value DESC) that stays
    parallel however large a group is: each distinct value of a group is numbered
    once, and rows take the number of their value."""
    df = stored_copy(df, "dense-ranking")
    numbered = number_within_groups(df.select(*groups, value).distinct(), groups, [desc(value)], out)
    columns = [*groups, value]
    numbered = numbered.withColumnsRenamed({c: f"_r_{c}" for c in columns})
    return df.join(numbered, [df[c].eqNullSafe(numbered[f"_r_{c}"]) for c in columns]).select(*df.columns, out)


def previous_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[SortKey | str],
    values: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """LAG(value) OVER (PARTITION BY groups ORDER BY order), parallel even for
    hot groups.

    Rows are bucketed by the global order (groups, order).  Inside a bucket
    the previous row is a plain lag; the first row of a bucket takes the last
    row of the nearest earlier non-empty bucket (one row per bucket, so the
    broadcast is bounded).  A previous row from another group gives NULL.
    """
    keys = [asc(g) for g in groups] + _as_keys(order)
    bucketed = with_order_bucket(df, keys).withColumn("_present", F.lit(True))
    carried = ["_present", *groups, *values]
    ordered = Window.partitionBy(BUCKET).orderBy(*[k.sort_column() for k in keys])
    local = bucketed.select(
        "*",
        *[F.lag(c).over(ordered).alias(f"_lag_{c}") for c in carried],
        F.row_number().over(ordered).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy(BUCKET)).alias("_size"),
    )
    tails = local.filter(F.col("_pos") == F.col("_size")).select(BUCKET, *[F.col(c).alias(f"_tail_{c}") for c in carried])
    prior = Window.orderBy(BUCKET)
    tails = tails.select(BUCKET, *[F.lag(f"_tail_{c}").over(prior).alias(f"_prev_{c}") for c in carried])
    joined = local.join(F.broadcast(tails), BUCKET, "left")
    first = F.col("_pos") == 1

    def before(c: str) -> Column:
        return F.when(first, F.col(f"_prev_{c}")).otherwise(F.col(f"_lag_{c}"))

    same_group = F.coalesce(before("_present"), F.lit(False))
    for g in groups:
        same_group = same_group & before(g).eqNullSafe(F.col(g))
    for v in values:
        joined = joined.withColumn(f"{prefix}{v}", F.when(same_group, before(v)))
    return joined.drop(
        BUCKET, "_pos", "_size", *[f"_lag_{c}" for c in carried], *[f"_prev_{c}" for c in carried], "_present"
    )
