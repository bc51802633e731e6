"""The distributed ordering operators equal Spark's plain windows, with ties,
NULLs, a hot key holding a third of the rows, and any bucket count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aislekit.operators import ordering
from aislekit.operators.ordering import (
    asc,
    cumulative,
    dense_rank_within_groups,
    desc,
    equal_count_tiles,
    global_rank,
    number_within_groups,
    previous_within_groups,
    running_total_with_ties,
    with_order_bucket,
)


def _rows(n: int = 600, seed: int = 3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rng.randint(1, 12)}")
        value = None if i % 23 == 0 else rng.choice([1.5, 2.0, 2.0, 3.25, float(rng.randint(-5, 50))])
        rows.append((i, group, value, rng.randint(-3, 9)))
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "id long, grp string, v double, m int")


@pytest.fixture(autouse=True)
def divided(monkeypatch):
    """The small tables of these tests are divided like large ones."""
    monkeypatch.setattr(ordering, "SMALL_ROWS", 0)


@pytest.fixture(params=["2", "5", "8"])
def buckets(spark, request):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield int(request.param)
    spark.conf.set("spark.sql.shuffle.partitions", old)


def _as_dict(df, key, col):
    return {r[key]: r[col] for r in df.select(key, col).collect()}


def test_cumulative_matches_plain_window(frame, buckets):
    ours = cumulative(frame, [desc("v"), asc("id")], sums=["m"], row_number="rn", total_rows="n")
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("id").asc()).rowsBetween(Window.unboundedPreceding, 0)
    plain = frame.select("id", F.row_number().over(Window.orderBy(F.col("v").desc_nulls_last(), "id")).alias("rn"),
                         F.sum("m").over(w).alias("cm"))
    assert _as_dict(ours, "id", "rn") == _as_dict(plain, "id", "rn")
    assert _as_dict(ours, "id", "_cum_m") == _as_dict(plain, "id", "cm")
    assert set(_as_dict(ours, "id", "n").values()) == {frame.count()}


def test_global_rank_matches_rank(frame, buckets):
    ours = global_rank(frame, "v", descending=True, rank_col="r")
    plain = frame.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r"))
    assert _as_dict(ours, "id", "r") == _as_dict(plain, "id", "r")


def test_running_total_with_ties_matches_range_frame(frame, buckets):
    ours = running_total_with_ties(frame, "v", "m", descending=True, out="rt")
    w = Window.orderBy(F.col("v").desc_nulls_last()).rangeBetween(Window.unboundedPreceding, 0)
    plain = frame.select("id", F.sum("m").over(w).alias("rt"))
    assert _as_dict(ours, "id", "rt") == _as_dict(plain, "id", "rt")


def test_number_within_groups_matches_row_number(frame, buckets):
    ours = number_within_groups(frame, ["grp"], [asc("v"), asc("id")], out="rn")
    w = Window.partitionBy("grp").orderBy(F.col("v").asc_nulls_first(), "id")
    plain = frame.select("id", F.row_number().over(w).alias("rn"))
    assert _as_dict(ours, "id", "rn") == _as_dict(plain, "id", "rn")


def test_previous_within_groups_matches_lag(frame, buckets):
    ours = previous_within_groups(frame, ["grp"], [asc("v"), asc("id")], ["m", "id"])
    w = Window.partitionBy("grp").orderBy(F.col("v").asc_nulls_first(), "id")
    plain = frame.select("id", F.lag("m").over(w).alias("pm"), F.lag("id").over(w).alias("pid"))
    assert _as_dict(ours, "id", "previous_m") == _as_dict(plain, "id", "pm")
    assert _as_dict(ours, "id", "previous_id") == _as_dict(plain, "id", "pid")


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 7, 13])
def test_equal_count_tiles_matches_ntile(spark, n):
    df = spark.range(n).withColumn("rn", F.col("id") + 1)
    ours = df.select("id", equal_count_tiles(F.col("rn"), F.lit(n), 4).alias("t"))
    plain = df.select("id", F.ntile(4).over(Window.orderBy("id")).alias("t"))
    assert _as_dict(ours, "id", "t") == _as_dict(plain, "id", "t")


def test_empty_input(spark):
    empty = spark.createDataFrame([], "id long, v double")
    assert cumulative(empty, [asc("v"), asc("id")]).count() == 0
    assert global_rank(empty, "v").count() == 0


def test_many_input_partitions(spark):
    df = spark.range(50000).withColumn("v", (F.col("id") * 7919) % 97).repartition(70)
    ours = cumulative(df, [asc("v"), asc("id")], row_number="rn")
    plain = df.select("id", F.row_number().over(Window.orderBy("v", "id")).alias("rn"))
    assert _as_dict(ours, "id", "rn") == _as_dict(plain, "id", "rn")


@pytest.mark.parametrize("count", [3, 64, 65, 300])
def test_any_number_of_buckets_agrees_with_plain_window(frame, count):
    ours = cumulative(frame, [desc("grp"), asc("v"), asc("id")], row_number="rn", buckets=count)
    w = Window.orderBy(F.col("grp").desc_nulls_last(), F.col("v").asc_nulls_first(), "id")
    plain = frame.select("id", F.row_number().over(w).alias("rn"))
    assert _as_dict(ours, "id", "rn") == _as_dict(plain, "id", "rn")


def test_hot_group_is_spread_over_buckets(frame, buckets):
    sizes = with_order_bucket(frame, [asc("grp"), asc("id")]).where("grp = 'hot'").groupBy("_order_bucket").count().collect()
    assert len(sizes) > 1 or buckets == 2


def test_dense_rank_matches_plain_window(frame, buckets):
    ours = dense_rank_within_groups(frame, ["grp"], "v", "r")
    w = Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_last())
    plain = frame.select("id", F.dense_rank().over(w).alias("r"))
    assert _as_dict(ours, "id", "r") == _as_dict(plain, "id", "r")


def test_input_is_computed_once(spark, frame):
    computed = spark.sparkContext.accumulator(0)

    def count(value):
        computed.add(1)
        return value

    counted = frame.withColumn("id", F.udf(count, "long")(F.col("id").cast("long")))
    assert cumulative(counted, [asc("v"), asc("id")]).count() == frame.count()
    assert computed.value == frame.count()


def test_small_table_is_one_bucket(frame, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_ROWS", 1000)
    assert with_order_bucket(frame, [asc("id")]).select("_order_bucket").distinct().count() == 1
    assert sorted(r.n for r in cumulative(frame, [asc("id")], row_number="n").collect()) == list(range(1, frame.count() + 1))
