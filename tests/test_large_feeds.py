"""What moves, sorts or holds rows of large feeds does so with few of their columns or once."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from aislekit.functions import blank_to_null, parse_double, parse_int_truncated, strip_ws
from aislekit.operators import ordering, scd
from aislekit.plans import feeds as cleaning
from aislekit.plans import silver, star
from aislekit.plans.contracts import SALES_SOURCE_COLUMNS
from aislekit.plans.sales_periods import sales_subtotals
from aislekit.streaming import sales_stream


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_ledger_orders_only_keys(spark, monkeypatch):
    stored, real = [], ordering.stored_copy
    monkeypatch.setattr(ordering, "stored_copy", lambda df, name: stored.append(df.columns) or real(df, name))
    rows = [("10", "b1", "x"), ("9", "b1", "y"), ("9", "b2", "later"), ("1", "b2", "z"), (None, "b1", "no id")]
    df = spark.createDataFrame(rows, "id string, batch_label string, payload string")
    got = scd.ledger_table(df, "id", ["payload"], "sk").orderBy("sk").collect()
    assert [tuple(r) for r in got] == [(1, "9", "y"), (2, "10", "x"), (3, None, "no id"), (4, "1", "z")]
    assert stored and not any("payload" in columns for columns in stored)


def test_sales_are_moved_before_they_are_sorted(spark):
    """A frequent transaction id gives one row too, and other rows are sorted once, after the shuffle."""
    made_up = [[("7" if i % 2 else str(i)) if c == "transaction_id" else str(i % 5) for c in SALES_SOURCE_COLUMNS] + ["historical", "b1"] for i in range(400)]
    df = spark.createDataFrame(made_up, [*SALES_SOURCE_COLUMNS, "load_type", "batch_label"])
    clean = cleaning.clean_sales_feed(df)
    assert clean.count() == clean.select("transaction_id").distinct().count() == 201
    assert "REPARTITION_BY_COL" in _plan(clean)


def test_tasks_do_not_grow_with_the_feed(spark, monkeypatch):
    """Larger feeds are sorted in more parts than the session has by default."""
    monkeypatch.setattr(cleaning, "ROWS_PER_PART", 20)
    monkeypatch.setattr(ordering, "SMALL_ROWS", 20)
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 20)
    made_up = [[str(i) for _ in SALES_SOURCE_COLUMNS] + ["historical", "b1"] for i in range(400)]
    clean = cleaning.clean_sales_feed(spark.createDataFrame(made_up, [*SALES_SOURCE_COLUMNS, "load_type", "batch_label"]))
    assert clean.rdd.getNumPartitions() == 21 and clean.count() == 400
    assert ordering.with_order_bucket(spark.range(400), ["id"]).select(ordering.BUCKET).distinct().count() > 8


@pytest.mark.parametrize(("sent", "moved"), [(100, 5), (1, 41)])
def test_customers_without_changes_stay_where_they_are(spark, monkeypatch, sent, moved):
    """A batch with two known ids, a missing one and a new one moves their versions alone; a batch too large for that gives the same rows."""
    monkeypatch.setattr(scd, "SENT_ROWS", sent)
    counts, kind = [], type(spark.range(0))
    real = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, eager=True: counts.append(df.count()) or real(df, eager))
    first = spark.createDataFrame([(str(k) if k else None, "old", f"{k}") for k in range(39)], "id string, colour string, fp string")
    dim = scd.scd2_initialize(first, "id", ["colour"], "sk", "fp")
    rows = [("3", "new"), ("4", "old"), (None, "old"), ("99", "new")]
    batch = spark.createDataFrame([(*r, 1, None, "x") for r in rows], "id string, colour string, version int, effective_start_date date, fp string")
    merged = scd.scd2_merge(dim, batch, "id", ["colour"], "sk", "fp", dt.date(2024, 1, 5)).collect()
    assert counts == [moved]
    assert sorted(r.sk for r in merged) == list(range(1, 42)) and sum(r.is_current for r in merged) == 40
    assert {(r.id, r.colour, r.sk) for r in merged if r.sk > 39} == {("3", "new", 40), ("99", "new", 41)}
    assert [(r.id, r.effective_end_date) for r in merged if not r.is_current] == [("3", dt.date(2024, 1, 4))]


def test_customers_are_counted_before_subtotals_are_moved(spark):
    """A cube repeats every sale eight times and moves all of them."""
    fact = spark.createDataFrame([("a", 20240105, 1, 1, 10.0)], "store_location string, date_sk int, product_sk long, customer_sk long, total_sales double")
    products = spark.createDataFrame([(1, "toys")], "product_sk long, product_category string")
    customers = spark.createDataFrame([(1, "c1")], "customer_sk long, customer_id string")
    plan = _plan(sales_subtotals(fact, products, customers))
    assert "Expand" not in plan and plan.index("Generate") < plan.index("REPARTITION_BY_NUM")
    # Between the repeated rows and the customers' own sums, nothing is moved.
    assert "Exchange" not in plan[plan.index("keys=[customer_id"):plan.index("Generate")]


def test_all_deliveries_are_written_in_one_pass(spark, monkeypatch, tmp_path):
    feed = spark.createDataFrame([("1", "b2"), ("2", "b1"), ("3", "b2"), ("4", "b3"), ("5", None)], "id string, batch_label string")
    paths, kind = [], type(feed.write)
    real = kind.parquet
    monkeypatch.setattr(kind, "parquet", lambda writer, path, *more, **options: paths.append(path) or real(writer, path, *more, **options))
    assert sales_stream.stage_deliveries(feed, str(tmp_path)) == ["b1", "b2", "b3"]
    assert sum("/deliveries/" in path for path in paths) == 1
    arrived = sorted(r.path for r in spark.read.parquet(f"{tmp_path}/arrived").collect())
    found = [sorted(tuple(r) for r in spark.read.schema(feed.schema).parquet(path).collect()) for path in arrived]
    assert found == [[("2", "b1")], [("1", "b2"), ("3", "b2")], [("4", "b3")]]


def test_sales_stay_where_they_are_for_key_lookups(spark, monkeypatch):
    """Dimension keys are sent to the sales, also when Spark wouldn't do so by itself; a dimension too large for that gives the same rows."""
    ledger = spark.createDataFrame(
        [(k, str(k), c, p, dt.datetime(2024, 1, d), 1.0, "gift", 1, 2.0, 0.0, 2.0, "a", 9, "Monday") for k, (c, p, d) in enumerate([("c1", "p1", 1), ("c1", "p2", 20), ("c2", None, 3)])],
        "sales_sk long, transaction_id string, customer_id string, product_id string, transaction_date timestamp, promotion_id double, promotion_type string, quantity int, "
        "unit_price double, discount_applied double, total_sales double, store_location string, transaction_hour int, day_of_week string")
    customers = spark.createDataFrame([(1, "c1", dt.date(1900, 1, 1), dt.date(2024, 1, 4)), (2, "c1", dt.date(2024, 1, 5), None)], "customer_sk long, customer_id string, effective_start_date date, effective_end_date date")
    products = spark.createDataFrame([(1, "p1")], "product_sk long, product_id string")
    promotions = spark.createDataFrame([(1, "gift", 1)], "promotion_id long, promotion_type string, promotion_sk long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, joins in ((10, 0), (0, 3)):
            monkeypatch.setattr(star, "SENT_ROWS", most)
            fact = star.fact_sales(ledger, customers, products, promotions)
            assert _plan(fact).count("SortMergeJoin") == joins
            assert sorted((r.sales_sk, r.customer_sk, r.product_sk, r.promotion_sk) for r in fact.collect()) == [(0, 1, 1, 1), (1, 2, 0, 1), (2, 0, 0, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sales_moved_for_customers_carry_few_columns(spark, monkeypatch):
    """What the product and promotion lookups need isn't shuffled for the customer versions."""
    ledger = spark.createDataFrame(
        [(1, "1", "c1", "p1", dt.datetime(2024, 1, 1), 1.0, "gift", 1, 2.0, 0.0, 2.0, "a", 9, "Monday")],
        "sales_sk long, transaction_id string, customer_id string, product_id string, transaction_date timestamp, promotion_id double, promotion_type string, quantity int, "
        "unit_price double, discount_applied double, total_sales double, store_location string, transaction_hour int, day_of_week string")
    customers = spark.createDataFrame([(k, "c1", dt.date(2024, k, 1), dt.date(2024, k, 20)) for k in (1, 2)], "customer_sk long, customer_id string, effective_start_date date, effective_end_date date")
    products = spark.createDataFrame([(1, "p1")], "product_sk long, product_id string")
    promotions = spark.createDataFrame([(1, "gift", 1)], "promotion_id long, promotion_type string, promotion_sk long")
    monkeypatch.setattr(star, "SENT_ROWS", 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = star.fact_sales(ledger, customers, products, promotions).select("customer_sk", "total_sales")
        moved = _plan(fact).split("Exchange hashpartitioning(customer_id")[1].split("\n")[1]
        assert "total_sales" in moved and "promotion_type" not in moved and "product_id" not in moved
        assert [tuple(r) for r in fact.collect()] == [(1, 2.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_new_sales_of_several_batches_equal_one_after_another(spark):
    made_up = [[i if c == "transaction_id" else str(k) for c in SALES_SOURCE_COLUMNS] + ["incremental", label]
               for k, (i, label) in enumerate([("3", "b0"), ("10", "b0"), ("3", "b1"), ("11", "b1"), ("4", "b1"), ("x", "b1"), ("4", "b2"), ("1", "b2"), ("10", "b3")])]
    clean = cleaning.clean_sales_feed(spark.createDataFrame(made_up, [*SALES_SOURCE_COLUMNS, "load_type", "batch_label"]))
    ledger = silver.sales_ledger_additions(None, clean, "b0")
    for first in (None, ledger):
        later = clean if first is None else clean.where("batch_label > 'b0'")
        added, stored = silver.sales_ledger_growth(first, later), ledger
        for label in ("b1", "b2", "b3"):
            stored = stored.unionByName(silver.sales_ledger_additions(stored, clean, label))
        whole = added if first is None else first.unionByName(added)
        assert sorted(map(str, whole.collect())) == sorted(map(str, stored.collect()))


def test_sales_stay_where_they_are_for_key_checks(spark):
    fact = spark.createDataFrame([(1, 1, 1, 1, 20240105), (2, 7, 0, 1, 0)], "sales_sk long, customer_sk long, product_sk long, promotion_sk long, date_sk int")
    dims = [spark.createDataFrame([(k,) for k in keys], f"{name} {kind}") for name, kind, keys in (("customer_sk", "long", (0, 1)), ("product_sk", "long", (0, 1)), ("promotion_sk", "long", (0, 1)), ("date_sk", "int", (0, 20240105)))]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = star.fact_key_integrity(fact, *dims)
        assert "SortMergeJoin" not in _plan(checked)
        assert tuple(checked.first()) == (2, 0, 1, 0, 1, 1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_numbers_are_read_without_trimming_text_first(spark):
    """Casts ignore white space themselves, and trimming several characters costs more than the cast."""
    df = spark.createDataFrame([(" \t\n\u000b\f\r7.5\r\n",), ("\u00017",), ("7 5",), (" ",), ("\t\n",), ("!",), (None,)], "x string")
    numbers = df.select(parse_double("x").alias("double"), parse_int_truncated("x").alias("int"))
    assert "trim" not in _plan(numbers)
    trimmed = df.select(strip_ws("x").try_cast("double"), strip_ws("x").try_cast("decimal(38,10)").try_cast("int"))
    assert [tuple(r) for r in numbers.collect()] == [tuple(r) for r in trimmed.collect()]
    assert [r[0] for r in df.select(blank_to_null("x")).collect()] == [" \t\n\u000b\f\r7.5\r\n", "\u00017", "7 5", None, None, "!", None]
