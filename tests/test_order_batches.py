"""Waiting order batches are applied whole or not at all, in the order of their labels."""

from __future__ import annotations

import os

from aislekit.plans import shop_queries
from aislekit.plans.order_batch import apply_order_batches, order_batch_corrections


def test_rejected_batch_changes_nothing_and_can_be_sent_again(spark, tmp_path):
    # Made-up shop rows: the second batch orders more than is in stock, the third is its correction.
    orders = spark.createDataFrame([("O1", "C1")], "order_id string, customer_id string")
    items = spark.createDataFrame([("I1", "O1", "P1", 1, 0.0)],
                                  "item_id string, order_id string, product_id string, quantity int, discount_percent double")
    stock = spark.createDataFrame([("P1", 5), ("P2", 1)], "product_id string, stock long")
    new_orders = spark.createDataFrame([("1", "O2", None), ("2", "O3", "C1"), ("3", "O3", "C1")],
                                       "batch_label string, order_id string, customer_id string")
    new_items = spark.createDataFrame(
        [("1", "I2", "O2", "P1", 3, 10.0), ("2", "I3", "O3", "P1", 3, None), ("3", "I3", "O3", "P1", 2, None)],
        "batch_label string, item_id string, order_id string, product_id string, quantity int, discount_percent double")
    out = str(tmp_path / "shop")
    report = apply_order_batches(orders, items, stock, new_orders, new_items, out).where("product_id = 'P1'")
    assert [tuple(r)[2:] for r in report.orderBy("batch_label").collect()] == [
        (5, 3, 2, "APPLIED"), (2, 3, 2, "REJECTED"), (2, 2, 0, "APPLIED")]
    assert {r[0]: r[1] for r in spark.read.parquet(f"{out}/stock").collect()} == {"P1": 0, "P2": 1}
    assert sorted(r.order_id for r in spark.read.parquet(f"{out}/orders").collect()) == ["O1", "O2", "O3"]
    assert {r.item_id: r.quantity for r in spark.read.parquet(f"{out}/order_items").collect()} == {"I1": 1, "I2": 3, "I3": 2}


def test_no_waiting_batch(spark, tmp_path):
    orders = spark.createDataFrame([], "order_id string")
    items = spark.createDataFrame([], "item_id string, order_id string, product_id string, quantity int, discount_percent double")
    stock = spark.createDataFrame([("P1", 5)], "product_id string, stock long")
    waiting = [spark.createDataFrame([], f"batch_label string, {columns}") for columns in (
        "order_id string", "item_id string, order_id string, product_id string, quantity int, discount_percent double")]
    assert apply_order_batches(orders, items, stock, *waiting, str(tmp_path / "shop")).count() == 0
    assert spark.read.parquet(str(tmp_path / "shop" / "stock")).count() == 1


def test_delivered_batches(spark, data_root):
    report = shop_queries.apply_order_batch(spark, os.path.join(data_root, "sf0.01"))
    status = {r.batch_label: r.batch_status for r in report.select("batch_label", "batch_status").distinct().collect()}
    # The second holds a negative quantity and comes again as the third; the fourth repeats an
    # order of an earlier one; the fifth exceeds any stock.
    assert [status[k] for k in sorted(status)][:5] == ["APPLIED", "REJECTED", "APPLIED", "REJECTED", "REJECTED"]


def test_corrections_count_repeated_lines_and_compare_with_the_latest_earlier_batch(spark):
    # Made-up batches: O1 comes three times, the last time with one of two equal lines and a changed quantity.
    orders = spark.createDataFrame([("1", "O1"), ("2", "O1"), ("4", "O1"), ("4", "O1"), ("3", "O2"), ("4", None)], "batch_label string, order_id string")
    lines = [("1", "O1", "I1", 1, None), ("2", "O1", "I1", 1, None), ("2", "O1", "I2", 2, 5.0), ("2", "O1", "I2", 2, 5.0), ("2", "O1", "I3", 1, 0.0),
             ("4", "O1", "I3", 4, 0.0), ("4", "O1", "I2", 2, 5.0), ("4", "O1", "I1", 1, None), ("3", "O2", "I9", 1, 0.0), ("4", None, "I8", 1, 0.0)]
    items = spark.createDataFrame(lines, "batch_label string, order_id string, item_id string, quantity int, discount_percent double").selectExpr("*", "'P' AS product_id", "1.5D AS unit_price")
    found = order_batch_corrections(orders, items).select("batch_label", "previous_batch", "order_id", "item_id", "quantity", "change", "copies")
    assert sorted(map(tuple, found.collect())) == [
        ("2", "1", "O1", "I2", 2, "added", 2), ("2", "1", "O1", "I3", 1, "added", 1),
        ("4", "2", "O1", "I2", 2, "removed", 1), ("4", "2", "O1", "I3", 1, "removed", 1), ("4", "2", "O1", "I3", 4, "added", 1)]
