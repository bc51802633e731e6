"""Feed quality, changes per customer batch and the load that sets bad records
aside, on rows made up for the tests."""

from __future__ import annotations

import os
import tempfile

from aislekit.plans import contracts as c
from aislekit.plans import feed_reports, feeds, silver
from aislekit.plans.shop_quarantine import shop_quarantine_job


def _feed(spark, entity: str, rows: list[dict]):
    columns = [*c.SOURCE_COLUMNS[entity], *c.BATCH_COLUMNS]
    return spark.createDataFrame([tuple(r.get(x) for x in columns) for r in rows], ", ".join(f"{x} string" for x in columns))


def test_feed_quality_counts_values(spark):
    batch = {"load_type": "historical", "batch_label": "2023-12-31", "source_file": "f"}
    full = {x: "1" for x in c.SALES_SOURCE_COLUMNS} | {"transaction_date": "2023-01-01"} | batch
    rows = [full, full, full | {"transaction_id": " ", "quantity": "many"}, full | {"transaction_id": "2", "transaction_date": "soon", "weekend": "maybe", "season": None}]
    found = feed_reports.feed_quality({"sales": _feed(spark, "sales", rows)}).collect()
    assert [tuple(r) for r in found] == [("sales", "historical", "2023-12-31", 4, 1, 1, 1, 1, 1, 2, 2)]


def test_customer_changes_by_batch(spark):
    def row(key, age, label, start=None, version=None):
        kind = "historical" if label == "2023-12-31" else "incremental"
        return {"customer_id": key, "age": age, "version": version, "effective_start_date": start, "load_type": kind, "batch_label": label}

    rows = [
        row("1", "30", "2023-12-31"), row("2", "40", "2023-12-31"),
        # One changed twice, one unchanged, one new.
        row("1", "31", "2024-01-05", "2024-01-01", "2"), row("1", "32", "2024-01-05", "2024-01-03", "3"), row("2", "40", "2024-01-05"), row("3", "50", "2024-01-05"),
        # One back-dated, one of two rows for the same start.
        row("1", "33", "2024-02-05", "2024-01-02", "4"), row("3", "51", "2024-02-05", "2024-02-01", "2"), row("3", "52", "2024-02-05", "2024-02-01", "3"),
        # No usable row.
        row(" ", "60", "2024-03-05"),
    ]
    feed = _feed(spark, "customer", rows)
    clean = feeds.clean_customer_feed(feed, keep_fingerprint=True)
    folder = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    for _ in range(2):  # a replay changes nothing
        found = silver.customer_history_changes(spark, feed, clean, folder).orderBy("batch_label").collect()
        assert [tuple(r) for r in found] == [
            ("2024-01-05", 4, 1, 1, 3, 2, 0, 0, 1), ("2024-02-05", 3, 0, 1, 1, 1, 1, 1, 0), ("2024-03-05", 0, 0, 0, 0, 0, 0, 0, 0)]


def test_bad_shop_records_and_their_dependents_are_set_aside(spark):
    customers = spark.createDataFrame([(k, k, f"{k}@x.example", "2024-01-01", "VIP") for k in ("C1", "C2", "C2")],
                                      "customer_id string, customer_name string, email string, registration_date string, customer_type string")
    products = spark.createDataFrame([("P1", "pen", "a", "b", 1.0), ("P2", "ink", "a", "b", -1.0)], "product_id string, product_name string, category string, subcategory string, cost_price double")
    orders = spark.createDataFrame([(o, k, d, "Delivered", "R") for o, k, d in (("O1", "C1", "2024-05-01 10:00:00"), ("O2", "C2", "2024-05-01 10:00:00"), ("O3", None, "2024-06-01 10:00:00"), ("O4", "C1", "soon"))],
                                   "order_id string, customer_id string, order_date string, status string, region_code string")
    items = spark.createDataFrame([("I1", "O1", "P1", 1, 5.0, 0.0), ("I2", "O2", "P2", 1, 5.0, 0.0), ("I3", "O3", "P1", 2, 5.0, 0.0), ("I4", "O9", "P1", 1, 5.0, 120.0), ("I5", "O4", "P1", 1, 5.0, 0.0)],
                                  "item_id string, order_id string, product_id string, quantity int, unit_price double, discount_percent double")
    out = tempfile.mkdtemp(prefix="load-", dir="/tmp")
    found = {tuple(r) for r in shop_quarantine_job(customers, products, orders, items, out).collect()}
    assert found == {
        ("customers", "C2", "duplicate_key"), ("products", "P2", "negative_cost"), ("orders", "O2", "parent_set_aside"), ("orders", "O4", "null_order_date"),
        ("order_items", "I2", "parent_set_aside"), ("order_items", "I4", "orphan_order"), ("order_items", "I4", "discount_range"), ("order_items", "I5", "parent_set_aside")}
    loaded = {name: {r[0] for r in spark.read.parquet(f"{out}/curated/{name}").select(key).collect()}
              for name, key in (("customers", "customer_id"), ("products", "product_id"), ("orders", "order_id"), ("order_items", "item_id"))}
    assert loaded == {"customers": {"C1"}, "products": {"P1"}, "orders": {"O1", "O3"}, "order_items": {"I1", "I3"}}
    assert spark.read.parquet(f"{out}/set_aside/customers").count() == 2
    assert len(os.listdir(f"{out}/reports")) == 16
