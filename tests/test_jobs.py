"""Warehouse and shop jobs: gates, exactly-once appends, exact text copies,
refused loads and period validation."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aislekit.plans import contracts as c
from aislekit.plans import order_analytics_job as oaj
from aislekit.plans import shop_reports
from aislekit.plans import warehouse_jobs as jobs
from aislekit.sources import feeds as delivered
from aislekit.sources.tables import read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="aislekit-test-", dir="/tmp")


def _feeds(spark, tables):
    return {e: read_table(spark, tables, t) for e, t in c.FEED_TABLES.items()}


def test_bronze_append_is_exactly_once_across_reruns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    root = _scratch()
    feeds = _feeds(spark, tables)
    first = jobs.bronze_append(feeds["sales"], "sales", root).count()
    second = jobs.bronze_append(feeds["sales"], "sales", root).count()
    assert first == second == feeds["sales"].count()


def test_bronze_append_rewrites_an_interrupted_batch(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    root = _scratch()
    sales = _feeds(spark, tables)["sales"]
    labels = sorted(r[0] for r in sales.select("batch_label").distinct().collect())
    jobs.bronze_append(sales.filter(F.col("batch_label") == labels[0]), "sales", root)
    # A stop part-way: half of the next batch's rows reached storage, its log entry did not.
    part = sales.filter(F.col("batch_label") == labels[1]).limit(3).select(
        *c.SOURCE_COLUMNS["sales"], jobs.batch_id("sales").alias("batch_id"), "load_type", "batch_label", "source_file",
        F.current_timestamp().alias("ingested_at"))
    part.write.mode("append").partitionBy("batch_id").parquet(f"{root}/bronze/sales")
    stored = jobs.bronze_append(sales, "sales", root)
    assert stored.count() == sales.count()
    assert stored.groupBy("batch_id").count().count() == len(labels)


def test_landing_gate_fails_after_writing_its_audit(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    root = _scratch()
    with pytest.raises(jobs.GateFailed) as failure:
        jobs.landing_audit_job(read_table(spark, tables, "feed_manifest"), _feeds(spark, tables), root)
    audit = spark.read.parquet(f"{root}/landing/_audit")
    assert audit.filter("status = 'FAIL'").count() > 0
    assert failure.value.report is not None
    passed = {r[0] for r in audit.filter("status = 'PASS'").select("dataset").collect()}
    landed = {r[0] for r in spark.read.parquet(f"{root}/landing/sales").select("source_file").distinct().collect()}
    assert landed <= passed


def test_manifest_without_counts_is_an_error(spark):
    bad = spark.createDataFrame([("f.csv", "t")], "source_file string, table_name string")
    with pytest.raises(ValueError):
        delivered.manifest_check(bad)


def test_manifest_rules(spark):
    # Made-up manifest rows covering each rule.
    rows = [("a.csv", "t", " 12 ", 1), ("b.csv", "t", "1,052", 1), ("c.csv", "t", None, 1),
            ("d.csv", "t", "5", 1), ("d.csv", "t", "5", 2), ("e.csv", "t", "5", 1), ("e.csv", "t", "6", 2)]
    m = spark.createDataFrame(rows, "source_file string, table_name string, row_count string, announced_at long")
    got = {r["source_file"]: (r["announcements"], r["declared_count"], r["status"]) for r in delivered.manifest_check(m).collect()}
    assert got == {"a.csv": (1, 12, "OK"), "b.csv": (1, None, "BAD_COUNT"), "c.csv": (1, None, "BAD_COUNT"),
                   "d.csv": (2, 5, "DUPLICATE"), "e.csv": (2, None, "DUPLICATE")}


def test_raw_ingest_copies_text_exactly_and_fails_without_files(spark):
    # Made-up rows with padding, empty text, quotes and a line break.
    cols = c.SOURCE_COLUMNS["sales"]
    values = [" 1 ", "", None, 'say "hi"', "two\nlines"]
    rows = [tuple(values[(i + j) % len(values)] for j in range(len(cols))) + ("b1", "landing/sales/incremental/x.csv")
            for i in range(5)]
    df = spark.createDataFrame(rows, ", ".join(f"{x} string" for x in [*cols, "batch_label", "source_file"]))
    back = delivered.raw_ingest(df, "sales", "incremental", _scratch())
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(delivered.NoMatchingFiles):
        delivered.raw_ingest(df, "sales", "historical", _scratch())


def test_order_analytics_job_refuses_load_on_violations(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = _scratch()
    t = [read_table(spark, tables, n) for n in ("shop_customers", "shop_products", "shop_orders", "shop_order_items")]
    with pytest.raises(oaj.LoadRefused):
        oaj.order_analytics_job(*t, out)
    assert os.path.exists(f"{out}/issues") and not os.path.exists(f"{out}/curated")


def test_order_analytics_job_exports_reports_for_clean_tables(spark):
    # Made-up, constraint-clean shop tables.
    customers = spark.createDataFrame([("C1", "Ann Lee", "ann@x.io", "2024-01-03", "VIP")],
                                      "customer_id string, customer_name string, email string, registration_date string, customer_type string")
    products = spark.createDataFrame([("P1", " lamp ", "Home", "Lamp", 10.0), ("P2", "mug", "Home", "Mug", 2.0)],
                                     "product_id string, product_name string, category string, subcategory string, cost_price double")
    orders = spark.createDataFrame([("O1", "C1", "2024-02-01 10:00:00", "DELIVERED", "EAST")],
                                   "order_id string, customer_id string, order_date string, status string, region_code string")
    items = spark.createDataFrame([("I1", "O1", "P1", 2, 15.5, 10.0), ("I2", "O1", "P2", 1, 3.0, 0.0)],
                                  "item_id string, order_id string, product_id string, quantity int, unit_price double, discount_percent double")
    out = _scratch()
    log = oaj.order_analytics_job(customers, products, orders, items, out)
    assert log.count() == 0
    reports = sorted(os.listdir(f"{out}/reports"))
    assert len(reports) == 16 and "bought_together" in reports


@pytest.mark.parametrize("start,end", [("2024-13-01", "2024-03-31"), ("2024-03-31", "2024-01-01"), ("yesterday", "2024-01-01"),
                                       ("2024-1-1", "2024-03-31")])
def test_period_report_rejects_bad_dates(start, end):
    with pytest.raises(ValueError):
        shop_reports.parse_period(start, end)


def test_copy_and_verify_feed(spark, data_root):
    from aislekit.plans import job_queries

    tables = os.path.join(data_root, "sf0.001")
    rows = job_queries.copy_and_verify_feed(spark, tables).collect()
    delivered_files = {}
    for entity, feed in _feeds(spark, tables).items():
        for r in feed.groupBy("source_file").count().collect():
            delivered_files[r[0]] = r[1]
    for r in rows:
        if r["delivered"]:
            assert r["verified"] and r["source_rows"] == r["copied_rows"] == delivered_files[r["source_file"]]
        else:
            assert not r["verified"] and r["announced"] and r["source_file"] not in delivered_files
    assert {r["source_file"] for r in rows} >= set(delivered_files)


def test_silver_audit_counts(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    feeds = _feeds(spark, tables)
    audit = {(r["entity"], r["batch_label"]): r for r in
             jobs.batch_audit(read_table(spark, tables, "feed_manifest"), feeds).collect()}
    for entity, feed in feeds.items():
        for label, n in feed.groupBy("batch_label").count().collect():
            assert audit[(entity, label)]["actual"] == n
    for r in audit.values():
        assert r["status"] == ("PASS" if r["difference"] == 0 else "FAIL")
