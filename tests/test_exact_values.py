"""Amounts keep all their digits, and dates don't depend on the session's zone."""

from __future__ import annotations

from decimal import Decimal

import pytest

from aislekit.plans import extract, prep_jobs, shop


def test_large_sales_count_in_reports(spark):
    fields = ("row_id long, order_ref string, order_date string, ship_date string, ship_mode string, customer_ref string, customer_name string, segment string, "
              "product_ref string, category string, sub_category string, product_name string, sales string, quantity string, discount string, profit string")
    row = lambda number, customer, sales: (number, f"O{number}", "1/2/2024", "1/3/2024", "Air", customer, customer, "Home", "P", "C", "S", "N", sales, "1", "0", "1")
    rows = spark.createDataFrame([row(1, "A", "1250000"), row(2, "A", "5"), row(3, "B", "7.12345")], fields)
    totals = {r[0]: r[2] for r in extract.customer_totals(rows).collect()}
    assert totals["A"] == Decimal(1250005) and totals["B"] == Decimal("7.12345")


def test_prices_are_not_rounded_before_use(spark):
    items = spark.createDataFrame([("I", "O", "P", 100, 19.995, 0.0)], "item_id string, order_id string, product_id string, quantity int, unit_price double, discount_percent double")
    orders = spark.createDataFrame([("O", "C", "2024-01-01 00:00:00", "PLACED", "EAST")], "order_id string, customer_id string, order_date string, status string, region_code string")
    assert prep_jobs.product_etl(items, orders, Decimal("0.18")).first()["price_with_tax"] == 23.59


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_order_dates_are_the_same_in_every_zone(spark, zone):
    texts = ["2024-03-10 02:30:00", "10-03-2024 02:30:00", "2024-13-01 00:00:00", "soon", None, "2024-03-10 02:30:00\n"]
    rows = spark.createDataFrame([(str(k), "C", t, "PLACED", "EAST") for k, t in enumerate(texts)], "order_id string, customer_id string, order_date string, status string, region_code string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = {r[0]: r[1] for r in shop.clean_orders(rows).selectExpr("order_id", "cast(order_date as string)").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [found[str(k)] for k in range(6)] == ["2024-03-10 02:30:00"] * 2 + [None] * 4


def test_email_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("1", "a@b.example"), ("2", "a@b.example\n"), ("3", None)], "customer_id string, email string")
    assert {r[0] for r in shop.invalid_emails(rows).collect()} == {"2", "3"}
