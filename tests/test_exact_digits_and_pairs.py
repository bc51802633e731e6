"""Prices and discounts with many digits, and product pairs that can't be
among the most frequent.  All rows are made up."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from aislekit.plans import prep_jobs, shop
from aislekit.plans.shop_reports import bought_together, promising_baskets

ITEMS = "item_id string, order_id string, product_id string, quantity int, unit_price double, discount_percent double"


def test_all_digits_of_prices_and_discounts_count(spark):
    items = spark.createDataFrame([("i1", "o1", "p1", 1, 0.1234567, 0.0), ("i2", "o1", "p1", 1, 100.0, 12.34567), ("i3", "o1", "p1", 2, 25e9, 10.0), ("i4", "o1", "p1", 2, 1.0, None)], ITEMS)
    orders = spark.createDataFrame([("o1", "c1", "2024-01-01 00:00:00", "PLACED", "NORTH")], "order_id string, customer_id string, order_date string, status string, region_code string")
    products = spark.createDataFrame([("p1", "thing", "a", "b", 1.0)], "product_id string, product_name string, category string, subcategory string, cost_price double")
    revenue = {r.item_id: r.revenue for r in shop.line_revenue(items, orders, products).collect()}
    assert revenue["i4"] is None
    assert [revenue[k] for k in ("i1", "i2", "i3")] == [0.1234567, 87.65433, 45e9]
    taxed = {r.item_id: r.price_with_tax for r in prep_jobs.product_etl(items, orders).collect()}
    assert taxed == {"i1": 0.15, "i2": 118.0, "i3": pytest.approx(29.5e9), "i4": 1.18}


def test_pairs_of_rare_products_are_never_built(spark):
    draw = random.Random(1)
    baskets = {o: {f"p{min(int(draw.paretovariate(0.8)), 400)}" for _ in range(5)} for o in range(1500)}
    lines = spark.createDataFrame([(o, p, 1, f"name {p}") for o, products in baskets.items() for p in products], "order_id long, product_id string, quantity int, product_name string")
    counts = Counter(pair for products in baskets.values() for pair in itertools.combinations(sorted(products), 2))
    best = sorted(((-n, f"name {a}", f"name {b}", a, b) for (a, b), n in counts.items()))[:5]
    assert [(r.product_a_id, r.product_b_id, r.times_bought_together) for r in bought_together(lines, 5).collect()] == [(a, b, -n) for n, _, _, a, b in best]
    rows = lines.select("order_id", "product_id").distinct()
    orders = Counter(p for products in baskets.values() for p in products)
    kept = {r.product_id for r in promising_baskets(rows, 5, first_products=20).select("product_id").distinct().collect()}
    assert kept == {p for p, n in orders.items() if n >= -best[-1][0]} and len(kept) < len(orders) / 4
    assert promising_baskets(rows.limit(3), 5).count() == 3
