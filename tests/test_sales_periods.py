"""Sales over periods and subtotals, worked out by hand from made-up rows and
compared with a plain loop over the delivered feeds."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import defaultdict

import pytest

from aislekit.plans import warehouse_queries as wq
from aislekit.plans.sales_periods import daily_store_summaries, sales_subtotals, store_last_days, store_period


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_days_equal_a_plain_loop(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    sales = [(r.store_location, r.transaction_date.date(), r.customer_id, r.total_sales) for r in wq.sales_ledger_append(spark, tables).collect() if r.transaction_date]
    stores = defaultdict(list)
    for store, *sale in sales:
        stores[store].append(sale)
    found = {(r.store_location, r.day): r for r in wq.store_last_30_days(spark, tables).collect()}
    assert len(found) == sum((max(s[0] for s in own) - min(s[0] for s in own)).days + 1 for own in stores.values())
    for (store, day), row in list(found.items())[::7]:
        inside = [s for s in stores[store] if 0 <= (day - s[0]).days < 30]
        assert row.sales == len(inside) and row.revenue == pytest.approx(sum(s[2] or 0 for s in inside))
        exact = len({s[1] for s in inside if s[1] is not None})
        assert abs(row.active_customers - exact) <= max(1, 0.05 * exact) and (exact or not row.active_customers)


def test_any_period_comes_from_the_summaries(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("s", day + dt.timedelta(days=k % 40), f"c{k % 25}", 1.25) for k in range(400)] + [("s", None, "c99", 5.0), ("t", day, None, None)]
    summaries = daily_store_summaries(spark.createDataFrame(rows, "store_location string, transaction_date timestamp_ntz, customer_id string, total_sales double"))
    found = {r.store_location: tuple(r)[1:] for r in store_period(summaries, dt.date(2024, 1, 1), dt.date(2024, 1, 10)).collect()}
    inside = [k for k in range(400) if k % 40 < 10]
    assert found == {"s": (len(inside), 1.25 * len(inside), len({k % 25 for k in inside})), "t": (1, None, 0)}
    assert store_last_days(summaries.limit(0)).count() == 0


def test_subtotals_keep_missing_values_and_subtotals_apart(spark):
    fact = spark.createDataFrame(
        [("a", 20240105, 1, 1, 10.0), ("a", 20240205, 1, 2, 5.0), ("a", 0, 2, 0, 1.0), ("b", 20240105, 0, 3, 2.0), (None, 20240105, 2, 3, None)],
        "store_location string, date_sk int, product_sk long, customer_sk long, total_sales double")
    products = spark.createDataFrame([(0, "Unknown"), (1, "toys"), (2, None)], "product_sk long, product_category string")
    customers = spark.createDataFrame([(0, "Unknown"), (1, "c1"), (2, "c1"), (3, "c3")], "customer_sk long, customer_id string")
    categories, ids = {0: "Unknown", 1: "toys", 2: None}, {1: "c1", 2: "c1", 3: "c3"}
    columns = ("store_location", "product_category", "month")
    expected = {}
    for size in range(4):
        for chosen in itertools.combinations(range(3), size):
            groups = defaultdict(list)
            for r in fact.collect():
                values = (r.store_location, categories[r.product_sk], f"{str(r.date_sk)[:4]}-{str(r.date_sk)[4:6]}" if r.date_sk else None)
                groups[tuple(v if k in chosen else None for k, v in enumerate(values))].append(r)
            for values, own in groups.items():
                amounts = [r.total_sales for r in own if r.total_sales is not None]
                level = "+".join(columns[k] for k in chosen) or "total"
                expected[(level, *values)] = (sum(amounts) if amounts else None, len(own), len({ids[r.customer_sk] for r in own if r.customer_sk}))
    found = sales_subtotals(fact, products, customers).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected
