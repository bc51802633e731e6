"""The sales fact and the queries built on it equal plain-Python versions
computed from the collected ledger and dimensions."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from aislekit.plans import star
from aislekit.plans import warehouse_queries as wq


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return wq.star_tables(spark, os.path.join(data_root, "sf0.001"))


def _trunc(x):
    return int(Decimal(str(x)).to_integral_value(rounding="ROUND_DOWN"))


def test_fact_matches_brute_force(spark, data_root, tables):
    versions = defaultdict(list)
    for r in tables["dim_customer"].collect():
        if r["customer_sk"] != 0:
            versions[r["customer_id"]].append(r)
    products = {r["product_id"]: r["product_sk"] for r in tables["dim_product"].collect() if r["product_sk"] != 0}
    promos = {(r["promotion_id"], r["promotion_type"]): r["promotion_sk"] for r in tables["dim_promotion"].collect()
              if r["promotion_sk"] != 0}
    ledger = wq._ledger(spark, os.path.join(data_root, "sf0.001")).collect()
    expected = _expected_fact(ledger, versions, products, promos)
    fact = {r["sales_sk"]: (r["customer_sk"], r["product_sk"], r["promotion_sk"], r["date_sk"])
            for r in tables["fact_sales"].collect()}
    assert fact == expected
    assert len(fact) == len(ledger)


def test_integrity_and_state_revenue(tables):
    fact = tables["fact_sales"].collect()
    integrity = star.fact_key_integrity(tables["fact_sales"], tables["dim_customer"], tables["dim_product"],
                                        tables["dim_promotion"], tables["dim_date"]).first()
    assert (integrity["fact_rows"], integrity["null_keys"], integrity["dangling_keys"]) == (len(fact), 0, 0)
    assert integrity["unknown_customers"] == sum(1 for r in fact if r["customer_sk"] == 0)
    assert integrity["unknown_dates"] == sum(1 for r in fact if r["date_sk"] == 0)

    dim = {r["customer_sk"]: r for r in tables["dim_customer"].collect()}
    expected = defaultdict(lambda: [Decimal(0), 0, set()])
    for r in fact:
        state = "Unknown" if r["customer_sk"] == 0 else dim[r["customer_sk"]]["customer_state"]
        e = expected[(state, r["date_sk"] // 10000)]
        e[0] += Decimal(str(r["total_sales"]))
        e[1] += 1
        if r["customer_sk"] != 0:
            e[2].add(dim[r["customer_sk"]]["customer_id"])
    got = {(r["customer_state"], r["year"]): (round(r["revenue"], 6), r["transactions"], r["customers"])
           for r in star.revenue_by_customer_state_asof(tables["fact_sales"], tables["dim_customer"]).collect()}
    assert got == {k: (round(float(v[0]), 6), v[1], len(v[2])) for k, v in expected.items()}


def test_churn_heatmap(tables):
    counts = defaultdict(lambda: [0, 0])
    for r in tables["dim_customer"].collect():
        if r["is_current"] and r["customer_sk"] != 0:
            c = counts[(r["customer_state"], r["loyalty_program"])]
            c[0] += 1
            c[1] += 1 if r["churned"] else 0
    got = {(r["customer_state"], r["loyalty_program"]): (r["total_customers"], r["churned_customers"], r["churn_rate"])
           for r in star.kpi_churn_heatmap(tables["dim_customer"]).collect()}
    want = {k: (n, ch, float((Decimal(100 * ch) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
            for k, (n, ch) in counts.items()}
    assert got == want


def _expected_fact(ledger_rows, versions, products, promos):
    out = {}
    for s in ledger_rows:
        day = s["transaction_date"].date() if s["transaction_date"] else None
        csk = 0
        if s["customer_id"] is not None and day is not None:
            for v in versions.get(s["customer_id"], []):
                if v["effective_start_date"] <= day and (v["effective_end_date"] is None or day <= v["effective_end_date"]):
                    csk = v["customer_sk"]
        psk = products.get(s["product_id"], 0)
        prsk = promos.get((_trunc(s["promotion_id"]), s["promotion_type"]), 0)
        dsk = day.year * 10000 + day.month * 100 + day.day if day else 0
        out[s["sales_sk"]] = (csk, psk, prsk, dsk)
    return out
