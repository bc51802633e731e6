"""Approximate aggregates stay within their promised error of exact answers;
the churn model separates held-out customers better than chance."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aislekit.plans import churn, sketches, star
from aislekit.plans import warehouse_queries as wq


def test_distinct_customers_within_five_percent(spark, data_root):
    ledger = wq._ledger(spark, os.path.join(data_root, "sf0.01"))
    approx = sketches.approx_daily_store_customers(ledger)
    exact = ledger.filter(F.col("transaction_date").isNotNull()).groupBy(
        "store_location", F.to_date("transaction_date").alias("sale_date")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("exact"))
    joined = approx.join(exact, ["store_location", "sale_date"]).collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert r["sales"] == r["n"]
        assert abs(r["customers_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_within_rank_error(spark, data_root):
    ledger = wq._ledger(spark, os.path.join(data_root, "sf0.01"))
    got = {r["store_location"]: r for r in sketches.approx_sale_value_quantiles(ledger).collect()}
    values = {}
    for r in ledger.select("store_location", "total_sales").collect():
        values.setdefault(r[0], []).append(r[1])
    for store, vals in values.items():
        n = len(vals)
        assert got[store]["sales"] == n
        for q, name in zip(sketches.QUANTILES, ("p50", "p90", "p99")):
            v = got[store][name]
            assert v in vals
            below = sum(1 for x in vals if x <= v)
            assert abs(below - q * n) <= max(1, 0.01 * n) + 1


def test_churn_model_beats_chance(spark, data_root, tmp_path):
    customers = star.dim_customer(wq._history(spark, os.path.join(data_root, "sf0.01")))
    scored, auc = churn.churn_model_job(customers, str(tmp_path / "model"))
    probs = [r[0] for r in scored.select("churn_probability").collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
    assert auc >= 0.6
    test_ids = {r[0] for r in scored.select("customer_id").collect()}
    assert all(int(x) % 5 == 0 for x in test_ids)
