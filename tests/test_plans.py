"""Physical plans: no Python in the data path, no Cartesian products, global
orderings without a single-partition window over the data, filters and
projections pushed into the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from aislekit.plans import shop
from aislekit.plans import extract_queries as eq
from aislekit.plans import shop_queries as sq
from aislekit.plans import warehouse_queries as wq


def _plan(df) -> str:
    """The physical plan as printed by ``explain()``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


QUERIES = [sq.ltv_quartiles, sq.revenue_concentration, sq.order_gaps, sq.bought_together, sq.cohort_retention,
           eq.customer_rank_by_spend, eq.customer_line_sequence, eq.top_spenders_with_ties, wq.sales_ledger_append,
           wq.product_scd1_upsert, wq.clean_sales_feed]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    # A window without partitioning may only run over the per-bucket totals
    # (one row per bucket), never over the data itself.
    for line in _unpartitioned_windows(plan):
        assert "_bucket" in line or "_tail_" in line, line


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed without a partition spec: after the window
    expressions, the first bracketed group is missing or is an order spec."""
    found = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        groups = re.findall(r"\], \[([^\[\]]*)\]", line)
        if not groups or " ASC" in groups[0] or " DESC" in groups[0]:
            found.append(line)
    return found


def test_check_spots_a_global_window(spark):
    from pyspark.sql import Window

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(_plan(df))


def test_filters_and_columns_reach_the_scan(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    df = sq.clean_shop_orders(spark, tables).filter(F.col("status") == "DELIVERED").select("order_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,DELIVERED)]" in plan
    assert re.search(r"ReadSchema: struct<order_id:string,status:string>", plan)


def test_order_and_customer_rules_read_each_table_once(spark, data_root):
    """The issue log scans orders for its rules and for the known order ids, items and customers once."""
    names = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")
    tables = [spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in names]
    plan = shop.quality_issue_log(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 4
