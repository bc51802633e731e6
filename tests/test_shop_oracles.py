"""Each shop query equals its independent DuckDB statement at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from aislekit.plans import shop_queries as q
from aislekit.plans import shop_reports_sql as sql
from tests.oracle import assert_same

CASES = [
    (q.order_line_revenue, sql.ORDER_LINE_REVENUE_SQL),
    (q.clean_shop_orders, sql.CLEAN_SHOP_ORDERS_SQL),
    (q.clean_shop_products, sql.CLEAN_SHOP_PRODUCTS_SQL),
    (q.invalid_customer_emails, sql.INVALID_CUSTOMER_EMAILS_SQL),
    (q.orphan_order_items, sql.ORPHAN_ORDER_ITEMS_SQL),
    (q.business_rule_issues, sql.BUSINESS_RULE_ISSUES_SQL),
    (q.quality_issue_log, sql.QUALITY_ISSUE_LOG_SQL),
    (q.quality_summary, sql.QUALITY_SUMMARY_SQL),
    (q.shop_constraint_violations, sql.SHOP_CONSTRAINT_VIOLATIONS_SQL),
    (q.revenue_by_category, sql.REVENUE_BY_CATEGORY_SQL),
    (q.order_amount_by_category, sql.ORDER_AMOUNT_BY_CATEGORY_SQL),
    (q.top_customers, sql.TOP_CUSTOMERS_SQL),
    (q.recent_monthly_orders, sql.RECENT_MONTHLY_ORDERS_SQL),
    (q.customers_without_delivery, sql.CUSTOMERS_WITHOUT_DELIVERY_SQL),
    (q.net_returned_products, sql.NET_RETURNED_PRODUCTS_SQL),
    (q.return_rate_by_category, sql.RETURN_RATE_BY_CATEGORY_SQL),
    (q.running_revenue_by_region, sql.RUNNING_REVENUE_BY_REGION_SQL),
    (q.product_rank_in_category, sql.PRODUCT_RANK_IN_CATEGORY_SQL),
    (q.order_gaps, sql.ORDER_GAPS_SQL),
    (q.monthly_value_segments, sql.MONTHLY_VALUE_SEGMENTS_SQL),
    (q.ltv_quartiles, sql.LTV_QUARTILES_SQL),
    (q.yoy_revenue, sql.YOY_REVENUE_SQL),
    (q.category_shift, sql.CATEGORY_SHIFT_SQL),
    (q.revenue_concentration, sql.REVENUE_CONCENTRATION_SQL),
    (q.cohort_retention, sql.COHORT_RETENTION_SQL),
    (q.bought_together, sql.BOUGHT_TOGETHER_SQL),
    (q.period_metrics, sql.PERIOD_METRICS_SQL),
    (q.period_report_job, sql.PERIOD_REPORT_JOB_SQL),
    (q.period_top_products, sql.PERIOD_TOP_PRODUCTS_SQL),
    (q.order_status_summary, sql.ORDER_STATUS_SUMMARY_SQL),
    (q.line_revenue_stats, sql.LINE_REVENUE_STATS_SQL),
    (q.average_line_value_by_region, sql.AVERAGE_LINE_VALUE_BY_REGION_SQL),
    (q.customer_order_counts, sql.CUSTOMER_ORDER_COUNTS_SQL),
    (q.units_by_product, sql.UNITS_BY_PRODUCT_SQL),
    (q.category_price_range, sql.CATEGORY_PRICE_RANGE_SQL),
    (q.categories_above_mean_price, sql.CATEGORIES_ABOVE_MEAN_PRICE_SQL),
    (q.delivery_counts, sql.DELIVERY_COUNTS_SQL),
    (q.price_tier_counts, sql.PRICE_TIER_COUNTS_SQL),
    (q.order_batch_corrections, sql.ORDER_BATCH_CORRECTIONS_SQL),
    (q.shop_sql_tables_job, sql.ORDER_DETAILS_WITH_DEFAULTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, query, statement):
    tables = os.path.join(data_root, folder)
    assert_same(query(spark, tables), tables, statement, digits=10)
