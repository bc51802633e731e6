"""Feed cleaning, silver tables, simple dimensions and file audits equal
their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from aislekit.plans import feeds_sql as sql
from aislekit.plans import job_queries as jq
from aislekit.plans import warehouse_queries as wq
from tests.oracle import assert_same

CASES = [
    (wq.clean_sales_feed, sql.CLEAN_SALES_FEED_SQL),
    (wq.clean_customer_feed, sql.CLEAN_CUSTOMER_FEED_SQL),
    (wq.clean_product_feed, sql.CLEAN_PRODUCT_FEED_SQL),
    (wq.product_scd1_upsert, sql.PRODUCT_SCD1_UPSERT_SQL),
    (wq.dim_product_build, sql.DIM_PRODUCT_BUILD_SQL),
    (wq.sales_ledger_append, sql.SALES_LEDGER_APPEND_SQL),
    (wq.dim_promotion_build, sql.DIM_PROMOTION_BUILD_SQL),
    (wq.dim_date_build, sql.DIM_DATE_BUILD_SQL),
    (wq.kpi_product_quality, sql.KPI_PRODUCT_QUALITY_SQL),
    (jq.feed_manifest_check, sql.FEED_MANIFEST_CHECK_SQL),
    (jq.landing_audit_job, sql.LANDING_AUDIT_JOB_SQL),
    (jq.raw_feed_ingest, sql.RAW_FEED_INGEST_SQL),
    (wq.ignored_sales_corrections, sql.IGNORED_SALES_CORRECTIONS_SQL),
    (wq.store_daily_sales, sql.STORE_DAILY_SALES_SQL),
    (wq.kpi_net_margin_by_store, sql.KPI_NET_MARGIN_BY_STORE_SQL),
    (wq.kpi_aov_by_promotion, sql.KPI_AOV_BY_PROMOTION_SQL),
    (wq.kpi_store_traffic, sql.KPI_STORE_TRAFFIC_SQL),
    (wq.sales_feed_quality, sql.SALES_FEED_QUALITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, query, statement):
    tables = os.path.join(data_root, folder)
    assert_same(query(spark, tables), tables, statement, digits=10)
