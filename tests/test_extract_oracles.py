"""Order-extract and preparation queries equal their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from aislekit.plans import extract_queries as q
from aislekit.plans import extract_sql as sql
from tests.oracle import assert_same

NAMES = [
    "customer_rank_by_spend", "top_spenders_with_ties", "bottom_spenders", "above_average_customers",
    "single_order_customers", "largest_order_by_customer", "customer_max_lines", "above_average_lines",
    "customer_line_sequence", "sales_by_month_number", "normalize_order_extract", "sales_prep_job",
    "catalog_prep_job", "product_etl_job", "store_revenue_job", "duplicate_transaction_ids",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    assert_same(getattr(q, name)(spark, tables), tables, getattr(sql, name.upper() + "_SQL"), digits=10)
