"""Built gold tables are stored, readable by name, and replaced whole by the next build."""

from __future__ import annotations

import os

import pytest

from aislekit.plans import warehouse_queries as wq


@pytest.mark.parametrize("name,build", [
    ("dim_customer", wq.dim_customer_build), ("dim_product", wq.dim_product_build),
    ("dim_promotion", wq.dim_promotion_build), ("dim_date", wq.dim_date_build), ("fact_sales", wq.fact_sales_build),
])
def test_table_is_readable_by_name_after_each_build(spark, data_root, name, build):
    tables = os.path.join(data_root, "sf0.001")
    first = build(spark, tables)
    rows = first.count()
    assert rows and spark.table(name).exceptAll(first).isEmpty() and spark.table(name).count() == rows
    second = build(spark, tables)
    assert spark.table(name).count() == rows and second.exceptAll(first).isEmpty()
    assert set(second.inputFiles()).isdisjoint(first.inputFiles())
