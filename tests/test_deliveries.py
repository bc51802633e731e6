"""Deliveries taken in one after the other: a new, a repeated, a late and an
interrupted one.  The feed rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aislekit.plans import contracts as c
from aislekit.plans import deliveries
from aislekit.plans.deliveries import LateDelivery, warehouse_deliveries_job
from aislekit.sources.files import fresh_run_dir
from aislekit.sources.tables import read_table


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    tables = f"{data_root}/sf0.001"
    return {e: read_table(spark, tables, t).where("load_type = 'historical' or batch_label <= '2024-03-05'") for e, t in c.FEED_TABLES.items()}


def manifest(feeds):
    parts = [f.groupBy("source_file").agg(F.count(F.lit(1)).cast("string").alias("row_count")).withColumn("table_name", F.lit(e)) for e, f in feeds.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def until(feeds, label):
    return {e: f.where(f"load_type = 'historical' or batch_label <= '{label}'") for e, f in feeds.items()}


def only(feeds, label):
    return {e: f.where(f"load_type = 'incremental' and batch_label = '{label}'") for e, f in feeds.items()}


def test_deliveries_in_turn_equal_all_at_once(spark, feeds, monkeypatch):
    root, whole = fresh_run_dir(spark, "deliveries-test"), fresh_run_dir(spark, "deliveries-test")
    first = until(feeds, "2024-01-05")
    log = warehouse_deliveries_job(manifest(first), first, root)
    before = sorted(map(str, log.collect()))
    assert len(before) == 6

    again = only(feeds, "2024-01-05")
    assert sorted(map(str, warehouse_deliveries_job(manifest(again), again, root).collect())) == before

    # A run that stops after the product table was replaced.
    later = only(feeds, "2024-03-05")
    with monkeypatch.context() as broken:
        broken.setattr(deliveries.cleaning, "clean_sales_feed", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse_deliveries_job(manifest(later), later, root)
    resumed = warehouse_deliveries_job(manifest(later), later, root)

    with pytest.raises(LateDelivery):
        late = only(feeds, "2024-02-05")
        warehouse_deliveries_job(manifest(late), late, root)

    rest = {e: f.where("batch_label <> '2024-02-05'") for e, f in feeds.items()}
    with monkeypatch.context() as counted:
        searched, real = [], deliveries.cleaning.clean_sales_feed
        counted.setattr(deliveries.cleaning, "clean_sales_feed", lambda rows: searched.append(1) or real(rows))
        expected = warehouse_deliveries_job(manifest(rest), rest, whole)
    # Once for the historical load, and once for all later deliveries.
    assert len(searched) == 2
    assert sorted(map(str, resumed.collect())) == sorted(map(str, expected.collect()))
    for table in ("silver/products", "silver/sales_ledger", "silver/customer_history_table", "gold/fact_sales", "gold/kpi_store_traffic"):
        assert sorted(map(str, spark.read.parquet(f"{root}/{table}").collect())) == sorted(map(str, spark.read.parquet(f"{whole}/{table}").collect())), table
    for r in resumed.collect():
        assert r.delivered_rows >= r.new_rows >= 0 and (r.entity != "sales" or r.changed_rows == 0)
    assert spark.table("fact_sales").count() == spark.read.parquet(f"{whole}/gold/fact_sales").count()
