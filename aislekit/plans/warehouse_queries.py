"""Warehouse queries as functions of (spark, tables_dir).

Each reads the delivered feed tables (``customer_feed``, ``product_feed``,
``sales_feed``) and builds the silver and gold tables it needs.  The
customer history is replayed batch by batch with a snapshot written after
each batch under a fresh folder of the session's output root."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aislekit import code_key
from aislekit.plans import feed_reports, feeds, sales_periods, silver, star
from aislekit.plans.contracts import FEED_TABLES
from aislekit.sources.files import expose_to_sql, fresh_run_dir, output_root
from aislekit.sources.storage import content_key, exists, publish
from aislekit.sources.tables import read_table, table_path

# Batch applied by the single-merge query.
FIRST_INCREMENTAL_LABEL = "2024-01-05"


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.clean_customer_feed(read_table(spark, tables_dir, "customer_feed"), keep_fingerprint=True)


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.clean_product_feed(read_table(spark, tables_dir, "product_feed"))


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.clean_sales_feed(read_table(spark, tables_dir, "sales_feed"))


def history_dir(spark: SparkSession, tables_dir: str) -> str:
    """Snapshot folder of the customer history for the delivered customer
    feed in ``tables_dir``, keyed by the feed files' identity and the code.  The replay
    resumes after its last finished batch, so queries over unchanged inputs
    reuse finished snapshots; a changed feed gets a new folder.  One writer
    per folder is assumed."""
    key = content_key(spark, table_path(tables_dir, "customer_feed"))
    return f"{output_root(spark)}/customer_history/{key}-{code_key()}"


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.customer_history_replay(spark, _customers(spark, tables_dir), history_dir(spark, tables_dir))


def silver_table(spark: SparkSession, tables_dir: str, feed: str, name: str, build) -> DataFrame:
    """A silver table built from one delivered feed, stored once per feed
    identity under the output root and read back; gold queries over
    unchanged inputs reuse it.  The table is written to a private temporary
    folder and published by one rename."""
    key = content_key(spark, table_path(tables_dir, feed))
    path = f"{output_root(spark)}/silver/{name}/{key}-{code_key()}"
    if not exists(spark, path):
        tmp = f"{path}.tmp-{uuid.uuid4().hex[:12]}"
        build().write.parquet(tmp)
        publish(spark, tmp, path)
    return spark.read.parquet(path)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_table(spark, tables_dir, "sales_feed", "sales_ledger",
                        lambda: silver.sales_ledger(_sales(spark, tables_dir)))


def _product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_table(spark, tables_dir, "product_feed", "products",
                        lambda: silver.product_table(_products(spark, tables_dir)))


def _gold_table(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Write a new copy of a gold table, point its SQL name to it and read it
    back.  Readers of the copy before it are not disturbed."""
    path = fresh_run_dir(spark, f"gold/{name}")
    table.write.parquet(path)
    expose_to_sql(spark, name, path)
    return spark.read.parquet(path)


def _ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ledger(spark, tables_dir).drop("sales_sk")


def clean_customer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.clean_customer_feed(read_table(spark, tables_dir, "customer_feed"))


def clean_product_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _products(spark, tables_dir)


def clean_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sales(spark, tables_dir)


def customer_scd2_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first customer dimension, stored once for each delivered feed."""
    return silver_table(spark, tables_dir, "customer_feed", "first_customers",
                        lambda: silver.customer_history_init(_customers(spark, tables_dir)))


def customer_scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = _customers(spark, tables_dir)
    run = fresh_run_dir(spark, "customer_scd2_merge")
    silver.customer_history_init(customers).write.parquet(f"{run}/init")
    merged = silver.customer_history_merge(spark.read.parquet(f"{run}/init"), customers, FIRST_INCREMENTAL_LABEL)
    merged.write.parquet(f"{run}/after_{FIRST_INCREMENTAL_LABEL}")
    return spark.read.parquet(f"{run}/after_{FIRST_INCREMENTAL_LABEL}")


def scd2_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir)


def scd2_invariant_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.scd2_invariants(_history(spark, tables_dir))


def product_scd1_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _product_table(spark, tables_dir)


def sales_ledger_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ledger(spark, tables_dir)


def dim_customer_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_table(spark, "dim_customer", star.dim_customer(_history(spark, tables_dir)))


def dim_product_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_table(spark, "dim_product", star.dim_product(_product_table(spark, tables_dir)))


def dim_promotion_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_table(spark, "dim_promotion", star.dim_promotion(_ledger_rows(spark, tables_dir)))


def dim_date_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_table(spark, "dim_date", star.dim_date(_ledger_rows(spark, tables_dir)))


def star_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four dimensions and the fact, built from the feeds."""
    ledger = _ledger(spark, tables_dir)
    customers = star.dim_customer(_history(spark, tables_dir))
    products = star.dim_product(_product_table(spark, tables_dir))
    promotions = star.dim_promotion(ledger)
    dates = star.dim_date(ledger)
    fact = star.fact_sales(ledger, customers, products, promotions)
    return {"dim_customer": customers, "dim_product": products, "dim_promotion": promotions, "dim_date": dates,
            "fact_sales": fact}


def fact_sales_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_table(spark, "fact_sales", star_tables(spark, tables_dir)["fact_sales"])


def fact_key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = star_tables(spark, tables_dir)
    return star.fact_key_integrity(t["fact_sales"], t["dim_customer"], t["dim_product"], t["dim_promotion"], t["dim_date"])


def kpi_net_margin_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.kpi_net_margin_by_store(star_tables(spark, tables_dir)["fact_sales"])


def kpi_aov_by_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.kpi_aov_by_promotion(star_tables(spark, tables_dir)["fact_sales"])


def kpi_churn_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.kpi_churn_heatmap(star.dim_customer(_history(spark, tables_dir)))


def kpi_product_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.kpi_product_quality(star.dim_product(_product_table(spark, tables_dir)))


def kpi_store_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.kpi_store_traffic(star_tables(spark, tables_dir)["fact_sales"])


def revenue_by_customer_state_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = star_tables(spark, tables_dir)
    return star.revenue_by_customer_state_asof(t["fact_sales"], t["dim_customer"])


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.store_daily_sales(_ledger(spark, tables_dir))


def sales_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.sales_feed_quality(read_table(spark, tables_dir, "sales_feed"))


def ignored_sales_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.ignored_sales_corrections(_sales(spark, tables_dir))


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.feed_quality({entity: read_table(spark, tables_dir, table) for entity, table in FEED_TABLES.items()})


def customer_history_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each incremental batch did to the customer history."""
    return silver.customer_history_changes(
        spark, read_table(spark, tables_dir, "customer_feed"), _customers(spark, tables_dir), history_dir(spark, tables_dir)
    )


def store_last_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and day figures over 30 days; the daily summaries are stored, so
    that any other period can be answered from them."""
    summaries = silver_table(spark, tables_dir, "sales_feed", "store_days", lambda: sales_periods.daily_store_summaries(_ledger(spark, tables_dir)))
    return sales_periods.store_last_days(summaries)


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = star_tables(spark, tables_dir)
    return sales_periods.sales_subtotals(t["fact_sales"], t["dim_product"], t["dim_customer"])
