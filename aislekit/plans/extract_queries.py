"""Order-extract and preparation queries as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.plans import extract, prep_jobs
from aislekit.plans.contracts import SALES_SOURCE_COLUMNS
from aislekit.sources.files import fresh_run_dir, write_csv
from aislekit.sources.tables import read_table


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_extract")


def customer_rank_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.customer_rank_by_spend(_extract(spark, tables_dir))


def top_spenders_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.top_spenders_with_ties(_extract(spark, tables_dir))


def bottom_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.bottom_spenders(_extract(spark, tables_dir))


def above_average_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.above_average_customers(_extract(spark, tables_dir))


def single_order_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.single_order_customers(_extract(spark, tables_dir))


def largest_order_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.largest_order_by_customer(_extract(spark, tables_dir))


def customer_max_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.customer_max_lines(_extract(spark, tables_dir))


def above_average_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.above_average_lines(_extract(spark, tables_dir))


def customer_line_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.customer_line_sequence(_extract(spark, tables_dir))


def sales_by_month_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.sales_by_month_number(_extract(spark, tables_dir))


def normalize_order_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.normalize_order_extract(_extract(spark, tables_dir), fresh_run_dir(spark, "normalize_order_extract"))


def sales_prep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = extract.sales_prep(_extract(spark, tables_dir))
    out = fresh_run_dir(spark, "sales_prep_job")
    write_csv(prepared, f"{out}/prepared_sales")
    return prepared


def catalog_prep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = read_table(spark, tables_dir, "marketplace_listings")
    return prep_jobs.catalog_prep_job(listings, fresh_run_dir(spark, "catalog_prep_job"))


def product_etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, counts = prep_jobs.product_etl_job(
        read_table(spark, tables_dir, "shop_order_items"), read_table(spark, tables_dir, "shop_orders"),
        fresh_run_dir(spark, "product_etl_job"),
    )
    print(f"product_etl_job stage counts: {counts}")
    return rows


def store_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep_jobs.store_revenue(read_table(spark, tables_dir, "sales_feed"))


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep_jobs.duplicate_transaction_ids(read_table(spark, tables_dir, "sales_feed"), SALES_SOURCE_COLUMNS)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep_jobs.table_profile(read_table(spark, tables_dir, "sales_feed"), "sales_feed")
