"""Shop queries as functions of (spark, tables_dir): each reads the shop
tables it needs from ``tables_dir`` and returns the result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.plans import order_batch, shop, shop_catalog, shop_quarantine, shop_reports, shop_sql_tables
from aislekit.sources.files import fresh_run_dir, stored_copy
from aislekit.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.shop_lines(spark, tables_dir)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.clean_orders(read_table(spark, tables_dir, "shop_orders"))


def _four(spark: SparkSession, tables_dir: str):
    return [read_table(spark, tables_dir, n) for n in ("shop_customers", "shop_products", "shop_orders", "shop_order_items")]


def order_line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.line_revenue(*[read_table(spark, tables_dir, n) for n in ("shop_order_items", "shop_orders", "shop_products")])


def clean_shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders(spark, tables_dir)


def clean_shop_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.clean_products(read_table(spark, tables_dir, "shop_products"))


def invalid_customer_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.invalid_emails(read_table(spark, tables_dir, "shop_customers"))


def orphan_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.orphan_items(read_table(spark, tables_dir, "shop_order_items"), read_table(spark, tables_dir, "shop_orders"))


def business_rule_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.business_rule_issues(read_table(spark, tables_dir, "shop_order_items"), read_table(spark, tables_dir, "shop_orders"))


def quality_issue_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue log, written below the output root and read back."""
    return stored_copy(shop.quality_issue_log(*_four(spark, tables_dir)), "quality_issue_log")


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.quality_summary(shop.quality_issue_log(*_four(spark, tables_dir)))


def shop_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.constraint_violations(*_four(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.revenue_by_category(_lines(spark, tables_dir))


def order_amount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.order_amount_by_category(_lines(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.top_customers(_lines(spark, tables_dir))


def recent_monthly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.recent_monthly_orders(_orders(spark, tables_dir))


def customers_without_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.customers_without_delivery(
        read_table(spark, tables_dir, "shop_customers"), _orders(spark, tables_dir), _lines(spark, tables_dir)
    )


def net_returned_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.net_returned_products(_lines(spark, tables_dir))


def return_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.return_rate_by_category(_lines(spark, tables_dir))


def running_revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.running_revenue_by_region(_lines(spark, tables_dir))


def product_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.product_rank_in_category(_lines(spark, tables_dir))


def order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.order_gaps(_orders(spark, tables_dir))


def monthly_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.monthly_value_segments(_lines(spark, tables_dir))


def ltv_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.ltv_quartiles(_lines(spark, tables_dir))


def yoy_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.yoy_revenue(_lines(spark, tables_dir))


def category_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.category_shift(_lines(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.revenue_concentration(_lines(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.cohort_retention(read_table(spark, tables_dir, "shop_customers"), _orders(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = shop.clean_products(read_table(spark, tables_dir, "shop_products"))
    return shop_reports.bought_together(_lines(spark, tables_dir), products=products)


def period_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.period_metrics(_lines(spark, tables_dir))


def period_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.period_comparison(_lines(spark, tables_dir))


def period_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.period_top_products(_lines(spark, tables_dir))


def order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.order_status_summary(_lines(spark, tables_dir))


def line_revenue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.line_revenue_stats(_lines(spark, tables_dir))


def average_line_value_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.average_line_value_by_region(_lines(spark, tables_dir))


def customer_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_reports.customer_order_counts(read_table(spark, tables_dir, "shop_customers"), _orders(spark, tables_dir))


def units_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_catalog.units_by_product(read_table(spark, tables_dir, "shop_order_items"))


def category_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_catalog.category_price_range(read_table(spark, tables_dir, "shop_products"))


def categories_above_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_catalog.categories_above_mean_price(read_table(spark, tables_dir, "shop_products"))


def delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_catalog.delivery_counts(read_table(spark, tables_dir, "shop_orders"))


def price_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_catalog.price_tier_counts(read_table(spark, tables_dir, "shop_products"))


def apply_order_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the waiting batches to the shop's orders and stock; returns each batch's effect on every product."""
    orders, items, stock, new_orders, new_items = [
        read_table(spark, tables_dir, n)
        for n in ("shop_orders", "shop_order_items", "shop_stock", "shop_new_orders", "shop_new_order_items")
    ]
    return order_batch.apply_order_batches(
        orders, items, stock.select("product_id", F.col("stock_qty").cast("long").alias("stock")), new_orders, new_items,
        fresh_run_dir(spark, "apply_order_batch"),
    )


def order_batch_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_batch.order_batch_corrections(*[read_table(spark, tables_dir, n) for n in ("shop_new_orders", "shop_new_order_items")])


def shop_sql_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the shop into SQL tables; returns the order details read from them by name."""
    return shop_sql_tables.shop_sql_tables_job(*_four(spark, tables_dir), fresh_run_dir(spark, "shop_sql_tables"))


def order_analytics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job into a fresh folder; when the load is refused the issue log is still returned."""
    from aislekit.plans import order_analytics_job as job

    out = fresh_run_dir(spark, "order_analytics_job")
    try:
        return job.order_analytics_job(*_four(spark, tables_dir), out)
    except job.LoadRefused as refused:
        print(f"order analytics load refused: {refused}")
        return spark.read.option("header", True).csv(f"{out}/issues")


def shop_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load what is sound, set the rest aside; returns the records set aside with their reasons."""
    return shop_quarantine.shop_quarantine_job(*_four(spark, tables_dir), fresh_run_dir(spark, "shop_quarantine_job"))
