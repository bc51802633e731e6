"""The order analytics job: clean and validate the shop tables, log every
quality issue, load the curated tables only when no constraint is violated,
and export the standard reports as headed CSV files.

Output layout under ``out_dir``: ``cleaned/<table>``, ``issues`` (CSV log),
``curated/<table>`` and ``reports/<report>``."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from aislekit.plans import shop, shop_reports
from aislekit.sources.files import write_csv, write_parquet


class LoadRefused(RuntimeError):
    """Constraint violations were found; nothing curated was written."""


def standard_reports(customers: DataFrame, orders_clean: DataFrame, lines: DataFrame,
                     products_clean: DataFrame | None = None) -> dict[str, DataFrame]:
    """The sixteen standard reports, by name."""
    r = shop_reports
    return {
        "revenue_by_category": r.revenue_by_category(lines),
        "top_customers": r.top_customers(lines),
        "recent_monthly_orders": r.recent_monthly_orders(orders_clean),
        "customers_without_delivery": r.customers_without_delivery(customers, orders_clean, lines),
        "net_returned_products": r.net_returned_products(lines),
        "return_rate_by_category": r.return_rate_by_category(lines),
        "running_revenue_by_region": r.running_revenue_by_region(lines),
        "product_rank_in_category": r.product_rank_in_category(lines),
        "order_gaps": r.order_gaps(orders_clean),
        "monthly_value_segments": r.monthly_value_segments(lines),
        "ltv_quartiles": r.ltv_quartiles(lines),
        "yoy_revenue": r.yoy_revenue(lines),
        "category_shift": r.category_shift(lines),
        "revenue_concentration": r.revenue_concentration(lines),
        "cohort_retention": r.cohort_retention(customers, orders_clean),
        "bought_together": r.bought_together(lines, products=products_clean),
    }


def order_analytics_job(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame, out_dir: str,
    as_of: datetime = shop.DEFAULT_AS_OF,
) -> DataFrame:
    """Run the whole job and return the issue log; raise :class:`LoadRefused`
    (after writing the cleaned tables and the log) when any constraint is violated."""
    spark = orders.sparkSession
    orders_clean = shop.clean_orders(orders)
    products_clean = shop.clean_products(products)
    cleaned = {"customers": customers, "products": products_clean, "orders": orders_clean, "order_items": items}
    for name, df in cleaned.items():
        write_parquet(df, f"{out_dir}/cleaned/{name}")
    log = shop.quality_issue_log(customers, products, orders, items, as_of)
    write_csv(log, f"{out_dir}/issues")
    summary = shop.quality_summary(log).first()
    print(f"quality summary: {summary['issues']} issues, {summary['invalid_emails']} invalid emails, "
          f"{summary['orphan_items']} orphan order lines")
    violations = shop.constraint_violations(customers, products, orders, items).count()
    if violations:
        raise LoadRefused(f"{violations} constraint violations; curated tables and reports not written")
    stored = {name: spark.read.parquet(f"{out_dir}/cleaned/{name}") for name in cleaned}
    for name, df in stored.items():
        write_parquet(df, f"{out_dir}/curated/{name}")
    lines = shop.line_revenue_exact(items, orders, products).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, report in standard_reports(customers, orders_clean, lines, products_clean).items():
            write_csv(report, f"{out_dir}/reports/{name}")
    finally:
        lines.unpersist()
    return log
