"""Loading the curated shop tables in spite of bad records.

Records that break a constraint are set aside with their reasons, and so are
the orders and lines that depend on them; everything else is loaded, and the
standard reports are exported from what was loaded.

Output layout under ``out_dir``: ``cleaned/<table>``, ``issues`` (CSV log),
``set_aside/<table>`` (whole rows), ``reasons``, ``curated/<table>`` and
``reports/<report>``."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.plans import shop
from aislekit.plans.order_analytics_job import standard_reports
from aislekit.sources.files import write_csv, write_parquet

KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "item_id"}
#: The tables that a table's rows refer to, parents first.
PARENTS = {"customers": [], "products": [], "orders": ["customers"], "order_items": ["orders", "products"]}
FOLLOWS = "parent_set_aside"


def set_aside(tables: dict[str, DataFrame], violations: DataFrame) -> DataFrame:
    """One row for each record and reason to set it aside (table, record_id,
    reason): the rules it breaks, and that a record it refers to is set aside.

    References only lead from lines to orders and products, and from orders to
    customers, so one pass over the tables in this order finds all that follow."""
    found: dict[str, DataFrame] = {}
    for table, key in KEYS.items():
        own = violations.where(F.col("table") == table).select(F.col("record_id").cast("string").alias("record_id"), F.col("rule_name").alias("reason"))
        for parent in PARENTS[table]:
            gone = found[parent].select(F.col("record_id").alias(KEYS[parent])).distinct()
            own = own.unionByName(tables[table].join(gone, KEYS[parent], "left_semi").select(F.col(key).cast("string").alias("record_id"), F.lit(FOLLOWS).alias("reason")))
        found[table] = own.distinct()
    return reduce(DataFrame.unionByName, [rows.select(F.lit(table).alias("table"), "*") for table, rows in found.items()])


def shop_quarantine_job(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame, out_dir: str, as_of: datetime = shop.DEFAULT_AS_OF) -> DataFrame:
    """Run the whole job and return the reasons for each record set aside."""
    spark = orders.sparkSession

    def stored(df: DataFrame, path: str) -> DataFrame:
        write_parquet(df, f"{out_dir}/{path}")
        return spark.read.parquet(f"{out_dir}/{path}")

    cleaned = {"customers": customers, "products": shop.clean_products(products), "orders": shop.clean_orders(orders), "order_items": items}
    cleaned = {name: stored(df, f"cleaned/{name}") for name, df in cleaned.items()}
    write_csv(shop.quality_issue_log(customers, products, orders, items, as_of), f"{out_dir}/issues")
    reasons = stored(set_aside(cleaned, shop.constraint_violations(customers, products, orders, items)), "reasons")
    loaded = {}
    for name, df in cleaned.items():
        gone = reasons.where(F.col("table") == name).select("record_id").distinct()
        same = df[KEYS[name]].cast("string").eqNullSafe(gone["record_id"])
        stored(df.join(gone, same, "left_semi"), f"set_aside/{name}")
        loaded[name] = stored(df.join(gone, same, "left_anti"), f"curated/{name}")
    lines = stored(shop.line_revenue_of_clean(loaded["order_items"], loaded["orders"], loaded["products"]), "lines")
    for name, report in standard_reports(loaded["customers"], loaded["orders"], lines, loaded["products"]).items():
        write_csv(report, f"{out_dir}/reports/{name}")
    return reasons
