"""The shop as SQL tables: typed columns, default values, rows as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from aislekit.sources.sql_tables import create_and_fill

ORDER_DETAILS = """
SELECT i.item_id, i.order_id, o.status, c.is_premium, p.product_name, i.quantity, i.unit_price, i.discount_percent
FROM {database}.order_items i
JOIN {database}.orders o ON o.order_id = i.order_id
JOIN {database}.products p ON p.product_id = i.product_id
LEFT JOIN {database}.customers c ON c.customer_id = o.customer_id
"""


def _split(rows: DataFrame, column: str, left_out: str) -> list[DataFrame]:
    """Two inserts: rows that state ``column``, and those that leave it to its default."""
    omit = F.coalesce(F.expr(left_out), F.lit(False))
    return [rows.where(~omit), rows.where(omit).drop(column)]


def shop_sql_tables_job(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame, out_dir: str, database: str = "shop") -> DataFrame:
    """Create the tables customers, products, orders and order_items in
    ``database``, fill them, and return the order details read from them by name.

    Customers aren't premium by default, orders are 'Pending' (so are placed
    ones) and lines have no discount.  Values are stored uncleaned.  Orders and
    lines are bucketed by order, so joining them moves neither.  The details have
    one row for each line whose order and product exist; ``is_premium`` is NULL
    for orders without a known customer.  Files go below ``out_dir``, a new folder."""
    spark = customers.sparkSession
    by_order = ("order_id", int(spark.conf.get("spark.sql.shuffle.partitions")))
    place = out_dir.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{place}'")

    premium = F.coalesce(F.col("customer_type").isin("PREMIUM", "VIP"), F.lit(False))
    typed = StructType(customers.schema.fields).add("is_premium", BooleanType())
    create_and_fill(spark, f"{database}.customers", typed, {"is_premium": "false"},
                    [customers.where(premium).withColumn("is_premium", F.lit(True)), customers.where(~premium)], f"{out_dir}/customers")
    create_and_fill(spark, f"{database}.products", products.schema, {}, [products], f"{out_dir}/products")
    create_and_fill(spark, f"{database}.orders", orders.schema, {"status": "'Pending'"}, _split(orders, "status", "status = 'PLACED'"), f"{out_dir}/orders", by_order)
    create_and_fill(spark, f"{database}.order_items", items.schema, {"discount_percent": "0"},
                    _split(items, "discount_percent", "discount_percent IS NULL"), f"{out_dir}/order_items", by_order)
    return spark.sql(ORDER_DETAILS.replace("{database}", database))
