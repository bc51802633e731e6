"""Simple catalogue and order-table summaries over the raw shop tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Price tier bounds: Budget below LOW, Mid-Range from LOW to HIGH inclusive, else Premium.
TIER_LOW = 1000
TIER_HIGH = 3000


def units_by_product(items: DataFrame) -> DataFrame:
    """Net units per product (returns subtract) and line count, all rows included."""
    return items.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.count(F.lit(1)).alias("lines")
    )


def category_price_range(products: DataFrame) -> DataFrame:
    """Highest and lowest cost price per category."""
    return products.groupBy("category").agg(
        F.max("cost_price").alias("highest_price"), F.min("cost_price").alias("lowest_price")
    )


def categories_above_mean_price(products: DataFrame, threshold: float = 2000) -> DataFrame:
    """Categories whose mean cost price is strictly above ``threshold``."""
    return (
        products.groupBy("category")
        .agg(F.avg("cost_price").alias("average_price"), F.count(F.lit(1)).alias("products"))
        .filter(F.col("average_price") > F.lit(threshold))
    )


def delivery_counts(orders: DataFrame) -> DataFrame:
    """Delivered, not delivered (any other or NULL status) and all orders, in one row."""
    delivered = F.coalesce(F.col("status") == "DELIVERED", F.lit(False))
    return orders.agg(
        F.count_if(delivered).alias("delivered"), F.count_if(~delivered).alias("not_delivered"),
        F.count(F.lit(1)).alias("total"),
    )


def price_tier(price: Column | str, low: float = TIER_LOW, high: float = TIER_HIGH) -> Column:
    """Budget below ``low``; Mid-Range from ``low`` to ``high``; otherwise (NULL too) Premium."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(p < low, "Budget").when(p.between(low, high), "Mid-Range").otherwise("Premium")


def price_tier_counts(products: DataFrame) -> DataFrame:
    """Products and mean cost price per price tier."""
    return products.groupBy(price_tier("cost_price").alias("price_tier")).agg(
        F.count(F.lit(1)).alias("products"), F.avg("cost_price").alias("average_price")
    )
