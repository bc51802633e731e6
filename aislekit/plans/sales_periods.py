"""Sales over any period and at every level of detail.

Both reports read the sales once and then work on small summaries: one row for
each store and day, or for each customer, store, category and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislekit.plans.silver import CUSTOMER_SK, PRODUCT_SK

EXACT = "decimal(24,6)"
#: Size of the customer sketches as a power of two.  The standard error is below
#: 1 %, and up to about 2,000 customers are counted exactly.
SKETCH_SIZE = 14
LEVELS = ("store_location", "product_category", "month")


def daily_store_summaries(ledger: DataFrame) -> DataFrame:
    """For each store and day with sales: their number, exact revenue, and a
    sketch of the customers, which can be merged with those of other days."""
    dated = ledger.where("transaction_date is not null").select(
        "store_location", F.to_date("transaction_date").alias("day"), "customer_id", F.col("total_sales").try_cast(EXACT).alias("amount"))
    return dated.groupBy("store_location", "day").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("amount"), F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def store_period(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Sales, revenue and active customers of each store from ``first`` to
    ``last``, both included, from the daily summaries alone."""
    chosen = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return chosen.groupBy("store_location").agg(
        F.sum("sales").alias("sales"), F.sum("amount").cast("double").alias("revenue"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"))


def store_last_days(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each store and calendar day, from its first to its last sale: sales,
    revenue and active customers over the ``days`` days up to that day.

    A customer who bought on several days counts once.  Days without a sale have
    a row too.  A window holds one store's days, never its sales."""
    span = summaries.groupBy("store_location").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    calendar = span.alias("c").join(summaries.alias("s"), F.expr("c.store_location <=> s.store_location and c.day = s.day"), "left").select("c.*", "sales", "amount", "customers")
    window = Window.partitionBy("store_location").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return calendar.select(
        "store_location", "day",
        F.coalesce(F.sum("sales").over(window), F.lit(0)).cast("long").alias("sales"),
        F.coalesce(F.sum("amount").over(window).cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers").over(window)), F.lit(0)).cast("long").alias("active_customers"),
    )


def sales_subtotals(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, transactions and distinct customers by store, product category
    and month, with all subtotals and the grand total.

    ``level`` names the columns by which a row is grouped, or is 'total'; the
    others are NULL in it.  A NULL in a column of the level stands for sales
    without that value, for instance without a date.  A customer's versions
    count once, and the unknown customer doesn't count.

    Sales are first summed up by customer, store, category and month.  These sums
    are then kept together by customer, so that each task counts its own customers
    at all eight levels, and only the counts are moved."""
    month = F.when(F.col("date_sk") != 0, F.concat_ws("-", F.substring(F.col("date_sk").cast("string"), 1, 4), F.substring(F.col("date_sk").cast("string"), 5, 2)))
    categories = products.select(PRODUCT_SK, "product_category")
    ids = customers.where(F.col(CUSTOMER_SK) != 0).select(CUSTOMER_SK, "customer_id")
    sales = fact.select("store_location", month.alias("month"), PRODUCT_SK, CUSTOMER_SK, F.col("total_sales").try_cast(EXACT).alias("amount"))
    known = sales.join(categories, PRODUCT_SK, "left").join(ids, CUSTOMER_SK, "left").groupBy(*LEVELS, "customer_id").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    chosen = [[c for k, c in enumerate(LEVELS) if bits >> k & 1] for bits in range(1 << len(LEVELS))]
    groups = F.array(*(F.struct(F.lit("+".join(own) or "total").alias("level"), *((F.col(c) if c in own else F.lit(None).cast("string")).alias(c) for c in LEVELS)) for own in chosen))
    # Generating rows keeps the partitioning by customer, which a cube would lose.
    # A task holds each of its rows once for every level, so it gets fewer rows.
    parts = len(chosen) * int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = known.repartition(parts, "customer_id").select("customer_id", "amount", "n", F.inline(groups))
    by_customer = levels.groupBy("customer_id", "level", *LEVELS).agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    return by_customer.groupBy("level", *LEVELS).agg(F.sum("amount").cast("double").alias("revenue"), F.sum("n").alias("transactions"), F.count("customer_id").alias("customers"))
