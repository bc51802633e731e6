"""Aggregates over the sales ledger with a bounded error: distinct customers
per store and day and sale-value quantiles per store (the Greenwald-Khanna
style sketch behind ``percentile_approx``).  Both combine partial results
map-side, so a store holding most sales is not a hot task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the distinct-count sketch; the
# per-group error stays far inside 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_store_customers(ledger: DataFrame, exact: bool = True, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Sales and distinct customers per store and sale day.

    By default the distinct count is exact, computed in two aggregation
    steps: rows are first reduced to distinct (store, day, customer) with a
    map-side combine, then counted per (store, day); no group is ever held
    whole by one task.  A HyperLogLog++ sketch (``exact=False``) is cheaper
    for very large groups but can miss by one on tiny ones, where the error
    bound asks for the exact count."""
    dated = ledger.filter(F.col("transaction_date").isNotNull()).withColumn(
        "sale_date", F.to_date("transaction_date")
    )
    if not exact:
        return dated.groupBy("store_location", "sale_date").agg(
            F.count(F.lit(1)).alias("sales"), F.approx_count_distinct("customer_id", rsd).alias("customers_estimate")
        )
    per_customer = dated.groupBy("store_location", "sale_date", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_customer.groupBy("store_location", "sale_date").agg(
        F.sum("_n").alias("sales"), F.count("customer_id").alias("customers_estimate")
    )


def approx_sale_value_quantiles(ledger: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale totals per store."""
    q = F.percentile_approx("total_sales", list(QUANTILES), accuracy)
    return ledger.groupBy("store_location").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q")).select(
        "store_location", "sales", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
