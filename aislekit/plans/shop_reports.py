"""The standard shop reports over the line-revenue view.

Every report takes ``lines`` from :func:`aislekit.plans.shop.line_revenue_exact`
(money as exact decimals) and rounds only on output, halves away from zero.
"known" customers are lines whose ``customer_id`` is not NULL.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislekit.functions import month_offset, percent_of, to_double_rounded
from aislekit.operators.ordering import (
    asc,
    cumulative,
    dense_rank_within_groups,
    desc,
    equal_count_tiles,
    previous_within_groups,
    running_total_with_ties,
)
from aislekit.plans.shop import DEFAULT_AS_OF, clean_orders, ntz
from aislekit.sources.files import stored_copy

REVENUE = "revenue_exact"
QUARTILE_LABELS = ("Platinum", "Gold", "Silver", "Bronze")


def _known(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("customer_id").isNotNull())


def revenue_by_category(lines: DataFrame) -> DataFrame:
    """Total revenue per product category, highest first."""
    return (
        lines.groupBy("category")
        .agg(F.sum(REVENUE).alias("_total"))
        .orderBy(F.col("_total").desc_nulls_last(), "category")
        .select("category", to_double_rounded("_total").alias("total_revenue"))
    )


def order_amount_by_category(lines: DataFrame) -> DataFrame:
    """Amount of the orders that touch each category.  An order counts in full
    once for each of its lines there, so this is the size of the orders a
    category takes part in, not its revenue."""
    per_order = lines.groupBy("order_id", "category").agg(
        F.count(F.lit(1)).cast("decimal(10,0)").alias("_lines"), F.sum(REVENUE).alias("_revenue")
    )
    amount = F.coalesce(F.sum("_revenue").over(Window.partitionBy("order_id")), F.lit(0)).cast("decimal(27,12)")
    touched = per_order.select("category", (F.col("_lines") * amount).alias("_amount"))
    return touched.groupBy("category").agg(to_double_rounded(F.sum("_amount")).alias("order_amount"))


def customer_revenue(lines: DataFrame, name: str = "_total") -> DataFrame:
    """Exact summed revenue per known customer."""
    return _known(lines).groupBy("customer_id").agg(F.sum(REVENUE).alias(name))


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k known customers with the highest rounded total; ties go to the smaller id."""
    totals = customer_revenue(lines).select("customer_id", F.round("_total", 2).alias("_rounded"))
    return (
        totals.orderBy(F.col("_rounded").desc_nulls_last(), "customer_id")
        .limit(k)
        .select("customer_id", F.col("_rounded").cast("double").alias("total_order_value"))
    )


def recent_monthly_orders(orders_clean: DataFrame, as_of: datetime = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Orders per yyyy-MM month from ``months`` before ``as_of`` onward (no upper bound)."""
    start = ntz(as_of) - F.expr(f"INTERVAL '{months}' MONTH")
    return (
        orders_clean.filter(F.col("order_date") >= start)
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("month")
    )


def customers_without_delivery(customers: DataFrame, orders_clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers who ordered but never had a DELIVERED order line."""
    ordered = orders_clean.select("customer_id").filter(F.col("customer_id").isNotNull())
    delivered = lines.filter(F.col("status") == "DELIVERED").select("customer_id")
    return (
        customers.select("customer_id", "customer_name")
        .join(ordered, "customer_id", "left_semi")
        .join(delivered, "customer_id", "left_anti")
    )


def _units(lines: DataFrame):
    q = F.col("quantity").cast("long")
    returned = F.sum(F.when(q < 0, -q).otherwise(F.lit(0)))
    purchased = F.sum(F.when(q > 0, q).otherwise(F.lit(0)))
    return returned, purchased


def net_returned_products(lines: DataFrame) -> DataFrame:
    """Products whose returned units exceed their purchased units."""
    returned, purchased = _units(lines)
    return (
        lines.groupBy("product_id", "product_name")
        .agg(returned.alias("returned_units"), purchased.alias("purchased_units"))
        .filter(F.col("returned_units") > F.col("purchased_units"))
    )


def return_rate_by_category(lines: DataFrame) -> DataFrame:
    """Returned units as a percent of all units moved, per category."""
    returned, _ = _units(lines)
    total = F.sum(F.abs(F.col("quantity").cast("long")))
    return (
        lines.groupBy("category")
        .agg(returned.alias("returned_items"), total.alias("total_items"))
        .withColumn("return_rate_percent", percent_of("returned_items", "total_items"))
    )


def running_revenue_by_region(lines: DataFrame) -> DataFrame:
    """Daily revenue per region and its running total over the region's days.

    The window runs over (region, day) aggregates, whose size is bounded by
    regions x calendar days, never by the number of lines."""
    daily = lines.groupBy("region_code", F.to_date("order_date").alias("order_date")).agg(
        F.sum(REVENUE).alias("_daily")
    )
    w = Window.partitionBy("region_code").orderBy(F.col("order_date").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "region_code", "order_date", to_double_rounded("_daily").alias("daily_revenue"),
        to_double_rounded(F.sum("_daily").over(w)).alias("running_total"),
    )


def product_rank_in_category(lines: DataFrame) -> DataFrame:
    """Dense rank of product names within each category by total revenue."""
    totals = lines.groupBy("category", "product_name").agg(F.sum(REVENUE).alias("_total"))
    ranked = dense_rank_within_groups(totals, ["category"], "_total", "rank_in_category")
    return ranked.select("category", "product_name", to_double_rounded("_total").alias("total_revenue"), "rank_in_category")


def order_gaps(orders_clean: DataFrame, risk_days: int = 30) -> DataFrame:
    """Days since each known customer's previous order, and whether the
    customer's mean gap exceeds ``risk_days``."""
    known = orders_clean.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    with_prev = previous_within_groups(
        known, ["customer_id"], [asc("order_date"), asc("order_id")], ["order_date"]
    )
    seconds = F.timestamp_diff("SECOND", F.col("previous_order_date"), F.col("order_date"))
    with_gap = with_prev.withColumn("_gap_seconds", seconds)
    means = with_gap.groupBy("customer_id").agg(
        F.sum("_gap_seconds").alias("_gap_sum"), F.count("_gap_seconds").alias("_gap_n")
    )
    # Mean gap > risk_days  <=>  sum of gaps > risk_days x 86400 x count (exact integers).
    status = F.when(
        F.col("_gap_n") > 0, F.col("_gap_sum") > F.lit(risk_days * 86400) * F.col("_gap_n")
    )
    means = means.select("customer_id", F.when(status, "At Risk").otherwise("Active").alias("customer_status"))
    days = F.round(F.col("_gap_seconds").cast("decimal(20,0)") / F.lit(Decimal(86400)), 1).cast("double")
    return with_gap.join(means, "customer_id").select(
        "order_id", "customer_id", "order_date", "previous_order_date", days.alias("days_gap"), "customer_status"
    )


def monthly_value_segments(lines: DataFrame, medium: int = 5000, high: int = 10000) -> DataFrame:
    """Known customers per month in High (> high), Medium (>= medium) and Low segments."""
    monthly = _known(lines).groupBy("customer_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.sum(REVENUE).alias("_m")
    )
    seg = F.when(F.col("_m") > high, "High").when(F.col("_m") >= medium, "Medium").otherwise("Low")
    return monthly.groupBy("month", seg.alias("segment")).agg(F.count(F.lit(1)).alias("customer_count"))


def ltv_quartiles(lines: DataFrame) -> DataFrame:
    """Four equal-count lifetime-value tiers, highest first; ties by customer id."""
    totals = customer_revenue(lines)
    numbered = cumulative(totals, [desc("_total"), asc("customer_id")], row_number="_rn", total_rows="_n")
    tile = equal_count_tiles(F.col("_rn"), F.col("_n"), 4)
    label = F.element_at(F.array(*[F.lit(x) for x in QUARTILE_LABELS]), tile)
    return numbered.select(
        "customer_id", to_double_rounded("_total").alias("total_value"), tile.alias("quartile"),
        label.alias("quartile_label"),
    )


def yoy_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue beside the same month a year earlier, with growth percent."""
    monthly = lines.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.sum(REVENUE).alias("_rev"))
    prev = monthly.select(
        (F.col("year") + 1).alias("_py"), F.col("month").alias("_pm"), F.col("_rev").alias("_prev")
    )
    joined = monthly.join(prev, (monthly["year"] == prev["_py"]) & (monthly["month"] == prev["_pm"]), "left")
    return joined.select(
        "year", "month", to_double_rounded("_rev").alias("revenue"),
        to_double_rounded("_prev").alias("prev_year_revenue"),
        percent_of(F.col("_rev") - F.col("_prev"), F.col("_prev")).alias("yoy_growth_percent"),
    )


def category_shift(lines: DataFrame) -> DataFrame:
    """First and most recent purchased category per known customer."""
    bought = _known(lines).filter(F.col("quantity") > 0)
    order_key = F.struct(F.col("order_date"), F.col("item_id"))
    return (
        bought.groupBy("customer_id")
        .agg(
            F.min_by("category", order_key).alias("first_purchased_category"),
            F.max_by("category", order_key).alias("recent_purchased_category"),
        )
        .withColumn(
            "category_shift",
            F.when(F.col("first_purchased_category").eqNullSafe(F.col("recent_purchased_category")), "No").otherwise(
                "Yes"
            ),
        )
    )


def revenue_concentration(lines: DataFrame) -> DataFrame:
    """Cumulative revenue share from the highest-spending known customer down;
    customers with equal revenue share one cumulative value."""
    totals = customer_revenue(lines, "_rev")
    cum = running_total_with_ties(totals, "_rev", "_rev", descending=True, out="_cum")
    return cum.select(
        "customer_id", to_double_rounded("_rev").alias("revenue"),
        to_double_rounded("_cum").alias("cumulative_revenue"),
        percent_of("_cum", "_grand_total").alias("cumulative_percent"),
    )


def cohort_retention(customers: DataFrame, orders_clean: DataFrame, months: int = 3) -> DataFrame:
    """Registration-month cohorts and how many of them ordered in months 0..months."""
    cohort = customers.select(
        "customer_id", F.date_format(F.to_date("registration_date"), "yyyy-MM").alias("cohort_month"),
        F.to_date("registration_date").alias("_reg"),
    )
    # One row per (customer, order month) before the join: a customer with
    # many orders costs at most one row per month.
    active = (
        orders_clean.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("_om"))
        .distinct()
    )
    offsets = active.join(cohort, "customer_id").select(
        "customer_id", "cohort_month", month_offset("_reg", "_om").alias("_n")
    ).filter(F.col("_n").between(0, months)).distinct()
    counts = offsets.groupBy("cohort_month").agg(
        *[F.count_if(F.col("_n") == i).alias(f"month_{i}_customers") for i in range(months + 1)]
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = sizes.join(counts, "cohort_month", "left")
    cols = [F.col("cohort_month"), F.col("cohort_size")]
    cols += [F.coalesce(F.col(f"month_{i}_customers"), F.lit(0)).alias(f"month_{i}_customers") for i in range(months + 1)]
    out = out.select(*cols)
    return out.select(
        "*", *[percent_of(f"month_{i}_customers", "cohort_size").alias(f"month_{i}_retention_percent")
               for i in range(1, months + 1)]
    )


def _pair_counts(basket: DataFrame) -> DataFrame:
    """In how many orders each two products occur together."""
    a = basket.select("order_id", F.col("product_id").alias("product_a_id"))
    b = basket.select(F.col("order_id").alias("_o"), F.col("product_id").alias("product_b_id"))
    pairs = a.join(b, (a["order_id"] == b["_o"]) & (a["product_a_id"] < b["product_b_id"]))
    return pairs.groupBy("product_a_id", "product_b_id").agg(F.count(F.lit(1)).alias("times_bought_together"))


def promising_baskets(basket: DataFrame, k: int, first_products: int = 100) -> DataFrame:
    """The rows (order_id, product_id) whose product can be in one of the ``k``
    most frequent pairs.

    A pair can't occur in more orders than either of its products.  The pairs of
    the most ordered products are counted first; products in fewer orders than
    the k-th of these pairs are left out."""
    orders = stored_copy(basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders")), "product-orders")
    popular = orders.orderBy(F.desc("_orders"), "product_id").limit(first_products)
    best = _pair_counts(basket.join(popular, "product_id", "left_semi")).orderBy(F.desc("times_bought_together")).limit(k)
    found = best.agg(F.count(F.lit(1)).alias("pairs"), F.min("times_bought_together").alias("least")).first()
    if found["pairs"] < k:
        return basket
    return basket.join(orders.where(F.col("_orders") >= found["least"]), "product_id", "left_semi")


def bought_together(lines: DataFrame, k: int = 50, products: DataFrame | None = None) -> DataFrame:
    """The k product pairs bought together in the most orders.

    Lines are first reduced to distinct (order, product) with a positive
    quantity, so an order contributes each pair once and the pairs of one
    order are bounded by the catalogue, not by its line count.  Products that
    can't reach the result are left out before pairs are built.  Pair counts
    are aggregated map-side before the shuffle.  Names come from the cleaned
    catalogue when given (a small table Spark can broadcast after checking its
    size), else from the lines.
    """
    basket = stored_copy(lines.filter(F.col("quantity") > 0).select("order_id", "product_id").distinct(), "baskets")
    counts = _pair_counts(promising_baskets(basket, k))
    names = (products if products is not None else lines).select("product_id", "product_name").distinct()
    na = names.select(F.col("product_id").alias("_ida"), F.col("product_name").alias("product_a"))
    nb = names.select(F.col("product_id").alias("_idb"), F.col("product_name").alias("product_b"))
    named = counts.join(na, counts["product_a_id"] == na["_ida"]).join(nb, counts["product_b_id"] == nb["_idb"])
    return named.orderBy(
        F.col("times_bought_together").desc(), "product_a", "product_b", "product_a_id", "product_b_id"
    ).limit(k).select("product_a_id", "product_b_id", "product_a", "product_b", "times_bought_together")


# ---------------------------------------------------------------- periods


def _in_period(start: date, end: date):
    """Lines whose order date falls on a day between start and end, both
    included, as a range test on the timestamp (pushdown friendly)."""
    lo = F.lit(start.isoformat() + " 00:00:00").cast("timestamp_ntz")
    hi = F.lit((end + timedelta(days=1)).isoformat() + " 00:00:00").cast("timestamp_ntz")
    return (F.col("order_date") >= lo) & (F.col("order_date") < hi)


def period_metrics(lines: DataFrame, start: date = date(2024, 1, 1), end: date = date(2024, 3, 31)) -> DataFrame:
    """Distinct orders, revenue (0 when none) and distinct known customers in a period."""
    inside = lines.filter(_in_period(start, end))
    return inside.agg(
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(REVENUE), F.lit(Decimal(0))).cast("double").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def parse_period(start: str, end: str) -> tuple[date, date]:
    """Validate yyyy-MM-dd period bounds; malformed or reversed dates are rejected."""
    try:
        s = datetime.strptime(start, "%Y-%m-%d").date()
        e = datetime.strptime(end, "%Y-%m-%d").date()
    except (TypeError, ValueError) as exc:
        raise ValueError(f"period bounds must be yyyy-MM-dd dates: {start!r}, {end!r}") from exc
    if len(start) != 10 or len(end) != 10:
        raise ValueError(f"period bounds must be yyyy-MM-dd dates: {start!r}, {end!r}")
    if e < s:
        raise ValueError(f"period end {end} is before its start {start}")
    return s, e


def period_comparison(lines: DataFrame, start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    """A period beside the equally long period just before it, in one scan."""
    s, e = parse_period(start, end)
    days = (e - s).days + 1
    ps, pe = s - timedelta(days=days), s - timedelta(days=1)
    tagged = lines.filter(_in_period(ps, e)).withColumn(
        "period", F.when(_in_period(s, e), "current").otherwise("previous")
    )
    agg = tagged.groupBy("period").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(REVENUE).alias("_rev"),
        F.count_distinct("customer_id").alias("customers"),
    )
    spark = lines.sparkSession
    frame = spark.createDataFrame(
        [("current", s, e), ("previous", ps, pe)], "period string, period_start date, period_end date"
    )
    both = frame.join(agg, "period", "left").select(
        "period", "period_start", "period_end",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("_rev", F.lit(Decimal(0))).alias("_rev"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
    )
    w = Window.partitionBy()
    cur = F.max(F.when(F.col("period") == "current", F.col("_rev"))).over(w)
    prev = F.max(F.when(F.col("period") == "previous", F.col("_rev"))).over(w)
    return both.select(
        "period", "period_start", "period_end", "orders", F.col("_rev").cast("double").alias("revenue"), "customers",
        percent_of(cur - prev, prev).alias("revenue_change_percent"),
    )


def period_top_products(
    lines: DataFrame, start: date = date(2024, 1, 1), end: date = date(2024, 3, 31), k: int = 3
) -> DataFrame:
    """The k products with the highest rounded revenue in a period; ties by id."""
    totals = lines.filter(_in_period(start, end)).groupBy("product_id", "product_name").agg(
        F.round(F.sum(REVENUE), 2).alias("_r")
    )
    return totals.orderBy(F.col("_r").desc_nulls_last(), "product_id").limit(k).select(
        "product_id", "product_name", F.col("_r").cast("double").alias("revenue")
    )


# ---------------------------------------------------------------- summaries


def order_status_summary(lines: DataFrame) -> DataFrame:
    """Orders with lines, total and average order amount per status."""
    per_order = lines.groupBy("status", "order_id").agg(F.sum(REVENUE).alias("_amount"))
    agg = per_order.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_amount").alias("_total")
    )
    avg = F.col("_total").cast("decimal(26,8)") / F.col("orders").cast("decimal(20,0)")
    return agg.orderBy(F.col("_total").desc_nulls_last(), "status").select(
        "status", "orders", to_double_rounded("_total").alias("total_amount"),
        to_double_rounded(avg).alias("average_amount"),
    )


def line_revenue_stats(lines: DataFrame) -> DataFrame:
    """Line count and minimum, maximum and mean line revenue."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(REVENUE).cast("double").alias("min_revenue"),
        F.max(REVENUE).cast("double").alias("max_revenue"),
        F.avg(REVENUE).cast("double").alias("mean_revenue"),
    )


def average_line_value_by_region(lines: DataFrame) -> DataFrame:
    """Mean line revenue per region and category over delivered orders."""
    return (
        lines.filter(F.col("status") == "DELIVERED")
        .groupBy("region_code", "category")
        .agg(F.avg(REVENUE).cast("double").alias("average_revenue"), F.count(F.lit(1)).alias("lines"))
    )


def customer_order_counts(customers: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Every customer with their order count (zero included), plus one row
    with NULL customer for orders whose customer is missing or unknown.
    Orders are aggregated per customer before the join, so a customer with
    many orders is one row by then."""
    per_customer = orders_clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    known = customers.select("customer_id", "customer_name").join(per_customer, "customer_id", "left").select(
        "customer_id", "customer_name", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "first_order_date", "last_order_date",
    )
    unmatched = per_customer.join(customers.select("customer_id"), "customer_id", "left_anti").agg(
        F.sum("orders").alias("orders"), F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    ).filter(F.col("orders") > 0)
    unmatched = unmatched.select(
        F.lit(None).cast("string").alias("customer_id"), F.lit(None).cast("string").alias("customer_name"),
        F.col("orders").cast("long").alias("orders"), "first_order_date", "last_order_date",
    )
    return known.unionByName(unmatched)

