"""Queries over the wide order-line extract (``order_extract``).

The extract repeats customer and product attributes on every line and
carries numbers as text.  :func:`typed_extract` reads it once with exact
decimals; the customer reports group by ``customer_ref`` and take the
customer's name from its row with the smallest ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.functions.text import strip_ws

from aislekit.functions import parse_date
from aislekit.operators.ordering import asc, global_rank, number_within_groups

# Layout of the extract's order and ship dates (single-digit month and day allowed).
EXTRACT_DATE = "M/d/yyyy"

# Exact types of the extract's numbers: wide for reports, so that no amount is
# lost, and that of the published tables.
AMOUNT_TYPE = "decimal(28,8)"
SALES_TYPE = "decimal(10,4)"
DISCOUNT_TYPE = "decimal(4,2)"


def trimmed(c: str):
    return strip_ws(c)


def typed_extract(extract: DataFrame, amounts: str = AMOUNT_TYPE) -> DataFrame:
    """The extract with dates parsed and numbers as exact decimals (unreadable
    values, and those that ``amounts`` can't hold, become NULL)."""
    return extract.select(
        "row_id", "order_ref",
        parse_date("order_date", EXTRACT_DATE).alias("order_date"),
        parse_date("ship_date", EXTRACT_DATE).alias("ship_date"),
        "ship_mode", "customer_ref", "customer_name", "segment", "product_ref", "category", "sub_category",
        "product_name",
        trimmed("sales").try_cast(amounts).alias("sales"),
        trimmed("quantity").try_cast("int").alias("quantity"),
        trimmed("discount").try_cast(DISCOUNT_TYPE).alias("discount"),
        trimmed("profit").try_cast(amounts).alias("profit"),
    )


def customer_totals(extract: DataFrame) -> DataFrame:
    """One row per customer: name from its smallest row_id, exact total sales."""
    return typed_extract(extract).groupBy("customer_ref").agg(
        F.min_by("customer_name", "row_id").alias("customer_name"), F.sum("sales").alias("_total")
    )


def customer_rank_by_spend(extract: DataFrame) -> DataFrame:
    """Every customer ranked by total sales over all customers; ties share a rank."""
    ranked = global_rank(customer_totals(extract), "_total", descending=True, rank_col="sales_rank")
    return ranked.select("customer_ref", "customer_name", F.col("_total").cast("double").alias("total_sales"), "sales_rank")


def top_spenders_with_ties(extract: DataFrame, k: int = 3) -> DataFrame:
    """Customers whose spend rank is at most k, every tie kept.

    rank <= k exactly when the total is at least the k-th largest total, so a
    distributed top-k finds the cut and only customers at or above it are
    ranked."""
    totals = customer_totals(extract)
    cut = totals.filter(F.col("_total").isNotNull()).orderBy(F.col("_total").desc()).limit(k).agg(
        F.min("_total").alias("_cut")
    )
    kept = totals.filter(F.col("_total") >= cut.scalar())
    ranked = global_rank(kept, "_total", descending=True, rank_col="sales_rank")
    return ranked.select("customer_ref", "customer_name", F.col("_total").cast("double").alias("total_sales"), "sales_rank")


def bottom_spenders(extract: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the smallest totals; ties by customer_ref."""
    return (
        customer_totals(extract)
        .orderBy(F.col("_total").asc_nulls_last(), "customer_ref")
        .limit(k)
        .select("customer_ref", "customer_name", F.col("_total").cast("double").alias("total_sales"))
    )


def above_average_customers(extract: DataFrame) -> DataFrame:
    """Customers whose total exceeds the mean of all customers' totals."""
    totals = customer_totals(extract)
    mean = totals.agg(F.avg("_total")).scalar()
    return totals.filter(F.col("_total") > mean).select(
        "customer_ref", "customer_name", F.col("_total").cast("double").alias("total_sales"),
        mean.cast("double").alias("average_total"),
    )


def single_order_customers(extract: DataFrame) -> DataFrame:
    """Customers with exactly one distinct order."""
    return (
        typed_extract(extract)
        .groupBy("customer_ref")
        .agg(
            F.min_by("customer_name", "row_id").alias("customer_name"),
            F.count_distinct("order_ref").alias("_orders"),
            F.min("order_ref").alias("order_ref"),
        )
        .filter(F.col("_orders") == 1)
        .select("customer_ref", "customer_name", "order_ref")
    )


def largest_order_by_customer(extract: DataFrame) -> DataFrame:
    """Each customer's largest order value (sum of its lines) and order count."""
    t = typed_extract(extract)
    per_order = t.groupBy("customer_ref", "order_ref").agg(
        F.sum("sales").alias("_value"), F.min_by("customer_name", "row_id").alias("_name"), F.min("row_id").alias("_first")
    )
    return per_order.groupBy("customer_ref").agg(
        F.min_by("_name", "_first").alias("customer_name"),
        F.max("_value").cast("double").alias("largest_order_value"),
        F.count(F.lit(1)).alias("orders"),
    )


def customer_max_lines(extract: DataFrame) -> DataFrame:
    """Each customer's line(s) with the highest sales, ties kept.  The maximum
    is an aggregate (map-side combined) joined back, not a window over one
    customer's rows."""
    t = typed_extract(extract).filter(F.col("customer_ref").isNotNull())
    best = t.groupBy("customer_ref").agg(F.max("sales").alias("_max"))
    return t.join(best, "customer_ref").filter(F.col("sales") == F.col("_max")).select(
        "row_id", "customer_ref", "order_ref", "product_ref", F.col("sales").cast("double").alias("sales")
    )


def above_average_lines(extract: DataFrame) -> DataFrame:
    """Lines whose sales exceed the mean line value of the whole extract."""
    t = typed_extract(extract)
    mean = t.agg(F.avg("sales")).scalar()
    return t.filter(F.col("sales") > mean).select(
        "row_id", "order_ref", "customer_ref", F.col("sales").cast("double").alias("sales")
    )


def customer_line_sequence(extract: DataFrame) -> DataFrame:
    """Number each customer's lines 1, 2, 3 ... by order date, ties by row id."""
    t = typed_extract(extract).select("row_id", "customer_ref", "order_date")
    numbered = number_within_groups(t, ["customer_ref"], [asc("order_date"), asc("row_id")], out="line_number")
    return numbered.select("row_id", "customer_ref", "order_date", "line_number")


def sales_by_month_number(extract: DataFrame) -> DataFrame:
    """Total sales and line count per calendar month number, years pooled."""
    t = typed_extract(extract).filter(F.col("order_date").isNotNull())
    return t.groupBy(F.month("order_date").alias("month")).agg(
        F.sum("sales").cast("double").alias("total_sales"), F.count(F.lit(1)).alias("lines")
    )


def normalized_lines(extract: DataFrame) -> DataFrame:
    """Typed order lines keyed by row id."""
    return typed_extract(extract, SALES_TYPE).select(
        "row_id", "order_ref", "order_date", "ship_date", "ship_mode", "customer_ref", "product_ref", "sales",
        "quantity", "discount", "profit",
    )


def normalized_customers(extract: DataFrame) -> DataFrame:
    """One row per customer with name and segment from its smallest row id."""
    return extract.groupBy("customer_ref").agg(
        F.min_by("customer_name", "row_id").alias("customer_name"), F.min_by("segment", "row_id").alias("segment")
    )


def normalized_products(extract: DataFrame) -> DataFrame:
    """One row per product, each attribute the maximum of its values independently."""
    return extract.groupBy("product_ref").agg(
        F.max("category").alias("category"), F.max("sub_category").alias("sub_category"),
        F.max("product_name").alias("product_name"),
    )


def normalize_order_extract(extract: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Split the extract into customers, products and typed lines; when
    ``out_dir`` is given the three tables are written there as Parquet."""
    lines = normalized_lines(extract)
    if out_dir:
        normalized_customers(extract).write.mode("overwrite").parquet(f"{out_dir}/customers")
        normalized_products(extract).write.mode("overwrite").parquet(f"{out_dir}/products")
        lines.write.mode("overwrite").parquet(f"{out_dir}/order_lines")
        return lines.sparkSession.read.parquet(f"{out_dir}/order_lines")
    return lines


def sales_prep(extract: DataFrame) -> DataFrame:
    """Fill missing numbers with 0, count rows equal apart from row_id once
    (keeping the smallest row_id) and add total_amount = sales x quantity."""
    t = typed_extract(extract, SALES_TYPE).select(
        "row_id", "order_ref", F.col("order_date").alias("_d"), "ship_date", "ship_mode", "customer_ref",
        "customer_name", "segment", "product_ref", "category", "sub_category", "product_name",
        "sales", "quantity", "discount", "profit",
    )
    raw = extract.select("row_id", F.col("order_date").alias("order_date_text"), F.col("ship_date").alias("ship_date_text"))
    t = t.join(raw, "row_id").drop("_d", "ship_date")
    zero = {"sales": "0", "quantity": "0", "discount": "0", "profit": "0"}
    filled = t.select(
        *[F.coalesce(F.col(c), F.lit(v).cast(dt)).alias(c) if c in zero else F.col(c)
          for c, dt in [(f.name, f.dataType.simpleString()) for f in t.schema.fields] for v in [zero.get(c)]]
    )
    others = [c for c in filled.columns if c != "row_id"]
    kept = filled.groupBy(*others).agg(F.min("row_id").alias("row_id"))
    return kept.select(
        "row_id", "order_ref", F.col("order_date_text").alias("order_date"), "customer_ref", "product_ref",
        "sales", "quantity", "discount", "profit",
        (F.col("sales") * F.col("quantity").cast("decimal(10,0)")).cast("decimal(20,4)").alias("total_amount"),
    )
