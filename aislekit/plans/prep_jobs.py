"""Preparation and profiling jobs: listing clean-up, extract export, a typed
ETL of order lines, raw store revenue, re-sent transaction ids and table
profiles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.functions.money import money
from aislekit.functions.text import row_digest, strip_ws
from pyspark.sql.types import DoubleType, FloatType, StringType

from aislekit.plans.shop import clean_orders
from aislekit.sources.files import write_csv, write_parquet

# Text and number used to fill gaps in scraped listings.
UNKNOWN_TEXT = "Unknown"
DEFAULT_TAX_RATE = Decimal("0.18")


def catalog_prep(listings: DataFrame, min_rating: float = 4) -> DataFrame:
    """Require title and price, fill gaps by type, keep ratings above
    ``min_rating``, drop exact repeats and add a seller summary."""
    present = listings.na.drop(subset=["title", "final_price"])
    filled = present.na.fill(UNKNOWN_TEXT).na.fill(0)
    rated = filled.filter(F.col("rating") > F.lit(min_rating))
    unique = rated.dropDuplicates()
    return unique.withColumn(
        "product_summary", F.concat(F.col("title"), F.lit(" (Sold by: "), F.col("seller_name"), F.lit(")"))
    )


def catalog_prep_job(listings: DataFrame, out_dir: str) -> DataFrame:
    """Prepare listings and export them as headed CSV under ``out_dir``."""
    prepared = catalog_prep(listings)
    write_csv(prepared, f"{out_dir}/prepared_listings")
    return prepared


def product_etl(items: DataFrame, orders: DataFrame, rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    """Order lines of known customers with a tax-inclusive price rounded to 2 places."""
    matched = items.join(clean_orders(orders).select("order_id", "customer_id"), "order_id")
    kept = matched.filter(F.col("customer_id").isNotNull())
    factor = F.lit(Decimal(1) + Decimal(rate))
    price = money("unit_price", 17, 34)
    return kept.select(
        "item_id", "customer_id", "product_id", "unit_price",
        F.round(price * factor, 2).cast("double").alias("price_with_tax"),
    )


def product_etl_stage_counts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows read, matched to an order and kept (known customer), in one pass."""
    o = clean_orders(orders).select("order_id", "customer_id", F.lit(True).alias("_matched"))
    joined = items.select("order_id").join(o, "order_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("_matched").isNotNull()).alias("matched"),
        F.count_if(F.col("_matched").isNotNull() & F.col("customer_id").isNotNull()).alias("kept"),
    )


def product_etl_job(items: DataFrame, orders: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the prepared lines once as Parquet and once as headed CSV, and
    report the stage counts."""
    rows = product_etl(items, orders)
    write_parquet(rows, f"{out_dir}/lines_parquet")
    write_csv(rows, f"{out_dir}/lines_csv")
    counts = product_etl_stage_counts(items, orders).first().asDict()
    return rows.sparkSession.read.parquet(f"{out_dir}/lines_parquet"), counts


def _distinct(df: DataFrame, *kept: str) -> DataFrame:
    """One row for each distinct row of ``df``, with the columns ``kept``.  The
    text columns are compared by a digest, so a task that looks for repeated
    rows holds 32 bytes of each instead of all its text."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    others = [F.col(f"`{x}`") for x in df.columns if x not in texts]
    digest = [row_digest([F.col(f"`{x}`") for x in texts]).alias("_digest")] if texts else []
    return df.select(*digest, *others, *[F.col(f"`{x}`") for x in kept if x in texts]).distinct().select(*[F.col(f"`{x}`") for x in kept])


def store_revenue(sales_feed: DataFrame) -> DataFrame:
    """Distinct delivered rows, missing or unreadable amounts as 0, summed per store."""
    distinct_rows = _distinct(sales_feed, "store_location", "total_sales")
    amount = F.coalesce(
        strip_ws("total_sales").try_cast("decimal(30,8)"), F.lit(Decimal(0))
    )
    return distinct_rows.groupBy("store_location").agg(F.sum(amount).cast("double").alias("total_revenue"))


def duplicate_transaction_ids(sales_feed: DataFrame, source_columns: list[str]) -> DataFrame:
    """Transaction ids delivered in more than one row, with their row count,
    distinct versions over the source columns and batch count."""
    return (
        sales_feed.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.sha2(F.to_json(F.struct(*source_columns)), 256)).alias("distinct_rows"),
            F.count_distinct("batch_label").alias("batches"),
        )
        .filter(F.col("rows") > 1)
    )


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, row count, non-null and null counts (NaN
    counts as null for floating columns) and rows that repeat an earlier row."""
    fields = df.schema.fields
    present = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        ok = c.isNotNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            ok = ok & ~F.isnan(c)
        present.append(F.count_if(ok).alias(f"_nn{len(present)}"))
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *present)
    distinct_rows = _distinct(df).agg(F.count(F.lit(1))).scalar()
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select("_rows", F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", F.col("_rows").alias("rows"),
        "non_null", (F.col("_rows") - F.col("non_null")).alias("nulls"),
        (F.col("_rows") - distinct_rows).alias("duplicate_rows"),
    )
