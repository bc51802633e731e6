"""Operational reports over the delivered sales feed and the sales ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.functions import (
    blank_to_null, money, parse_boolean, parse_date, parse_double, parse_int_truncated, parse_timestamp_any, to_double_rounded,
)
from aislekit.plans import contracts as c
from aislekit.plans.feeds import clean_customer_feed, clean_product_feed, clean_sales_feed


def store_daily_sales(ledger: DataFrame) -> DataFrame:
    """Per store and calendar day of the sale: transactions, revenue (exact
    sum of sale totals) and distinct customers (non-NULL ids).  Rows are
    reduced to distinct (store, day, customer) map-side before counting."""
    dated = ledger.filter(F.col("transaction_date").isNotNull()).select(
        "store_location", F.to_date("transaction_date").alias("sale_date"), "customer_id",
        F.col("total_sales").try_cast("decimal(24,6)").alias("_amount"),
    )
    per_customer = dated.groupBy("store_location", "sale_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_amount").alias("_rev")
    )
    return per_customer.groupBy("store_location", "sale_date").agg(
        F.sum("_n").alias("transactions"), F.sum("_rev").cast("double").alias("revenue"),
        F.count("customer_id").alias("customers"),
    )


def ignored_sales_corrections(clean_sales: DataFrame) -> DataFrame:
    """Transactions sent again with other values after the insert-only ledger
    had taken them: what the ledger holds, what the last delivery says, and how
    far the ledger's total is off."""
    delivered = F.struct(F.col("load_type") != "historical", "batch_label")
    row = F.struct("batch_label", F.struct(*c.SALES_OTHER_COLUMNS).alias("sale"))
    both = clean_sales.groupBy(c.SALES_KEY).agg(
        F.min_by(row, delivered).alias("ledger"), F.max_by(row, delivered).alias("latest")
    ).where(~F.col("ledger.sale").eqNullSafe(F.col("latest.sale")))
    off = money("latest.sale.total_sales", 6, 24) - money("ledger.sale.total_sales", 6, 24)
    return both.select(
        c.SALES_KEY, F.col("ledger.batch_label").alias("ledger_batch"), F.col("latest.batch_label").alias("latest_batch"),
        F.col("ledger.sale.quantity").alias("ledger_quantity"), F.col("latest.sale.quantity").alias("latest_quantity"),
        F.col("ledger.sale.total_sales").alias("ledger_total"), F.col("latest.sale.total_sales").alias("latest_total"),
        to_double_rounded(off).alias("difference"),
    )


def sales_feed_quality(feed: DataFrame) -> DataFrame:
    """Per delivery batch of the sales feed: rows delivered, rows without a
    transaction id, exact repeated rows, non-blank dates and amounts that
    cannot be read, and rows kept by cleaning."""
    date = blank_to_null("transaction_date")
    amount = blank_to_null("total_sales")
    per_batch = feed.groupBy("batch_label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank_to_null(c.SALES_KEY).isNull()).alias("blank_ids"),
        F.count_if(date.isNotNull() & parse_timestamp_any(date, c.SALES_TIME_LAYOUTS).isNull()).alias("unreadable_dates"),
        F.count_if(amount.isNotNull() & parse_double(amount).isNull()).alias("unreadable_amounts"),
    )
    distinct_rows = feed.distinct().groupBy("batch_label").agg(F.count(F.lit(1)).alias("_distinct"))
    kept = clean_sales_feed(feed).groupBy("batch_label").agg(F.count(F.lit(1)).alias("kept_rows"))
    return per_batch.join(distinct_rows, "batch_label").join(kept, "batch_label", "left").select(
        "batch_label", "rows", "blank_ids", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "unreadable_dates", "unreadable_amounts", F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
    )


def _readings(entity: str) -> dict[str, dict[str, Column]]:
    """How cleaning reads the typed columns of a feed: by kind, then column."""
    def integers(columns: list[str]) -> dict[str, Column]:
        return {x: parse_int_truncated(x) for x in columns}

    def doubles(columns: list[str]) -> dict[str, Column]:
        return {x: parse_double(x) for x in columns}

    def times(columns: list[str], layouts: list[str]) -> dict[str, Column]:
        return {x: parse_timestamp_any(x, layouts) for x in columns}

    if entity == "customer":
        return {"numbers": integers([*c.CUSTOMER_INT_COLUMNS, "version"]), "dates": {"effective_start_date": parse_date("effective_start_date")},
                "flags": {"churned": parse_boolean("churned")}}
    if entity == "product":
        return {"numbers": integers(c.PRODUCT_INT_COLUMNS) | doubles(c.PRODUCT_DOUBLE_COLUMNS), "flags": {},
                "dates": times(c.PRODUCT_TIMESTAMP_COLUMNS, c.PRODUCT_TIME_LAYOUTS)}
    return {"numbers": integers(c.SALES_INT_COLUMNS) | doubles(c.SALES_DOUBLE_COLUMNS), "flags": {x: parse_boolean(x) for x in c.SALES_BOOLEAN_COLUMNS},
            "dates": times(["transaction_date"], c.SALES_TIME_LAYOUTS)}


def _how_many(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [F.when(x, 1).otherwise(0) for x in conditions], F.lit(0))


# Columns that cleaning fills with 'Unknown'; numbers are filled with 0, except the version.
_FILLED_TEXT = {
    "customer": [x for x in c.CUSTOMER_ATTRIBUTES if x not in (*c.CUSTOMER_INT_COLUMNS, "churned")],
    "product": [x for x in c.PRODUCT_ATTRIBUTES if x not in (*c.PRODUCT_DOUBLE_COLUMNS, *c.PRODUCT_INT_COLUMNS, *c.PRODUCT_TIMESTAMP_COLUMNS)],
    "sales": c.SALES_TEXT_COLUMNS,
}
_CLEANERS = {"customer": clean_customer_feed, "product": clean_product_feed, "sales": clean_sales_feed}
_KEYS = {"customer": c.CUSTOMER_KEY, "product": c.PRODUCT_KEY, "sales": c.SALES_KEY}


def feed_quality(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per delivery batch of each feed (customer, product, sales): rows, rows
    without an id, repeated rows, values that cannot be read as a number, date
    or flag, values replaced by a default, and rows kept by cleaning.

    Equal rows are combined first and judged once, so a feed is read once for
    all measures but the kept rows."""
    batch = ["load_type", "batch_label"]
    parts = []
    for entity, feed in feeds.items():
        readings = _readings(entity)
        unreadable = {kind: _how_many([blank_to_null(x).isNotNull() & read.isNull() for x, read in columns.items()]) for kind, columns in readings.items()}
        filled = _how_many([blank_to_null(x).isNull() for x in _FILLED_TEXT[entity]] + [read.isNull() for x, read in readings["numbers"].items() if x != "version"])
        judged = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_rows")).select(
            *batch, "_rows", blank_to_null(_KEYS[entity]).isNull().alias("_no_id"), filled.alias("_filled"), *[n.alias(f"_{kind}") for kind, n in unreadable.items()])

        def total(name: str) -> Column:
            return F.sum(F.col("_rows") * F.col(name).cast("long"))

        counts = judged.groupBy(*batch).agg(
            F.sum("_rows").alias("rows"), total("_no_id").alias("missing_ids"), F.sum(F.col("_rows") - 1).alias("repeated_rows"), total("_numbers").alias("unreadable_numbers"),
            total("_dates").alias("unreadable_dates"), total("_flags").alias("unreadable_flags"), total("_filled").alias("filled_defaults"), F.lit(0).cast("long").alias("kept_rows"))
        zeros = [F.lit(0).cast("long").alias(x) for x in counts.columns if x not in (*batch, "kept_rows")]
        kept = _CLEANERS[entity](feed).groupBy(*batch).agg(F.count(F.lit(1)).alias("kept_rows")).select(*batch, *zeros, "kept_rows")
        parts.append(counts.unionByName(kept).select(F.lit(entity).alias("entity"), "*"))
    both = reduce(DataFrame.unionByName, parts)
    return both.groupBy("entity", *batch).agg(*[F.sum(x).alias(x) for x in both.columns if x not in ("entity", *batch)])
