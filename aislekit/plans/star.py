"""Gold star schema: dimensions with an unknown member (key 0), the sales
fact with a point-in-time customer lookup, integrity checks and KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from aislekit.functions import date_key, percent_of
from aislekit.operators.keys import assign_keys
from aislekit.operators.ordering import asc, cumulative
from aislekit.plans.silver import CUSTOMER_SK, PRODUCT_SK

#: The keys of a dimension with up to so many rows are sent to every task (about 100
#: bytes each), so that the sales stay where they are.
SENT_ROWS = 4_000_000
UNKNOWN = "Unknown"
UNKNOWN_START = dt.date(1900, 1, 1)

FACT_COLUMNS = [
    "sales_sk", "transaction_id", "customer_sk", "product_sk", "promotion_sk", "date_sk", "quantity", "unit_price",
    "discount_applied", "total_sales", "store_location", "transaction_hour", "day_of_week", "promotion_type",
]


def _unknown_member(like: DataFrame, overrides: dict) -> DataFrame:
    """One row shaped like ``like``: text 'Unknown', numbers 0, other types NULL."""
    cols = []
    for f in like.schema.fields:
        if f.name in overrides:
            value = F.lit(overrides[f.name])
        elif isinstance(f.dataType, StringType):
            value = F.lit(UNKNOWN)
        elif isinstance(f.dataType, NumericType):
            value = F.lit(0)
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return like.sparkSession.range(1).select(*cols)


def dim_customer(history: DataFrame) -> DataFrame:
    """Every customer version plus the unknown member (key 0)."""
    unknown = _unknown_member(history, {
        CUSTOMER_SK: 0, "customer_id": UNKNOWN, "churned": None, "effective_start_date": UNKNOWN_START,
        "effective_end_date": None, "is_current": True,
    })
    return history.unionByName(unknown)


def dim_product(products: DataFrame) -> DataFrame:
    """The product table plus the unknown member (key 0)."""
    unknown = _unknown_member(products, {PRODUCT_SK: 0, "product_id": UNKNOWN})
    for f in products.schema.fields:
        if isinstance(f.dataType, TimestampType):
            unknown = unknown.withColumn(f.name, F.lit(None).cast(f.dataType))
    return products.unionByName(unknown)


def _promotion_id(col: str = "promotion_id"):
    v = F.col(col)
    return F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).try_cast("bigint")


def dim_promotion(ledger: DataFrame) -> DataFrame:
    """Distinct (truncated promotion id, type) with id not 0, keyed in id then
    type order, plus (0, 'Unknown', 0)."""
    pairs = ledger.select(_promotion_id().alias("promotion_id"), "promotion_type").filter(
        F.col("promotion_id").isNotNull() & (F.col("promotion_id") != 0)
    ).distinct()
    keyed = assign_keys(pairs, "promotion_sk", [asc("promotion_id"), asc("promotion_type")])
    unknown = ledger.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("promotion_id"), F.lit(UNKNOWN).alias("promotion_type"),
        F.lit(0).cast("long").alias("promotion_sk"),
    )
    return keyed.select("promotion_id", "promotion_type", "promotion_sk").unionByName(unknown)


def dim_date(ledger: DataFrame) -> DataFrame:
    """One row per observed sale date plus an unknown row with key 0."""
    days = ledger.select(F.to_date("transaction_date").alias("date")).filter(F.col("date").isNotNull()).distinct()
    d = F.col("date")
    known = days.select(
        d, date_key(d).cast("int").alias("date_sk"), F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"), F.dayofweek(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"), F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"), F.dayofweek(d).isin(1, 7).alias("weekend"),
    )
    unknown = ledger.sparkSession.range(1).select(
        F.lit(None).cast("date").alias("date"), F.lit(0).alias("date_sk"), F.lit(0).alias("day"),
        F.lit(UNKNOWN).alias("day_name"), F.lit(0).alias("day_of_week"), F.lit(0).alias("week_of_year"),
        F.lit(0).alias("month"), F.lit(UNKNOWN).alias("month_name"), F.lit(0).alias("quarter"),
        F.lit(0).alias("year"), F.lit(False).alias("weekend"),
    )
    return known.unionByName(unknown)


def _lookup(keys: DataFrame) -> DataFrame:
    """Keys of a dimension, to be joined to the sales."""
    return F.broadcast(keys) if keys.count() <= SENT_ROWS else keys


def fact_sales(ledger: DataFrame, customers: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """One fact row per ledger sale.

    The customer key is the version valid on the sale's calendar date (an
    equi-join on customer_id with the validity range as a residual
    condition; sales on a version's first and last day belong to it).
    Product and promotion keys come from equi-joins; misses get key 0.
    Joins are left joins from the ledger, so the fact has the ledger's rows.
    """
    sale_day = F.to_date("transaction_date")
    facts = ledger.select(
        "sales_sk", "transaction_id", "customer_id", "product_id", sale_day.alias("_day"),
        _promotion_id().alias("_promo_id"), "promotion_type", "quantity", "unit_price", "discount_applied",
        "total_sales", "store_location", "transaction_hour", "day_of_week",
    )
    versions = customers.filter(F.col(CUSTOMER_SK) != 0).select(
        F.col("customer_id").alias("_cid"), F.col(CUSTOMER_SK).alias("_csk"),
        F.col("effective_start_date").alias("_from"), F.col("effective_end_date").alias("_to"),
    )
    valid = (
        (facts["customer_id"] == versions["_cid"])
        & (versions["_from"] <= facts["_day"])
        & (versions["_to"].isNull() | (facts["_day"] <= versions["_to"]))
    )
    prods = products.filter(F.col(PRODUCT_SK) != 0).select(F.col("product_id").alias("_pid"), F.col(PRODUCT_SK).alias("_psk"))
    with_product = facts.join(_lookup(prods), facts["product_id"] == prods["_pid"], "left")
    promos = promotions.filter(F.col("promotion_sk") != 0).select(
        F.col("promotion_id").alias("_prid"), F.col("promotion_type").alias("_prtype"), F.col("promotion_sk").alias("_prsk")
    )
    with_promo = with_product.join(
        _lookup(promos), (with_product["_promo_id"] == promos["_prid"]) & (with_product["promotion_type"] == promos["_prtype"]), "left"
    )
    # Customers have the most versions.  When sales are moved for them, what the
    # other lookups needed is no longer carried.
    with_customer = with_promo.join(_lookup(versions), valid, "left")
    return with_customer.select(
        "sales_sk", "transaction_id",
        F.coalesce("_csk", F.lit(0)).cast("long").alias("customer_sk"),
        F.coalesce("_psk", F.lit(0)).cast("long").alias("product_sk"),
        F.coalesce("_prsk", F.lit(0)).cast("long").alias("promotion_sk"),
        F.coalesce(date_key("_day"), F.lit(0)).cast("int").alias("date_sk"),
        "quantity", "unit_price", "discount_applied", "total_sales", "store_location", "transaction_hour",
        "day_of_week", "promotion_type",
    )


def fact_key_integrity(fact: DataFrame, customers: DataFrame, products: DataFrame, promotions: DataFrame,
                       dates: DataFrame) -> DataFrame:
    """Rows with NULL keys, keys without a dimension row and unknown members, in one row."""
    keys = [("customer_sk", customers), ("product_sk", products), ("promotion_sk", promotions), ("date_sk", dates)]
    joined = fact.select("sales_sk", *[k for k, _ in keys])
    for k, dim in keys:
        present = dim.select(F.col(k).alias(f"_d_{k}"), F.lit(True).alias(f"_has_{k}")).distinct()
        joined = joined.join(_lookup(present), joined[k] == present[f"_d_{k}"], "left")
    any_null = F.lit(False)
    dangling = F.lit(False)
    for k, _ in keys:
        any_null = any_null | F.col(k).isNull()
        dangling = dangling | F.col(f"_has_{k}").isNull()
    return joined.agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(any_null).alias("null_keys"),
        F.count_if(dangling).alias("dangling_keys"), F.count_if(F.col("customer_sk") == 0).alias("unknown_customers"),
        F.count_if(F.col("product_sk") == 0).alias("unknown_products"), F.count_if(F.col("date_sk") == 0).alias("unknown_dates"),
    )


def scd2_invariants(dim: DataFrame, key: str = "customer_id", sk: str = CUSTOMER_SK) -> DataFrame:
    """Keys whose history breaks type-2 rules: current rows != 1, overlapping
    versions or NULL surrogate keys.

    Overlaps are counted without pairing versions: for non-empty ranges,
    overlapping pairs = all pairs - pairs where one range ends before the
    other starts, and the latter is a running count over the key's start and
    end events in date order."""
    rows = dim.filter(F.col(key).isNotNull())
    per_key = rows.groupBy(key).agg(
        F.count_if(F.coalesce(F.col("is_current"), F.lit(False))).alias("current_rows"),
        F.count_if(F.col(sk).isNull()).alias("null_keys"),
    )
    ranges = rows.filter(
        F.col("effective_start_date").isNotNull()
        & (F.col("effective_end_date").isNull() | (F.col("effective_end_date") >= F.col("effective_start_date")))
    ).select(key, "effective_start_date", "effective_end_date")
    # Event kind 0 = a range starts that day, 1 = a range ends that day.  Only an
    # end strictly before a start separates two ranges, so on one day ends sort
    # after starts.  Rows tied on (key, day, kind) get the same bucket and the
    # same count of earlier ends, so no further tie-break is needed.
    far = F.lit(dt.date(9999, 12, 31))
    events = ranges.select(key, F.col("effective_start_date").alias("_day"), F.lit(0).alias("_kind")).unionByName(
        ranges.select(key, F.coalesce("effective_end_date", far).alias("_day"), F.lit(1).alias("_kind"))
    ).withColumn("_is_end", F.col("_kind").cast("long"))
    counted = cumulative(events, [asc(key), asc("_day"), asc("_kind")], sums=["_is_end"], row_number="_n")
    base = counted.groupBy(key).agg(F.min(F.col("_cum__is_end") - F.col("_is_end")).alias("_base"))
    ends_before = counted.filter(F.col("_kind") == 0).join(base, key).groupBy(key).agg(
        F.sum(F.col("_cum__is_end") - F.col("_base")).alias("_separated"), F.count(F.lit(1)).alias("_ranges")
    )
    overlaps = ends_before.select(
        key, (F.col("_ranges") * (F.col("_ranges") - 1) / 2 - F.col("_separated")).cast("long").alias("overlaps")
    )
    out = per_key.join(overlaps, key, "left").select(
        key, "current_rows", F.coalesce("overlaps", F.lit(0)).cast("long").alias("overlaps"), "null_keys"
    )
    return out.filter((F.col("current_rows") != 1) | (F.col("overlaps") > 0) | (F.col("null_keys") > 0))


def _exact(col: str) -> F.Column:
    return F.col(col).try_cast("decimal(24,6)")


def kpi_net_margin_by_store(fact: DataFrame) -> DataFrame:
    """Gross revenue, discounts (taken as money), transactions and net margin per store."""
    agg = fact.groupBy("store_location").agg(
        F.sum(_exact("total_sales")).alias("_gross"), F.sum(_exact("discount_applied")).alias("_disc"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    return agg.orderBy((F.col("_gross") - F.col("_disc")).desc()).select(
        "store_location", F.col("_gross").cast("double").alias("gross_revenue"),
        F.col("_disc").cast("double").alias("discount_amount"), "transaction_count",
        (F.col("_gross") - F.col("_disc")).cast("double").alias("net_margin"),
    )


def kpi_aov_by_promotion(fact: DataFrame) -> DataFrame:
    """Unrounded mean sale total per promotion type."""
    return fact.groupBy("promotion_type").agg(F.avg(_exact("total_sales")).cast("double").alias("aov"))


def kpi_churn_heatmap(customers: DataFrame) -> DataFrame:
    """Current customers, churned customers and churn rate per state and loyalty value."""
    current = customers.filter(F.col("is_current") & (F.col(CUSTOMER_SK) != 0))
    agg = current.groupBy("customer_state", "loyalty_program").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.coalesce(F.col("churned"), F.lit(False))).alias("churned_customers"),
    )
    return agg.withColumn("churn_rate", percent_of("churned_customers", "total_customers"))


def kpi_product_quality(products: DataFrame) -> DataFrame:
    """Products, mean (4 places) and highest return rate per category, worst first."""
    known = products.filter(F.col(PRODUCT_SK) != 0)
    agg = known.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("number_of_products"), F.avg(_exact("product_return_rate")).alias("_avg"),
        F.max("product_return_rate").alias("highest_return_rate"),
    )
    return agg.orderBy(F.col("_avg").desc()).select(
        "product_category", "number_of_products", F.round("_avg", 4).cast("double").alias("average_return_rate"),
        "highest_return_rate",
    )


def kpi_store_traffic(fact: DataFrame) -> DataFrame:
    """Transactions and mean value (2 places) per store, weekday and hour, busiest first."""
    agg = fact.groupBy("store_location", "day_of_week", "transaction_hour").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.avg(_exact("total_sales")).alias("_avg")
    )
    return agg.orderBy(F.col("transaction_count").desc()).select(
        "store_location", "day_of_week", "transaction_hour", "transaction_count",
        F.round("_avg", 2).cast("double").alias("average_transaction_value"),
    )


def revenue_by_customer_state_asof(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer state as of each sale, per year."""
    states = customers.select(F.col(CUSTOMER_SK).alias("_sk"), "customer_state", F.col("customer_id").alias("_cid"))
    joined = fact.join(states, fact["customer_sk"] == states["_sk"], "left")
    state = F.when(F.col("customer_sk") == 0, F.lit(UNKNOWN)).otherwise(F.coalesce("customer_state", F.lit(UNKNOWN)))
    known_id = F.when(F.col("customer_sk") != 0, F.col("_cid"))
    return joined.groupBy(state.alias("customer_state"), (F.col("date_sk") / 10000).cast("int").alias("year")).agg(
        F.sum(_exact("total_sales")).cast("double").alias("revenue"), F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(known_id).alias("customers"),
    )

