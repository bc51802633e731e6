"""Shop order tables: cleaning, validation and the line-revenue view.

The shop tables are ``shop_customers``, ``shop_products``, ``shop_orders``
and ``shop_order_items``.  Cleaning never drops an order; it standardises
values and reports what it had to fix through the issue log.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.functions import blank_to_null, money, title_case
from aislekit.sources.tables import read_table

# The two accepted order-date layouts: standard first, then day-first.
STANDARD_ORDER_DATE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\z"
DAY_FIRST_ORDER_DATE = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}:\d{2}:\d{2})\z"

# Reference instant for clock-dependent rules (future dates, recent months).
DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, 0)

# A well-formed e-mail: local part, '@', a domain with at least one dot.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

ISSUE_COLUMNS = ["table", "record_id", "issue", "severity"]


def ntz(value: datetime) -> Column:
    """A wall-clock timestamp literal without time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def wall_clock(column: str, pattern: str, iso: str = "$1") -> Column:
    """Text of the given form as a time without zone, the same in every session
    zone; other text and impossible dates give NULL."""
    text = F.col(column)
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, iso).try_cast("timestamp_ntz"))


def _orders_flagged(orders: DataFrame) -> DataFrame:
    standard = wall_clock("order_date", STANDARD_ORDER_DATE)
    day_first = wall_clock("order_date", DAY_FIRST_ORDER_DATE, "$3-$2-$1 $4")
    return orders.select(
        "order_id",
        blank_to_null("customer_id").alias("customer_id"),
        F.coalesce(standard, day_first).alias("order_date"),
        "status",
        "region_code",
        (standard.isNull() & day_first.isNotNull()).alias("_date_corrected"),
        (standard.isNull() & day_first.isNull()).alias("_date_unreadable"),
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Blank customers become NULL; order dates are read from the standard
    layout, else the day-first layout, else NULL.  No order is dropped."""
    return _orders_flagged(orders).drop("_date_corrected", "_date_unreadable")


def clean_products(products: DataFrame) -> DataFrame:
    """Product names trimmed and title-cased; other columns unchanged."""
    return products.select(
        "product_id", title_case("product_name").alias("product_name"), "category", "subcategory", "cost_price"
    )


def line_revenue_exact(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines joined to their cleaned order and product, with
    ``revenue_exact``: quantity x unit_price x (1 - discount_percent / 100) as
    an exact decimal (NULL when the discount is NULL).

    Lines without a matching order or product are dropped (inner joins).
    Returns, cancelled orders, guest orders and out-of-range discounts stay.
    ``orders`` and ``products`` are the raw shop tables; they are cleaned here.
    """
    return line_revenue_of_clean(items, clean_orders(orders), clean_products(products))


def line_revenue_of_clean(items: DataFrame, o: DataFrame, products: DataFrame) -> DataFrame:
    """As :func:`line_revenue_exact`, from orders and products that are clean already."""
    p = products.select("product_id", "product_name", "category")
    # Types whose product keeps 26 digits before the point and 12 after it.
    factor = (F.lit(Decimal(1)) - money("discount_percent", 8, 12) * F.lit(Decimal("0.01"))).cast("decimal(12,10)")
    revenue = F.col("quantity").cast("decimal(10,0)") * money("unit_price", 8, 20) * factor
    return (
        items.select("item_id", "order_id", "product_id", "quantity", "unit_price", "discount_percent")
        .join(o, "order_id")
        .join(p, "product_id")
        .select(
            "item_id", "order_id", "customer_id", "order_date", "status", "region_code", "product_id",
            "product_name", "category", "quantity", "unit_price", "discount_percent",
            revenue.alias("revenue_exact"),
        )
    )


def line_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The public line-revenue view: revenue as an unrounded double."""
    return line_revenue_exact(items, orders, products).withColumn(
        "revenue", F.col("revenue_exact").cast("double")
    ).drop("revenue_exact")


def shop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact line revenue read from the shop tables in ``tables_dir``."""
    return line_revenue_exact(
        read_table(spark, tables_dir, "shop_order_items"),
        read_table(spark, tables_dir, "shop_orders"),
        read_table(spark, tables_dir, "shop_products"),
    )


# ---------------------------------------------------------------- validation


def invalid_emails(customers: DataFrame) -> DataFrame:
    """Customers whose e-mail is NULL or not local@domain.tld."""
    ok = F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False))
    return customers.filter(~ok).select("customer_id", "email")


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order does not exist; a NULL order id is an orphan too."""
    return items.select("item_id", "order_id", "product_id").join(
        orders.select("order_id"), "order_id", "left_anti"
    ).select("item_id", "order_id", "product_id")


def _known_keys(df: DataFrame, key: str, found: str) -> DataFrame:
    """The distinct keys of a table with a marker column, for a left join."""
    return df.select(key).distinct().withColumn(found, F.lit(True))


def _broken_rules(df: DataFrame, table: str, record: str, rules: list[tuple[Column, dict[str, str]]]) -> DataFrame:
    """One row for each rule a record breaks, with the labels of the rule; the
    table is read once for all rules."""
    labels = list(rules[0][1])
    broken = F.array_compact(F.array(*[
        F.when(breaks, F.struct(*[F.lit(text).alias(label) for label, text in names.items()])) for breaks, names in rules
    ]))
    found = df.select(F.lit(table).alias("table"), F.col(record).alias("record_id"), F.explode(broken).alias("_rule"))
    return found.select("table", "record_id", *[F.col(f"_rule.{label}").alias(label) for label in labels])


def _issue(name: str, severity: str) -> dict[str, str]:
    return {"issue": name, "severity": severity}


def _discount_out_of_range() -> Column:
    return (F.col("discount_percent") < 0) | (F.col("discount_percent") > 100)


def _item_rules() -> list[tuple[Column, dict[str, str]]]:
    return [
        (_discount_out_of_range(), _issue("discount_out_of_range", "error")),
        (F.col("quantity") == 0, _issue("zero_quantity", "warning")),
    ]


def _order_rules(as_of: datetime) -> list[tuple[Column, dict[str, str]]]:
    return [(F.col("order_date") > ntz(as_of), _issue("future_order_date", "error"))]


def business_rule_issues(items: DataFrame, orders: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Discounts outside 0..100 (error), zero quantities (warning) and order
    dates after ``as_of`` (error)."""
    return _broken_rules(items, "order_items", "item_id", _item_rules()).unionByName(
        _broken_rules(clean_orders(orders), "orders", "order_id", _order_rules(as_of))
    )


def quality_issue_log(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Every shop data-quality issue as (table, record_id, issue, severity)."""
    del products  # product names are fixed, not logged
    of_orders = _broken_rules(_orders_flagged(orders), "orders", "order_id", [
        (F.col("customer_id").isNull(), _issue("missing_customer_id", "warning")),
        (F.col("_date_corrected"), _issue("nonstandard_date_format_corrected", "warning")),
        (F.col("_date_unreadable"), _issue("unparseable_order_date", "error")),
        *_order_rules(as_of),
    ])
    of_customers = _broken_rules(invalid_emails(customers), "customers", "customer_id", [
        (F.lit(True), _issue("invalid_email", "warning")),
    ])
    matched = items.join(_known_keys(orders, "order_id", "_order_found"), "order_id", "left")
    of_items = _broken_rules(matched, "order_items", "item_id", [
        (F.col("_order_found").isNull(), _issue("orphan_order_id", "error")),
        *_item_rules(),
    ])
    log = of_orders.unionByName(of_customers).unionByName(of_items)
    return log.dropDuplicates(["table", "record_id", "issue"])


def quality_summary(log: DataFrame) -> DataFrame:
    """Total issues, invalid e-mails and orphan order lines in one row."""
    return log.agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(F.col("issue") == "invalid_email").alias("invalid_emails"),
        F.count_if(F.col("issue") == "orphan_order_id").alias("orphan_items"),
    )


def constraint_violations(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Bulk check of the curated schema before loading: keys, not-null,
    ranges and references.  One row per (table, record_id, rule_name)."""
    def rule(name: str) -> dict[str, str]:
        return {"rule_name": name}

    def repeated(df: DataFrame, table: str, key: str) -> DataFrame:
        keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        return _broken_rules(keys, table, key, [(F.col("_rows") > 1, rule("duplicate_key"))])

    cost = F.col("cost_price")
    placed = clean_orders(orders).join(_known_keys(customers, "customer_id", "_customer_found"), "customer_id", "left")
    matched = items.join(_known_keys(orders, "order_id", "_order_found"), "order_id", "left").join(
        _known_keys(products, "product_id", "_product_found"), "product_id", "left"
    )
    parts = [
        repeated(customers, "customers", "customer_id"),
        repeated(products, "products", "product_id"),
        repeated(orders, "orders", "order_id"),
        repeated(items, "order_items", "item_id"),
        _broken_rules(products, "products", "product_id", [(cost.isNull() | (cost < 0), rule("negative_cost"))]),
        _broken_rules(placed, "orders", "order_id", [
            (F.col("order_date").isNull(), rule("null_order_date")),
            (F.col("customer_id").isNotNull() & F.col("_customer_found").isNull(), rule("unknown_customer")),
        ]),
        _broken_rules(matched, "order_items", "item_id", [
            (F.col("_order_found").isNull(), rule("orphan_order")),
            (F.col("_product_found").isNull(), rule("unknown_product")),
            (_discount_out_of_range(), rule("discount_range")),
            (F.col("quantity").isNull(), rule("null_quantity")),
        ]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.dropDuplicates(["table", "record_id", "rule_name"])
