"""Cleaning of the delivered warehouse feeds, one delivery batch at a time.

All feed columns arrive as text.  Cleaning applies the blank rule (NULL or
only white space becomes NULL, other text stays untrimmed), parses types
without failing on bad text, fills defaults and keeps one row per key and
batch.  The winner among a key's rows is picked with ``max_by`` in a grouped
aggregation.  Only the rows of very frequent keys are combined before the
shuffle: most keys have one row, and sorting these on both sides of it would
take much memory and disk for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.functions import (
    blank_to_null,
    fingerprint,
    parse_boolean,
    parse_date,
    parse_double,
    parse_int_truncated,
    parse_timestamp_any,
)
from aislekit.plans import contracts as c

FINGERPRINT = "_fingerprint"
#: Rows of keys with more than this share of a feed are combined before they are moved.
FREQUENT_SHARE = 0.01
#: A task sorts about so many rows, however large the feed is.
ROWS_PER_PART = 500_000


def _blanked(feed: DataFrame, columns: list[str]) -> DataFrame:
    present = [x for x in columns if x in feed.columns]
    return feed.select(*[blank_to_null(x).alias(x) if x in present else F.col(x) for x in feed.columns])


def _pick(df: DataFrame, key: str, others: list[str], order: str | list[str], columns: list[str]) -> DataFrame:
    """One row for each ``key`` and values of ``others``: the row with the
    greatest ``order``.  All rows of a key end in one partition, so later
    groupings and joins by the key need no other shuffle."""
    rank = F.struct(*order) if isinstance(order, list) else F.col(order)
    carried = list(dict.fromkeys([*columns, *([order] if isinstance(order, str) else order)]))

    def best(rows: DataFrame, kept: list[str]) -> DataFrame:
        winner = F.max_by(F.struct(*kept), rank).alias("_w")
        # The key first: groupings by it alone then find the rows sorted.
        return rows.groupBy(key, *others).agg(winner).select(*others, key, *[F.col(f"_w.{x}").alias(x) for x in kept])

    rows = df.select(*others, key, *carried)
    frequent = F.col(key).isin(rows.stat.freqItems([key], FREQUENT_SHARE).first()[0] or [])
    parts = rows.count() // ROWS_PER_PART + 1
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    to_key = [parts, key] if parts > usual else [key]
    return best(rows.where(~frequent).unionByName(best(rows.where(frequent), carried)).repartition(*to_key), columns)


def clean_customer_rows(feed: DataFrame) -> DataFrame:
    """Typed and filled customer rows with their fingerprint, before de-duplication."""
    text_cols = [*c.CUSTOMER_SOURCE_COLUMNS, *c.CUSTOMER_SCD_COLUMNS]
    blank = _blanked(feed, text_cols)
    if "version" not in blank.columns:
        blank = blank.withColumn("version", F.lit(None).cast("string"))
    if "effective_start_date" not in blank.columns:
        blank = blank.withColumn("effective_start_date", F.lit(None).cast("string"))
    blank = blank.filter(F.col(c.CUSTOMER_KEY).isNotNull())
    typed = blank.select(
        c.CUSTOMER_KEY,
        *[
            (F.coalesce(parse_int_truncated(x), F.lit(0)) if x in c.CUSTOMER_INT_COLUMNS
             else parse_boolean(x) if x == "churned"
             else F.coalesce(F.col(x), F.lit(c.UNKNOWN_TEXT))).alias(x)
            for x in c.CUSTOMER_ATTRIBUTES
        ],
        parse_int_truncated("version").alias("version"),
        parse_date("effective_start_date", "yyyy-MM-dd").alias("effective_start_date"),
        "load_type", "batch_label",
        fingerprint(c.CUSTOMER_ATTRIBUTES).alias(FINGERPRINT),
    )
    return typed


def clean_customer_feed(feed: DataFrame, keep_fingerprint: bool = False) -> DataFrame:
    """One cleaned row per (batch_label, customer_id, version), NULL version
    counting as one value: the row with the greatest fingerprint."""
    typed = clean_customer_rows(feed)
    cols = [x for x in typed.columns if x not in ("batch_label", c.CUSTOMER_KEY, "version")]
    out = _pick(typed, c.CUSTOMER_KEY, ["batch_label", "version"], FINGERPRINT, cols)
    ordered = [c.CUSTOMER_KEY, *c.CUSTOMER_ATTRIBUTES, "version", "effective_start_date", "load_type", "batch_label"]
    return out.select(*ordered, *([FINGERPRINT] if keep_fingerprint else []))


def clean_product_feed(feed: DataFrame, keep_fingerprint: bool = False) -> DataFrame:
    """One cleaned row per (batch_label, product_id): the latest calendar day
    of last_updated (NULL last), then the greatest fingerprint."""
    text_cols = [*c.PRODUCT_SOURCE_COLUMNS, "last_updated"]
    blank = _blanked(feed, text_cols)
    if "last_updated" not in blank.columns:
        blank = blank.withColumn("last_updated", F.lit(None).cast("string"))
    blank = blank.filter(F.col(c.PRODUCT_KEY).isNotNull())

    def typed_col(x: str) -> Column:
        if x in c.PRODUCT_DOUBLE_COLUMNS:
            return F.coalesce(parse_double(x), F.lit(0.0))
        if x in c.PRODUCT_INT_COLUMNS:
            return F.coalesce(parse_int_truncated(x), F.lit(0))
        if x in c.PRODUCT_TIMESTAMP_COLUMNS:
            return parse_timestamp_any(x, c.PRODUCT_TIME_LAYOUTS)
        return F.coalesce(F.col(x), F.lit(c.UNKNOWN_TEXT))

    typed = blank.select(
        c.PRODUCT_KEY,
        *[typed_col(x).alias(x) for x in c.PRODUCT_ATTRIBUTES],
        parse_timestamp_any("last_updated", c.PRODUCT_TIME_LAYOUTS).alias("last_updated"),
        "load_type", "batch_label",
        fingerprint(c.PRODUCT_ATTRIBUTES).alias(FINGERPRINT),
    )
    cols = [x for x in typed.columns if x not in ("batch_label", c.PRODUCT_KEY)]
    dated = typed.withColumn("_day", F.to_date("last_updated"))
    out = _pick(dated, c.PRODUCT_KEY, ["batch_label"], ["_day", FINGERPRINT], cols)
    ordered = [c.PRODUCT_KEY, *c.PRODUCT_ATTRIBUTES, "last_updated", "load_type", "batch_label"]
    return out.select(*ordered, *([FINGERPRINT] if keep_fingerprint else []))


def clean_sales_feed(feed: DataFrame) -> DataFrame:
    """One cleaned row per (batch_label, transaction_id): the greatest fingerprint."""
    blank = _blanked(feed, c.SALES_SOURCE_COLUMNS).filter(F.col(c.SALES_KEY).isNotNull())

    def typed_col(x: str) -> Column:
        if x == "transaction_date":
            return parse_timestamp_any(x, c.SALES_TIME_LAYOUTS)
        if x in c.SALES_INT_COLUMNS:
            return F.coalesce(parse_int_truncated(x), F.lit(0))
        if x in c.SALES_DOUBLE_COLUMNS:
            return F.coalesce(parse_double(x), F.lit(0.0))
        if x in c.SALES_BOOLEAN_COLUMNS:
            return parse_boolean(x)
        if x in c.SALES_TEXT_COLUMNS:
            return F.coalesce(F.col(x), F.lit(c.UNKNOWN_TEXT))
        return F.col(x)

    typed = blank.select(
        c.SALES_KEY, *[typed_col(x).alias(x) for x in c.SALES_OTHER_COLUMNS], "load_type", "batch_label",
        F.unhex(fingerprint(c.SALES_OTHER_COLUMNS)).alias(FINGERPRINT),
    )
    cols = [x for x in typed.columns if x not in ("batch_label", c.SALES_KEY, FINGERPRINT)]
    out = _pick(typed, c.SALES_KEY, ["batch_label"], FINGERPRINT, cols)
    return out.select(c.SALES_KEY, *c.SALES_OTHER_COLUMNS, "load_type", "batch_label")
