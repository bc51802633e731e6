"""Surrogate keys: gap-free longs in a business order, continuing from a
stored maximum, assigned with the distributed ordering of
:mod:`aislekit.operators.ordering` (no single-partition window)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.operators.ordering import SortKey, asc, cumulative


def numeric_id_order(column: str) -> tuple[list[Column], list[SortKey]]:
    """Sort helpers for ids held as text: digit-only ids in numeric order of
    their 64-bit value, then every other id in text order."""
    c = F.col(column)
    value = F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))
    helpers = [value.isNull().alias(f"_{column}_nonnum"), value.alias(f"_{column}_num")]
    keys = [asc(f"_{column}_nonnum"), asc(f"_{column}_num"), asc(column)]
    return helpers, keys


def assign_keys(
    df: DataFrame, key_col: str, order: Sequence[SortKey], offset: Column | int = 0
) -> DataFrame:
    """Number rows 1..n in ``order`` (which must identify rows) and add ``offset``."""
    numbered = cumulative(df, order, row_number="_key_rn")
    off = F.lit(offset) if isinstance(offset, int) else offset
    return numbered.withColumn(key_col, (off + F.col("_key_rn")).cast("long")).drop("_key_rn")


def assign_keys_by_id(
    df: DataFrame, key_col: str, id_col: str, then: Sequence[SortKey] = (), before: Sequence[SortKey] = (),
    offset: Column | int = 0,
) -> DataFrame:
    """Keys in numeric order of a text id (non-digit ids last, in text
    order), optionally after ``before`` keys and tie-broken by ``then``."""
    helpers, keys = numeric_id_order(id_col)
    with_helpers = df.select("*", *helpers)
    out = assign_keys(with_helpers, key_col, [*before, *keys, *then], offset)
    return out.drop(f"_{id_col}_nonnum", f"_{id_col}_num")


def max_key(df: DataFrame, key_col: str) -> Column:
    """The stored maximum key as a scalar subquery (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long")).scalar()
