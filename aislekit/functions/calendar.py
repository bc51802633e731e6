"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """Integer yyyyMMdd key of a date; NULL stays NULL."""
    d = _col(c)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def month_offset(start: Column | str, end: Column | str) -> Column:
    """Calendar months from start to end, ignoring the day of month."""
    a, b = _col(start), _col(end)
    return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
