"""Typed parsing of delivered text.  Every parser returns NULL for text it
cannot read instead of failing the job (ANSI mode stays on)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_truncated(c: Column | str, bits: int = 32) -> Column:
    """Decimal text truncated toward zero ('34.0' gives 34, '-2.7' gives -2);
    unreadable or out-of-range text gives NULL."""
    # A decimal-to-integer cast drops the fraction, i.e. truncates toward zero.
    # Casts from text to numbers ignore white space around it.
    return _col(c).try_cast("decimal(38,10)").try_cast("int" if bits == 32 else "bigint")


def parse_long_truncated(c: Column | str) -> Column:
    return parse_int_truncated(c, bits=64)


def parse_double(c: Column | str) -> Column:
    """Text read as a double; unreadable text gives NULL."""
    return _col(c).try_cast("double")


def parse_date(c: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Text read as a date with the given pattern, else NULL.  Single-digit
    fields are accepted by patterns such as 'M/d/yyyy'."""
    return F.try_to_timestamp(_col(c), F.lit(pattern)).cast("date")


def parse_timestamp_any(c: Column | str, patterns: Sequence[str]) -> Column:
    """The first pattern that reads the text wins; none gives NULL."""
    return F.coalesce(*[F.try_to_timestamp(_col(c), F.lit(p)) for p in patterns])


def parse_timestamp_ntz_any(c: Column | str, patterns: Sequence[str]) -> Column:
    """As parse_timestamp_any, as a wall-clock timestamp without time zone."""
    return parse_timestamp_any(c, patterns).cast("timestamp_ntz")
