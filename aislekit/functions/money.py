"""Exact money arithmetic.

Money is carried as decimals from the first multiplication to the final
rounding (halves away from zero) and only then turned into doubles, so
results do not depend on binary floating-point rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used when two exact sums are divided: wide enough to keep
# twelve fractional digits so the final two-place rounding happens once.
RATIO_OPERAND = "decimal(26,8)"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """A double or text amount as an exact decimal with the given scale."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal, halves away from zero."""
    return F.round(_col(c), places)


def to_double_rounded(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal (halves away from zero), then return a double."""
    return F.round(_col(c), places).cast("double")


def percent_of(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """100 x part / whole rounded half away from zero; NULL when whole is 0 or NULL."""
    p = _col(part).cast(RATIO_OPERAND)
    w = _col(whole).cast(RATIO_OPERAND)
    ratio = F.when(w != 0, p * F.lit(Decimal(100)) / w)
    return F.round(ratio, places).cast("double")
