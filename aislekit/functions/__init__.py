"""Column expressions built only from Spark's own functions, so they stay
inside whole-stage code generation."""

from aislekit.functions.text import (
    blank_to_null,
    fingerprint,
    is_blank,
    normalize_token,
    parse_boolean,
    strip_ws,
    title_case,
)
from aislekit.functions.parse import (
    parse_date,
    parse_double,
    parse_int_truncated,
    parse_long_truncated,
    parse_timestamp_any,
    parse_timestamp_ntz_any,
)
from aislekit.functions.money import (
    money,
    percent_of,
    round_half_up,
    to_double_rounded,
)
from aislekit.functions.calendar import date_key, month_offset

__all__ = [
    "blank_to_null", "fingerprint", "is_blank", "normalize_token", "parse_boolean", "strip_ws", "title_case",
    "parse_date", "parse_double", "parse_int_truncated", "parse_long_truncated",
    "parse_timestamp_any", "parse_timestamp_ntz_any",
    "money", "percent_of", "round_half_up", "to_double_rounded",
    "date_key", "month_offset",
]
