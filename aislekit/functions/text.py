"""Text clean-up expressions: blanks, tokens, title case, booleans, fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens accepted as booleans after trimming and lower-casing.
TRUE_TOKENS = ("true", "yes", "y", "1")
FALSE_TOKENS = ("false", "no", "n", "0")

# Marker written for NULL inside a fingerprint, and the separator between values.
NULL_MARKER = "<NULL>"
FINGERPRINT_SEPARATOR = "||"

# The white-space characters of Java's \s: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (tabs and line breaks too, unlike ``trim``)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space (tabs and newlines included)."""
    return F.coalesce(F.length(strip_ws(c)) == 0, F.lit(True))


def blank_to_null(c: Column | str) -> Column:
    """Blank text becomes NULL; any other text is kept exactly, untrimmed."""
    c = _col(c)
    # White space sorts before "!", so most text is known to be none by its first character.
    return F.when((c >= "!") | (F.length(strip_ws(c)) > 0), c)


def normalize_token(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case."""
    return F.lower(F.trim(_col(c)))


def parse_boolean(c: Column | str) -> Column:
    """Parse yes/no style tokens; anything unrecognised is NULL."""
    token = F.lower(strip_ws(c))
    return F.when(token.isin(*TRUE_TOKENS), F.lit(True)).when(token.isin(*FALSE_TOKENS), F.lit(False))


def title_case(c: Column | str) -> Column:
    """Trim, then give every maximal run of letters (any script) an upper-case
    first letter and lower-case rest; other characters are unchanged.

    Unlike ``initcap`` this capitalises after hyphens too ('t-shirt' gives
    'T-Shirt') and does not depend on the input's letter case.
    """
    trimmed = strip_ws(c)
    runs = F.regexp_extract_all(trimmed, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.when(trimmed.isNotNull(), F.array_join(fixed, ""))


def fingerprint(columns: Sequence[Column | str]) -> Column:
    """Lower-case hex SHA-256 of the values as text joined by '||', NULL written '<NULL>'."""
    if not columns:
        raise ValueError("a fingerprint needs at least one column")
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_MARKER)) for c in columns]
    return F.sha2(F.concat_ws(FINGERPRINT_SEPARATOR, *parts), 256)


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a whole row as 32 bytes, equal for equal rows only: each value
    is written as text after its length, and NULL has a mark of its own."""
    parts = []
    for c in columns:
        text = _col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))
