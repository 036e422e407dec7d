"""Column expressions for the messy text fields of scraped publication records.

Every function maps Column -> Column and stays a built-in Spark expression, so
plans keep whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U), \s covers Unicode white space, no-break space included.
_EDGE_WS = r"(?U)^\s+|\s+$"
_WS_RUN = r"(?U)\s+"
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"
_DIGITS = r"^[0-9]+$"
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

SJR_TYPE = "decimal(18,6)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.regexp_replace(_c(c), _EDGE_WS, "")


def collapse_ws(c) -> Column:
    """Turn every run of white space into one space and trim the ends."""
    return ws_trim(F.regexp_replace(_c(c), _WS_RUN, " "))


def null_if_empty(c) -> Column:
    """'' becomes NULL; every other value, blanks included, is kept as is."""
    return F.nullif(_c(c), F.lit(""))


def is_blank(c) -> Column:
    """True when the value is NULL or holds only white space."""
    c = _c(c)
    return c.isNull() | (ws_trim(c) == "")


def is_titled(c="title") -> Column:
    """The reports' title filter: not NULL and not '' (a lone space counts)."""
    c = _c(c)
    return c.isNotNull() & (c != "")


def int_text(c, signed: bool = True) -> Column:
    """Integer from trimmed text made only of digits (and an optional sign).

    '2019.0', 'n/a' and '' give NULL; so does a value too large for an int.
    """
    t = ws_trim(_c(c))
    pattern = _SIGNED_DIGITS if signed else _DIGITS
    return F.when(t.rlike(pattern), t.try_cast("int"))


def digits_only(c) -> Column:
    """True when the trimmed text is one or more ASCII digits."""
    return ws_trim(_c(c)).rlike(_DIGITS)


def locale_decimal(c, decimal: str = ",", group: str = ".", dtype: str = SJR_TYPE) -> Column:
    """Exact decimal from text with locale separators: '1.234,5' is 1234.5.

    Group separators are deleted, the decimal separator becomes '.', and the
    result must be a plain number; anything else, or '', gives NULL.
    """
    t = ws_trim(_c(c))
    if group:
        t = F.replace(t, F.lit(group), F.lit(""))
    if decimal != ".":
        t = F.replace(t, F.lit(decimal), F.lit("."))
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast(dtype))


def sjr_score(c="sjr") -> Column:
    """SJR rank score: decimal comma, '.' as thousands separator."""
    return locale_decimal(c, ",", ".")


def split_tokens(c, sep: str = ";", trim: bool = True) -> Column:
    """Split packed text into tokens: trimmed, empty ones dropped, order kept.

    NULL text gives NULL, which explodes to no rows. With trim=False tokens
    keep their white space (only '' tokens are dropped).
    """
    parts = F.split(_c(c), _regex_quote(sep))
    if trim:
        parts = F.transform(parts, ws_trim)
    return F.filter(parts, lambda x: x != "")


def token_set(c, sep: str = ";") -> Column:
    """Distinct trimmed non-empty tokens sorted by code point; NULL gives []."""
    return F.coalesce(
        F.array_sort(F.array_distinct(split_tokens(c, sep))),
        F.array().cast("array<string>"),
    )


def sorted_set(arr) -> Column:
    """Distinct array entries sorted by code point."""
    return F.array_sort(F.array_distinct(_c(arr)))


def empty_if_null(arr) -> Column:
    """NULL list becomes the empty list."""
    return F.coalesce(_c(arr), F.array().cast("array<string>"))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)
