"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters or decimal digits; a token is a maximal run of them.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: str | Column, mapping: Mapping[str, str], default: str | Column | None = None) -> Column:
    """Code to label by exact match; unmatched codes give ``default`` (the code itself when None)."""
    c = col(c)
    out = None
    for code, label in mapping.items():
        out = F.when(c == F.lit(code), F.lit(label)) if out is None else out.when(c == F.lit(code), F.lit(label))
    fallback = c if default is None else (default if isinstance(default, Column) else F.lit(default))
    return fallback if out is None else out.otherwise(fallback)


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c).cast("date"), "month")


def week_start(c: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(col(c).cast("date"), "week")


def hours_crossed(start: str | Column, end: str | Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: both truncated to the hour, then subtracted."""
    return F.timestamp_diff("HOUR", F.date_trunc("hour", col(start)), F.date_trunc("hour", col(end)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def money(c: str | Column) -> Column:
    """Two decimals with comma thousands separators, rounded half away from zero: '1,234,567.50', '-12.00'."""
    return F.format_number(F.round(col(c), 2), 2)


def html_escape(c: str | Column) -> Column:
    """Escape the five HTML special characters so stored text cannot add markup."""
    out = F.replace(col(c).cast("string"), F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def tokens(c: str | Column) -> Column:
    """Maximal runs of Unicode letters or digits, each lower-cased; empty for null text."""
    runs = F.regexp_extract_all(F.coalesce(col(c), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def is_blank(c: str | Column) -> Column:
    return F.coalesce(F.trim(col(c)) == F.lit(""), F.lit(False))
