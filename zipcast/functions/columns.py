"""Column expressions shared by the jobs: ZIP text, numbers, ratios, periods.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Census marker for "not available" in the income column.
INCOME_NOT_AVAILABLE = "-666666666"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_zip(c: str | Column) -> Column:
    """ZIP text: drop one trailing '.0', left-pad with '0' to five characters.

    Longer text stays whole (``lpad`` alone would truncate it).
    """
    text = F.regexp_replace(col_(c).cast("string"), r"\.0$", "")
    return F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(text)


def first_five_digits(c: str | Column) -> Column:
    """First run of five consecutive digits in a label, null when none."""
    return F.regexp_substr(col_(c), F.lit(r"[0-9]{5}"))


def to_number(c: str | Column) -> Column:
    """Text or number to DOUBLE; unparseable text and NaN become null."""
    value = col_(c).cast("string").try_cast("double")
    return F.when(~F.isnan(value), value)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when either side is null or the denominator is 0."""
    return F.try_divide(col_(num), col_(den))


def pct_change(now: str | Column, before: str | Column) -> Column:
    """(now / before - 1) x 100, null when either is null or before is 0."""
    return (safe_ratio(now, before) - F.lit(1.0)) * F.lit(100.0)


def period_index(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Months since year 0: orders and spaces (year, month) pairs."""
    return col_(year) * F.lit(12) + col_(month) - F.lit(1)


def month_of_index(idx: Column) -> Column:
    return (idx % F.lit(12) + F.lit(1)).cast("int")


def year_of_index(idx: Column) -> Column:
    return F.floor(idx / F.lit(12)).cast("int")


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a row. Nulls add nothing to Spark's hash, so where they are is hashed too."""
    return F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]))


def rows_digest(columns: list[str]) -> Column:
    """An aggregate that tells whether two tables hold the same rows, in whatever order.

    It is a sum, so tasks combine their shares; repeated rows count.
    """
    return F.coalesce(F.sum(row_hash(columns).cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)")
