"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from native Spark functions, so the
expressions stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
RATE = "decimal(5,4)"


def col(c: str | Column) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def week_start(d: str | Column) -> Column:
    """Monday on or before a date (Sunday belongs to the preceding Monday)."""
    return F.trunc(col(d), "week")


def month_start(d: str | Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(col(d), "month")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight_micros(d: str | Column) -> Column:
    """Microseconds since the epoch of UTC midnight at the start of a date."""
    return F.unix_date(col(d)).cast("long") * F.lit(86_400_000_000)


def money_sum0(c: str | Column) -> Column:
    """Decimal money sum, 0.00 over no values, widened to decimal(38,2)."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY)


def units_sum0(c: str | Column) -> Column:
    """Integer sum, 0 over no values, as a long."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("long")


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0.0 unless den > 0 (report semantics)."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d > 0, n / d).otherwise(F.lit(0.0))


def blank_divide(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is zero or null (dashboard semantics)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null stays null (greatest/least alone would skip it)."""
    x = col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def blank_add(a: str | Column, b: str | Column) -> Column:
    """a + b where a blank (null) term adds as nothing; null only if both are blank."""
    x, y = col(a), col(b)
    return F.coalesce(x + y, x, y)


def normalize_name(c: str | Column) -> Column:
    """Trim, collapse inner white space to one space and fold case; empty becomes null."""
    s = F.lower(F.trim(F.regexp_replace(col(c), r"\s+", " ")))
    return F.when(s == "", F.lit(None)).otherwise(s)


def orders_with_blank(order_id: str | Column) -> Column:
    """Distinct order ids where a null id counts as one more value (dashboard semantics)."""
    oid = col(order_id)
    return F.count_distinct(oid) + F.max(oid.isNull().cast("int"))
