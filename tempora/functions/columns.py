"""Column expressions shared by the operators. All are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so it must not survive a read."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def month_start(ts: str | Column) -> Column:
    return F.trunc(col(ts), "month")


def month_end(ts: str | Column) -> Column:
    return F.last_day(col(ts))


def quarter_start(ts: str | Column) -> Column:
    return F.trunc(col(ts), "quarter")


def quarter_end(ts: str | Column) -> Column:
    return F.last_day(F.add_months(F.trunc(col(ts), "quarter"), 2))


def business_day(ts: str | Column) -> Column:
    """Saturday and Sunday fall back to the Friday before; weekdays stay."""
    c = col(ts)
    return F.date_sub(c, F.greatest(F.weekday(c) - 4, F.lit(0)))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is zero or either side is NULL."""
    return F.try_divide(col(a), col(b))


def shift_to_previous_month_start(ts: str | Column) -> Column:
    """First day of the month holding the day before ``ts``: Jan 31 -> Jan 1, Mar 1 -> Feb 1."""
    return F.trunc(F.date_sub(col(ts), 1), "month")


def clean_code(c: str | Column) -> Column:
    """Trimmed, upper-cased text, used for catalog frequency codes such as ' m'."""
    return F.upper(F.trim(col(c)))


def rate_spread(long, short, percent: bool = True) -> Column:
    """Long rate minus short rate; rates quoted in percent become fractions first."""
    spread = col(long) - col(short)
    return spread / F.lit(100.0) if percent else spread
