"""Column expressions shared by the operators.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; there is no Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "as_date", "norm_status", "norm_currency", "norm_text", "month_start", "month_diff",
    "first_month_start_from", "cents", "from_units", "half_up_ratio", "pct_text",
    "mean_truncated_micros", "mean_truncated", "OPEN_END", "status_is",
]

# The date that stands for an open end in interval tests.
OPEN_END = _dt.date(9999, 12, 31)


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def norm_text(c) -> Column:
    """Trimmed, lower-cased text; NULL stays NULL."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def norm_status(c="status") -> Column:
    """Statuses are compared trimmed and case-insensitively."""
    return norm_text(c)


def status_is(value: str, c="status") -> Column:
    return norm_status(c) == F.lit(value)


def norm_currency(c="currency") -> Column:
    """ISO currency codes are compared trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def month_start(c) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_diff(a, b) -> Column:
    """Calendar-month boundaries crossed from ``a`` to ``b`` (Jan 31 -> Feb 1 is 1)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))


def first_month_start_from(c) -> Column:
    """The first day of a month that falls on or after the date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.add_months(F.trunc(F.date_sub(c, 1), "month"), 1)


def cents(c="amount") -> Column:
    """A ``decimal(_, 2)`` money value as an exact count of cents."""
    c = F.col(c) if isinstance(c, str) else c
    return (c * F.lit(100)).cast("bigint")


def from_units(c, scale: int) -> Column:
    """An integral count of ``10^-scale`` units as an exact ``decimal(38, scale)``."""
    c = F.col(c) if isinstance(c, str) else c
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (c.cast(f"decimal({38 - scale},0)") * unit).cast(f"decimal(38,{scale})")


def _int_div(num: Column, den: Column) -> Column:
    """Exact integer division of non-negative ``decimal(38,0)`` values."""
    return ((num - num % den) / den).cast("decimal(38,0)")


def half_up_ratio(num, den, scale: int) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are integral.  The result is a ``decimal(38, scale)``
    and NULL when ``den`` is 0 or NULL.  Working in integers avoids both the
    binary rounding of doubles and the double rounding of Spark's decimal
    division, which first rounds to six places.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("decimal(38,0)")
    scaled = (F.abs(n) * F.lit(2 * 10 ** scale)).cast("decimal(38,0)") + F.abs(d)
    whole = _int_div(scaled, (F.abs(d) * 2).cast("decimal(38,0)"))
    return F.when(d != 0, from_units(whole * sign, scale))


def pct_text(num, den, scale: int) -> Column:
    """``num / den x 100`` rounded half-up to ``scale`` places, written as ``12.5%``."""
    num = F.col(num) if isinstance(num, str) else num
    ratio = half_up_ratio(num.cast("decimal(38,0)") * 100, den, scale)
    return F.concat(ratio.cast("string"), F.lit("%"))


def mean_truncated_micros(sum_cents, count) -> Column:
    """Mean of money values, given as a sum of cents and a count, in millionths.

    The division truncates toward zero; the result is NULL when ``count`` is 0.
    """
    s = (F.col(sum_cents) if isinstance(sum_cents, str) else sum_cents).cast("decimal(38,0)")
    c = (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")
    whole = _int_div((F.abs(s) * 10000).cast("decimal(38,0)"), c)
    return F.when(c > 0, (whole * F.signum(s).cast("decimal(38,0)")).cast("decimal(38,0)"))


def mean_truncated(amount_sum, count, scale: int = 6) -> Column:
    """Mean of ``decimal(_, 2)`` values truncated toward zero to ``scale`` places."""
    s = F.col(amount_sum) if isinstance(amount_sum, str) else amount_sum
    c = (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")
    units = (s * F.lit(10 ** scale)).cast("decimal(38,0)")
    whole = _int_div(F.abs(units), c)
    return F.when(c > 0, from_units(whole * F.signum(units).cast("decimal(38,0)"), scale))
