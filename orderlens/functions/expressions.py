"""Column expressions: strict time parsing, exact money and exact rounding.

Everything here is a plain ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never calls into Python.

Money is held as ``DECIMAL(18,2)`` (exact cents) so that sums and ranks do not
depend on partition or summation order. Rounded outputs are computed with
integer arithmetic on unscaled values, because Spark's decimal division rounds
to six places first and a second rounding to two places can then be off by a
cent ("double rounding").
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted text form of a time: four-digit year, two-digit month, day,
# hour, minute and second. Anything else (bare dates, junk, blanks) is invalid.
DAY_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

MONEY = "decimal(18,2)"
PERCENT = "decimal(5,2)"
_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``TIMESTAMP_NTZ``; anything else is null.

    The shape is checked by a regular expression and the value by a ``try_cast``,
    which rejects impossible calendar values such as ``2022-02-30`` or hour 24.
    Values that are already timestamps pass through as ``TIMESTAMP_NTZ``.
    """
    c = _col(c)
    return F.when(c.cast("string").rlike(DAY_TIME_PATTERN), c.cast("string").try_cast("timestamp_ntz"))


def money(c: Column | str) -> Column:
    """Hold an amount as exact cents, ``DECIMAL(18,2)``; null stays null."""
    return _col(c).cast(MONEY)


cents = money


def line_value(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """Price plus freight in exact cents; null when either part is null, so sums skip it."""
    return (money(price) + money(freight)).cast(MONEY)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a time or date, as ``DATE``."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_index(ts: Column | str, cohort_month: Column | str) -> Column:
    """Calendar months from ``cohort_month`` to ``ts``: year difference x 12 plus month difference."""
    ts, cohort_month = _col(ts), _col(cohort_month)
    return ((F.year(ts) - F.year(cohort_month)) * 12 + (F.month(ts) - F.month(cohort_month))).cast("int")


def half_away_ratio(num: Column, den: Column) -> Column:
    """``num / den`` for exact integers, rounded half away from zero to an integer (``BIGINT``).

    Null when ``den`` is zero or either side is null. Uses 38-digit integer
    arithmetic: ``(2|n| + |d|) div 2|d|`` is the magnitude rounded half up.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative & (n != 0), -magnitude).otherwise(magnitude))


def _unscaled(c: Column, scale: int) -> Column:
    """Exact integer value of ``c * 10**scale`` for integers and decimals of at most ``scale`` places."""
    return (c.cast("decimal(38,2)") * (10**scale)).cast(_WIDE)


def exact_percent(part: Column | str, whole: Column | str, out_type: str = PERCENT) -> Column:
    """``100 x part / whole`` rounded half away from zero to two places, computed exactly.

    ``part`` and ``whole`` must be exact numbers (integers or decimals with at
    most two places). Null when ``whole`` is zero, or when ``out_type`` cannot hold the result.
    """
    p = _unscaled(_col(part), 2)
    w = _unscaled(_col(whole), 2)
    hundredths = half_away_ratio(p * 10000, w)
    return (hundredths.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).try_cast(out_type)


def rounded_cents_ratio(amount: Column | str, count: Column | str) -> Column:
    """``amount / count`` rounded half away from zero to cents, as ``DECIMAL(18,2)``."""
    a = _unscaled(_col(amount), 2)
    c = _unscaled(_col(count), 0)
    return (half_away_ratio(a, c).cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def _round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero, via its shortest decimal text, so 1.005 gives 1.01."""
    return F.round(x.cast("string").cast("decimal(38,10)"), places)


def format_percent(fraction: Column | str, places: int = 0) -> Column:
    """Render a fraction as a percent label: 0.05 -> ``'5%'`` (places=0)."""
    v = _round_half_away(_col(fraction) * 100, places)
    return F.concat(F.format_number(v, places).cast("string"), F.lit("%"))


def format_amount(x: Column | str, places: int = 2, suffix: str = "") -> Column:
    """Render a number with thousands separators and fixed places: ``'1,234.50'``."""
    v = _round_half_away(_col(x), places)
    return F.concat(F.format_number(v, places), F.lit(suffix))
