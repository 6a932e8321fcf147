"""Exact money arithmetic on Spark columns.

Money stays a decimal from the line to the last aggregate. Rounded figures
are computed in integers, half up, and only the final value becomes a
double, so two engines that agree on the decimals agree on every output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue is quantity (bigint) times unit price (decimal(18,4)).
REVENUE_TYPE = "decimal(38,4)"
_UNITS = "decimal(38,0)"


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity x unit_price as an exact decimal with four places."""
    return (F.col(quantity) * F.col(unit_price)).cast(REVENUE_TYPE)


def _integral_divide(a: Column, b: Column) -> Column:
    """Exact a div b for integral decimals; Spark's `div` truncates to a long."""
    return F.call_function("div", a.cast(_UNITS), b.cast(_UNITS))


def half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """round(num / den, places), halves away from zero, computed exactly.

    num is an exact decimal with at most four places (or an integer) and den a
    positive count. With A = |num| x 10^4 and s = 10^(4 - places), the rounded
    magnitude in steps of 10^-places is (2A + s·den) div (2·s·den).
    Returns a double, or NULL when den is 0 or NULL.
    """
    step = 10 ** (4 - places)
    units = (num.cast(REVENUE_TYPE) * F.lit(10**4)).cast(_UNITS)
    den_units = den.cast(_UNITS)
    steps = _integral_divide(
        F.abs(units) * F.lit(2) + den_units * F.lit(step), den_units * F.lit(2 * step)
    )
    signed = F.when(units < 0, -steps).otherwise(steps)
    return F.when(den_units > 0, signed.cast("double") / F.lit(float(10**places)))


def round_money(amount: Column, places: int = 2) -> Column:
    """Round an exact decimal amount half up to `places` and return a double."""
    return half_up_ratio(amount, F.lit(1), places)


def half_up_percent(part: Column, whole: Column, places: int) -> Column:
    """100 x part / whole, rounded half up to `places`, from integer counts."""
    return half_up_ratio(part.cast(_UNITS) * F.lit(100), whole, places)
