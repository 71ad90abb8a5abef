"""Exact line and report arithmetic.

Amounts stay DECIMAL until the very end, so sums are exact whatever the
order in which partial sums are combined; they are cast to DOUBLE only when
a result is handed out. With the declared input types a line gross is
DECIMAL(27,7) and a line discount DECIMAL(37,11).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.params import TRAILING_DAYS

# Exact decimal type used when two sums with different scales are subtracted.
NET_TYPE = "decimal(37,11)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_gross(qty="qty", price_unit="price_unit") -> Column:
    """Quantity times unit price; null when either is null."""
    return _c(qty) * _c(price_unit)


def line_discount(gross=None, discount="discount") -> Column:
    """Line gross times the discount percentage over 100; null when either is null."""
    gross = line_gross() if gross is None else _c(gross)
    return gross * _c(discount) * F.lit("0.01").cast("decimal(3,2)")


def net_amount(gross, discounts) -> Column:
    """Gross minus discounts without losing decimal scale; null when either is null."""
    return _c(gross).cast(NET_TYPE) - _c(discounts).cast(NET_TYPE)


def per_day(total) -> Column:
    """A trailing total spread over the fixed 30-day window, as DOUBLE."""
    return _c(total).cast("double") / F.lit(float(TRAILING_DAYS))


def total_cost(units="units", unit_cost="unit_cost") -> Column:
    """Units sold times the template's current unit cost."""
    return _c(units) * _c(unit_cost)


def list_margin(units="units", list_price="list_price", unit_cost="unit_cost") -> Column:
    """List value minus cost of the units sold, at current template prices."""
    return _c(units) * _c(list_price) - _c(units) * _c(unit_cost)


def money_text(amount) -> Column:
    """Currency text: '-' for negative amounts, '$', thousands separators, two decimals.

    The exact amount is rounded to cents half away from zero first, so the
    text never shows a rounding of an already rounded binary float.
    """
    cents = F.round(_c(amount).cast("decimal(38,11)"), 2)
    sign = F.when(cents < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit("$"), F.format_number(F.abs(cents), 2))
