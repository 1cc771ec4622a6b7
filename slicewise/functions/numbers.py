"""Exact arithmetic helpers: half-up rounding of ratios, metres, menu prices, mileage pay."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Menu prices the service charges: pizza 1 costs 12; every other pizza, NULL and unknown ids
# included, costs 10.
DEFAULT_PRICES: Mapping[int, int] = {1: 12}
DEFAULT_PRICE = 10
# Plain list prices used when pricing lines with surcharges: only pizzas 1 and 2 have one.
LIST_PRICES: Mapping[int, int] = {1: 12, 2: 10}
# Courier pay per km of delivered distance.
PAY_PER_KM = "0.30"

_WIDE = "decimal(38,0)"


def _integral_div(num: Column, den: Column) -> Column:
    """Floor of num / den for non-negative integral operands, without a rounded quotient: the
    remainder is taken off first, so the division is exact."""
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    return ((n - F.pmod(n, d)) / d).cast(_WIDE)


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Works on integers (or exact decimals scaled to integers) so no floating-point step decides a
    tie: 20 km in 32 minutes is 0.63, and 0.585 rounds to 0.59. NULL when ``den`` is NULL or 0.
    """
    scale = 10 ** places
    n = num.cast(_WIDE)
    d = F.when(den != 0, den).cast(_WIDE)
    magnitude = _integral_div(F.abs(n) * (2 * scale) + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return signed.cast("double") / F.lit(float(scale))


def metres(km: Column) -> Column:
    """A ``decimal(10,3)`` km value as whole metres."""
    return (km * 1000).cast("bigint")


def pizza_price(pizza_id: Column, prices: Mapping[int, int] = DEFAULT_PRICES,
                default: int | None = DEFAULT_PRICE) -> Column:
    """Price of a pizza by id; ids not listed cost ``default`` (NULL ids included)."""
    expr = None
    for pid, price in prices.items():
        expr = (F.when(pizza_id == pid, F.lit(price)) if expr is None
                else expr.when(pizza_id == pid, F.lit(price)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def mileage_pay(km: Column, per_km: str = PAY_PER_KM) -> Column:
    """Exact decimal pay for a distance; cast to double only when reported."""
    return km * F.lit(per_km).cast("decimal(6,2)")
