"""Exact decimal arithmetic for money and ratios.

Spark divides two longs as doubles, so every ratio here casts its operands
to decimals first.  ``F.round`` rounds decimals half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(17,2)"
WIDE_MONEY = "decimal(27,2)"
COUNT = "decimal(20,0)"


def _whole(numerator: Column, denominator: Column) -> Column:
    """How often a positive decimal fits into another one."""
    return ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")


def ratio(numerator: Column, denominator: Column, places: int, kind: str = MONEY) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``
    and stored as ``kind``; NULL when either is NULL or the denominator is
    zero.  Division of wide decimals would keep six places, so the remainder
    decides the last one."""
    size, by = F.abs(numerator) * F.lit(10 ** places), F.abs(denominator)
    up = F.when(size % by * 2 >= by, 1).otherwise(0)
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    value = (_whole(size, by) + up).cast("decimal(28,0)") * sign
    return F.when(denominator != 0, (value * F.lit(Decimal(1).scaleb(-places))).cast(kind))


def percent_change(now: Column, before: Column) -> Column:
    """Change in percent of ``before``, to one place."""
    return ratio((now - before) * 100, before, 1)


def count_dec(c: Column) -> Column:
    """A count or unit total as an exact decimal."""
    return c.cast(COUNT)


def round_money(c: Column, parts: Column | int = 1000) -> Column:
    """Round a total of at most ``parts`` discounts half away from zero to cents.

    Each discount ends after 18 places, so a total may lie just below the amount it
    stands for.  Only a total as near to half a cent as that can explain counts as
    half a cent; every other is rounded once, as it is."""
    total = c.cast("decimal(36,18)")
    cut_off = (F.lit(parts) if isinstance(parts, int) else parts).cast("decimal(18,0)") * F.lit(Decimal("1e-18"))
    near = F.round(total, 3)
    return F.round(F.when(F.abs(total - near) <= cut_off, near).otherwise(total), 2).cast(MONEY)


def coupon_discount(promo_type: Column, promo_size: Column, rpa_sat: Column, qty: Column) -> Column:
    """Discount granted by one coupon on one receipt line.

    Type ``001`` takes ``promo_size`` off as an amount; type ``002`` takes
    ``promo_size`` percent off one unit, ``promo_size * rpa_sat / (qty * 100)``.
    Any other type, a NULL input or a zero quantity gives NULL.  The result
    has 18 decimal places whatever the size of its inputs.
    """
    exact = "decimal(38,18)"
    cents = (rpa_sat * 100).cast("decimal(18,0)")
    amount = F.abs(promo_size.cast("decimal(19,0)") * cents)
    units = F.abs(qty.cast("decimal(19,0)")) * F.lit(10000)
    # Long division: the whole part, then twice nine places of the remainder.
    rest = amount % units * F.lit(10 ** 9)
    last = rest % units * F.lit(10 ** 9)
    places = (_whole(rest, units) * F.lit(10 ** 9) + _whole(last, units)).cast("decimal(18,0)")
    size = (_whole(amount, units).cast("decimal(19,0)")
            + (places * F.lit(Decimal("1e-18"))).cast("decimal(18,18)"))
    sign = F.when(F.signum(promo_size) * F.signum(rpa_sat) * F.signum(qty) < 0, -size).otherwise(size)
    return (F.when(promo_type == "001", promo_size.cast(exact))
             .when((promo_type == "002") & (qty != 0), sign.cast(exact)))
