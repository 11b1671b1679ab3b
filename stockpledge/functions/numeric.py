"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def div0(a: Column, b: Column) -> Column:
    """``a / b``, 0 when ``b`` is 0 and ``a`` is not NULL, NULL when either is NULL.

    Never raises, also with ANSI mode on.
    """
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None))
        .when(b == 0, F.lit(0))
        .otherwise(F.try_divide(a, b))
    )


def negated(x: Column) -> Column:
    """``-x``. Spark's own minus sign and ``abs`` keep 34 digits of a decimal only."""
    return F.lit(Decimal(0)) - x


def magnitude(x: Column) -> Column:
    return F.when(x < 0, negated(x)).otherwise(x)


def whole_division(a: Column, b: Column) -> tuple[Column, Column]:
    """Quotient and remainder of two whole numbers, exact for an ``a`` of up to 38 digits.

    ``a`` is not negative and ``b`` is between 1 and 10**18. Spark's own quotient
    of decimals keeps six places and so has room for 32 digits only; here the
    upper and the lower half of ``a`` are divided in turn, as by hand.
    """
    half = F.lit(Decimal(10) ** 19)
    digits = lambda x, n=38: x.cast(f"decimal({n},0)")
    lower = a % half
    upper = digits((a - lower) / half, 19)
    rest = digits(digits(upper % b, 18) * half + lower)
    first, second = digits((upper - upper % b) / b, 19), digits((rest - rest % b) / b, 19)
    return digits(first * half + second), digits(rest % b, 18)


def rounded_division(a: Column, b: Column) -> Column:
    """Whole ``a`` over ``b``, rounded half away from zero to a whole number; NULL when ``a`` is. ``b`` as in ``whole_division``."""
    quotient, remainder = whole_division(magnitude(a), b)
    value = (quotient + F.when(remainder * 2 >= b, 1).otherwise(0)).cast("decimal(38,0)")
    return F.when(a < 0, negated(value)).otherwise(value)


def rounded_ratio(a: Column, b: Column, places: int = 2) -> Column:
    """``a / b`` rounded once, half away from zero: 0 when ``b`` is 0, NULL when either is NULL.

    The quotient is counted in whole steps of the last place and a remainder,
    so no digit is lost before the rounding. A result too large for a decimal
    is NULL, and so is the ratio of two numbers that both have over 30 digits
    before the point.
    """
    unit = F.lit(Decimal(1).scaleb(-places))
    step = F.try_multiply(magnitude(b), unit)
    rest = F.try_mod(magnitude(a), step)
    # The difference keeps all places; comparing two decimals may first round them.
    steps = F.try_divide(magnitude(a) - rest, step).try_cast("decimal(37,0)") + F.when(rest * 2 - step >= 0, 1).otherwise(0)
    value = F.when((a < 0) != (b < 0), negated(steps)).otherwise(steps).try_cast(f"decimal({37 - places},0)") * unit
    return F.when(a.isNull() | b.isNull(), F.lit(None)).when(b == 0, F.lit(0)).when(
        (magnitude(b) >= F.lit(Decimal(10) ** (32 + places))) & (magnitude(a) < F.lit(Decimal(10) ** 31)), F.lit(0)
    ).otherwise(value)


def rounded_product(quantity: Column, price: Column) -> Column:
    """``quantity`` (3 places) times ``price`` (a double, taken at its written digits), rounded once to cents.

    Half a cent is rounded away from zero. That depends on no digit after the
    third place, so the product is cut there: the price's whole part and its
    fraction are multiplied apart, each within a decimal's digits.
    """
    amount = F.abs(quantity).try_cast("decimal(17,3)")
    exact = F.abs(price.try_cast("decimal(38,20)"))
    whole = F.floor(exact).cast("decimal(18,0)")
    part = F.floor(amount * (exact - whole).cast("decimal(20,20)"), F.lit(3))
    value = F.round(amount * whole + part, 2).cast("decimal(38,2)")
    return F.when((quantity < 0) != (price < 0), -value).otherwise(value)
