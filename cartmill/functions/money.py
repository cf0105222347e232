"""Exact monetary arithmetic. Amounts stay decimal from unit price through final aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartmill.schema import PRICE

MONEY = "decimal(38,2)"


def amount(quantity_column: str = "quantity", price_column: str = "price") -> Column:
    return F.col(quantity_column) * F.col(price_column)


def money_sum(value: Column | str) -> Column:
    return F.sum(value).cast(MONEY)


def money_or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0)).cast(MONEY)


def stored_price(price: Column) -> Column:
    """Round a floating-point price to cents, returning null if it does not fit the ``PRICE`` type.

    Spark casts from the shortest decimal representation and rounds half away from zero, so 1.005
    becomes 1.01 even though its binary value is slightly below 1.005.
    """
    return price.try_cast(PRICE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null where ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
