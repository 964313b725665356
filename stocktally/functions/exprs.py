"""Column expressions for exact money and quantity tests.

All arithmetic stays in DECIMAL so that rounding is half away from zero on the
stored digits, and every predicate is a built-in expression that runs inside
whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktally.schema import MONEY


def dec(value) -> Column:
    """A DECIMAL literal; floats would bring binary rounding into exact tests."""
    return F.lit(Decimal(str(value)))


def money(column: Column) -> Column:
    """Cast to the ledger's DECIMAL(18,4)."""
    return column.cast(MONEY)


def half_up(column: Column, scale: int) -> Column:
    """Round half away from zero to ``scale`` places, as DECIMAL(18,4)."""
    return money(F.round(column, scale))


def rounded_differs(left: Column, right: Column, scale: int) -> Column:
    return F.round(left, scale) != F.round(right, scale)


def rounded_equal(left: Column, right: Column, scale: int) -> Column:
    return F.round(left, scale) == F.round(right, scale)


def abs_gap(amount: Column, qty: Column, unit_price: Column) -> Column:
    """|amount - qty * unit_price|: how far a booked value is from the lot price."""
    return F.abs(amount - qty * unit_price)


def gap_exceeds(amount: Column, qty: Column, unit_price: Column, tolerance) -> Column:
    """True when the implied unit price amount/qty is more than ``tolerance`` from the lot price.

    Written as |amount - qty * price| > tolerance * |qty| so that it never divides:
    the quantity guard that sits beside it is not guaranteed to run first, and a
    zero quantity must not raise.
    """
    return abs_gap(amount, qty, unit_price) > dec(tolerance) * F.abs(qty)


def bit_clear(column: Column, mask: int) -> Column:
    return column.bitwiseAND(F.lit(mask)) == 0


def zero_line(qty: Column, unit_price: Column, zero_qty, zero_price) -> Column:
    """A line with no quantity and no price; NULL when either side is unknown."""
    return (F.abs(qty) <= dec(zero_qty)) & (F.abs(unit_price) <= dec(zero_price))


_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(_MICROS_PER_DAY)).cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


def text_or(column: Column, placeholder: str = "-") -> Column:
    """Text of a value for messages; NULL becomes a visible placeholder."""
    return F.coalesce(column.cast("string"), F.lit(placeholder))
