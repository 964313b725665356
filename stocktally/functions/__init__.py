"""Column expressions and small DataFrame helpers shared by the checks."""

from stocktally.functions.exprs import (
    dec, money, half_up, rounded_differs, rounded_equal, abs_gap, gap_exceeds, bit_clear,
    zero_line, utc_date, days_between, text_or,
)
from stocktally.functions.frames import lookup, number_rows, sized_broadcast

__all__ = [
    "dec", "money", "half_up", "rounded_differs", "rounded_equal", "abs_gap", "gap_exceeds",
    "bit_clear", "zero_line", "utc_date", "days_between", "text_or", "lookup", "number_rows",
    "sized_broadcast",
]
