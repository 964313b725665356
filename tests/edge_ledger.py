"""A small hand-written ledger with one row per boundary, exclusion and NULL case.

All rows are made up for the tests. Run date 2017-01-27 with three days of
look-back gives the cutoff 2017-01-24; the delivery id floor is 1.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from stocktally.params import AuditParams
from stocktally.schema import LEDGER_SCHEMAS
from stocktally.sources.ledger import Ledger

EDGE_PARAMS = AuditParams(as_of=dt.date(2017, 1, 27), days_back=3, min_delivery_id=1)
_DAY = dt.date(2017, 1, 1)


def _date(day: int, month: int = 1, year: int = 2017) -> dt.date:
    return dt.date(year, month, day)


def _delivery(i, product, warehouse, qty_received, qty_on_hand, initial, current):
    return (i, f"L{i}", _DAY, product, warehouse, D("10"), D("5"), D(qty_received), D(qty_on_hand),
            D(initial), None if current is None else D(current))


DELIVERIES = [
    _delivery(1, 1, 1, "5", "5", "50", "49"),        # on the id floor
    _delivery(2, 1, 1, "5", "5", "50", "49"),        # reported
    _delivery(3, 1, 1, "5", "5", "50", "50.004"),    # equal once rounded
    _delivery(4, 1, 1, "5", "5", "50.004", "50.005"),  # reported: straddles a rounding boundary
    _delivery(5, 1, 1, "5", "4", "50", "40"),        # partly issued
    _delivery(6, 1, 1, "6", "5", "50", "49"),        # received quantity differs
    _delivery(7, 9, 9, "5", "5.0004", "50", "49"),   # reported, with no product or warehouse
    _delivery(8, 1, 1, "5", "5", "50", None),        # NULL comparison
]

STOCK_DOCS = [
    (1, "D1", _date(20), 1),   # old
    (2, "D2", _date(22), 1),   # previous active day
    (3, "D3", _date(24), 1),   # on the cutoff
    (4, "D4", _date(25), 0),   # cancelled
    (5, "D5", _date(25), 1),   # no lines
]


def _line(i, doc, day, kind, flag, qty, price, net):
    return (i, doc, 1, "P1", _date(day), kind, flag, None if qty is None else D(qty), D(price), D(net))


STOCK_LINES = [
    _line(10, 1, 20, 0, 0, "1", "10", "10"),          # no posting, but before the cutoff
    _line(20, 2, 22, 0, 0, "1", "10", "11"),          # mismatch, but it is the watermark
    _line(21, 2, 22, 0, 0, "1", "10", "11"),          # line totals: above the watermark
    _line(30, 3, 24, 0, 0, "1", "10", "10"),          # missing posting: only a reservation has this id
    _line(31, 3, 24, 0, 4112, "1", "10", "10"),       # kit bit set among others
    _line(32, 3, 24, 0, 0, "0.0001", "0.001", "0"),   # zero line, on both bounds
    _line(33, 3, 24, 0, 0, "0", "10", "0"),           # missing posting: only the quantity is zero
    _line(34, 4, 25, 0, 0, "1", "10", "10"),          # cancelled document
    _line(35, 3, 24, 0, 0, None, "10", "0"),          # missing posting: NULL quantity, real price
    _line(36, 3, 24, 0, 0, None, "0", "0"),           # NULL quantity, zero price
    _line(40, 3, 24, 0, 0, "2", "10", "20"),          # two postings that add up
    _line(41, 3, 24, 0, 0, "1", "10", "10.004"),      # line totals, with difference 0.00
    _line(42, 3, 24, 0, 0, "1", "10", "9.995"),       # off by 0.009, equal once rounded
    _line(43, 3, 24, 1, 0, "1", "10", "99"),          # kind 1 is not reconciled
]


def _alloc(i, kind, subkind, flag, owner, delivery, day, qty, amount, month=1, year=2017):
    when = _date(day, month, year)
    return (i, kind, subkind, flag, owner, delivery, 1, when, D(qty), D(amount),
            dt.datetime(when.year, when.month, when.day, 12, 0))


ALLOCATIONS = [
    _alloc(1, 37, 0, 0, 20, 1, 22, "1", "10"),        # the allocation watermark
    _alloc(2, 37, 0, 0, 21, 1, 22, "1", "10"),        # short of its line
    _alloc(3, 37, 0, 0, 40, 1, 24, "1", "10"),        # first of two
    _alloc(4, 37, 0, 0, 40, 1, 24, "1", "10"),        # second of two
    _alloc(5, 37, 0, 0, 41, 1, 24, "1", "10.005"),    # rounds up
    _alloc(6, 37, 0, 0, 42, 1, 24, "1", "10.004"),    # rounds down
    _alloc(10, 37, 0, 0, 43, 2, 24, "2", "20.4"),     # exactly on the price tolerance
    _alloc(11, 37, 0, 0, 43, 2, 24, "2", "20.42"),    # issue price
    _alloc(12, 37, 0, 0, 43, 2, 24, "-2", "-19"),     # issue price: negative quantity, low price
    _alloc(13, 37, 0, 0, 43, 2, 24, "0.9", "90"),     # exactly on the quantity bound
    _alloc(14, 37, 0, 0, 43, 2, 24, "0", "5"),        # must not raise a division error
    _alloc(15, 37, 0, 0, 43, 99, 24, "2", "50"),      # delivery missing
    _alloc(16, 37, 0, 0, 43, 2, 23, "2", "50"),       # before the cutoff
    _alloc(17, 37, 0, 0, 99, 3, 24, "2", "50"),       # issue price: no document code, no corrections
    _alloc(20, 37, 89, 16, 43, 2, 10, "0", "1"),      # correction, although old
    _alloc(21, 37, 89, 20, 43, 2, 24, "0", "2"),      # correction
    _alloc(22, 37, 89, 17, 43, 2, 24, "0", "3"),      # bit 16 set, but the flag is not listed
    _alloc(30, 26, 0, 0, 30, 1, 24, "1", "10"),       # reservation whose owner exists
    _alloc(31, 26, 0, 0, 77, 1, 1, "1", "10", 1, 2010),  # dangling, although old
    _alloc(32, 26, 0, 0, None, 1, 24, "1", "10"),     # dangling: NULL owner
]


def edge_frames(spark):
    rows = {
        "deliveries": DELIVERIES,
        "stock_docs": STOCK_DOCS,
        "stock_lines": STOCK_LINES,
        "allocations": ALLOCATIONS,
        "products": [(1, "P1", "made-up product")],
        "warehouses": [(1, "W1")],
        "order_lines": [(30, 1, 1, D("1"))],
        "line_index": [(r[0], r[4]) for r in STOCK_LINES],
    }
    return {name: spark.createDataFrame(data, LEDGER_SCHEMAS[name]) for name, data in rows.items()}


def edge_ledger(spark) -> Ledger:
    return Ledger.from_frames(spark, edge_frames(spark))
