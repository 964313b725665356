"""The search for postings that explain a line's gap, against trying every choice."""

import random
from decimal import Decimal as D
from itertools import combinations

import numpy as np

from stocktally.operators.line_gaps import fewest_that_fit, surplus_line_postings
from stocktally.schema import LEDGER_SCHEMAS

from tests.edge_ledger import EDGE_PARAMS, _alloc, _line, edge_ledger


def _every_choice(ids, amounts, low, high):
    for size in (1, 2, 3):
        for chosen in combinations(range(len(ids)), size):
            if low <= sum(amounts[at] for at in chosen) <= high:
                return [ids[at] for at in chosen]
    return None


def test_search_equals_trying_every_choice():
    rng = random.Random(5)
    sizes = set()
    for _ in range(3_000):
        count, spread = rng.randint(0, 9), rng.choice([5, 60, 3_000])
        ids = sorted(rng.sample(range(100), count))
        amounts = [rng.randint(-spread, spread) for _ in ids]
        low = rng.randint(-2 * spread, 2 * spread)
        high = low + rng.choice([0, 3, 99])
        expected = _every_choice(ids, amounts, low, high)
        given = np.array(ids, dtype="int64"), np.array(amounts, dtype="int64")
        assert fewest_that_fit(*given, low, high) == expected
        parts = [fewest_that_fit(*given, low, high, start, start + 2) for start in range(0, count, 2)]
        assert min((part for part in parts if part), key=lambda ids: (len(ids), ids), default=None) == expected
        sizes.add(expected and len(expected))
    assert sizes == {None, 1, 2, 3}


def _explained(spark, lines, allocations):
    ledger = edge_ledger(spark).replace(stock_lines=spark.createDataFrame(lines, LEDGER_SCHEMAS["stock_lines"]),
                                        allocations=spark.createDataFrame(allocations, LEDGER_SCHEMAS["allocations"]))
    return {row.line_id: tuple(row)[1:] for row in surplus_line_postings(ledger, EDGE_PARAMS).collect()}


def test_roundings_repeats_and_lines_without_a_choice(spark):
    def posting(i, owner, amount):
        row = _alloc(i, 37, 0, 0, owner, 1, 24, "1", amount or "0")
        return row if amount else (*row[:9], None, row[10])

    lines = [_line(1, 3, 24, 0, 0, "1", "10", "10"), _line(2, 3, 24, 0, 0, "1", "10", "0"), _line(3, 3, 24, 0, 0, "1", "10", "-10"),
             _line(4, 3, 24, 0, 0, "1", "10", "10"), _line(5, 3, 24, 0, 0, "1", "10", "10"), _line(6, 3, 24, 1, 0, "1", "10", "10")]
    allocations = [
        posting(1, 1, "9.995"), posting(2, 1, "7"), posting(2, 1, "7"), posting(3, 1, "7"), posting(4, 1, None),  # two of 7 are too much
        posting(10, 2, "0.005"),                              # nothing is left, and the line has no value
        posting(20, 3, "-9.9949"), posting(21, 3, "-3"), posting(22, 3, "-0.0001"),  # -9.995 rounds to -10, -9.9949 does not
        posting(30, 4, "1"), posting(31, 4, "2"),             # too little booked
        posting(40, 5, None), posting(41, 5, None),           # no amounts at all: not out of balance
        posting(50, 6, "1")]                                  # a kind that is not reconciled
    assert _explained(spark, lines, allocations) == {
        1: (D("14"), 2, 3, None), 2: (D("0.01"), 10, None, None), 3: (D("-3.00"), 21, None, None),
        4: (D("-7"), None, None, None)}


def test_line_with_very_many_postings(spark):
    booked = [_alloc(i, 37, 0, 0, 1, 1, 24, "1", str(2 + i % 7)) for i in range(6_000)] + [_alloc(9_000, 37, 0, 0, 1, 1, 24, "1", "1000.5")]
    total = sum(row[9] for row in booked)
    found = _explained(spark, [_line(1, 3, 24, 0, 0, "1", "10", str(total - D("1016.5")))], booked)
    assert found == {1: (D("1016.5"), 6, 13, 9_000)}
