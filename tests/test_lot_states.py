"""The history of lots from nightly snapshots that come late, twice or out of order."""

import datetime as dt
from decimal import Decimal as D
from itertools import permutations

import pytest

from stocktally.plans.lot_states import add_snapshot, lot_state_history, lots_on, stored_nights
from stocktally.schema import LEDGER_SCHEMAS
from stocktally.session import run_dir

from tests.edge_ledger import EDGE_PARAMS

FIRST, SECOND, THIRD = (dt.date(2017, 1, day) for day in (2, 3, 5))


def _lots(spark, **values):
    """Untouched lots worth 50 at first, with their current value."""
    rows = [(int(lot[1:]), lot, None, 1, None, D("10"), D("5"), D("5"), D("5"), D("50"), None if now is None else D(now))
            for lot, now in values.items()]
    return spark.createDataFrame(rows, LEDGER_SCHEMAS["deliveries"])


def _nights(spark):
    return {FIRST: _lots(spark, L1="50", L2="50", L3=None), SECOND: _lots(spark, L1="49", L3=None, L4="50"),
            THIRD: _lots(spark, L1="49", L2="50", L3="50", L4="50")}


EXPECTED = {
    (1, FIRST, FIRST, D("50"), False, SECOND), (1, SECOND, THIRD, D("49"), True, SECOND),
    (2, FIRST, FIRST, D("50"), False, None), (2, THIRD, THIRD, D("50"), False, None),
    (3, FIRST, SECOND, None, False, None), (3, THIRD, THIRD, D("50"), False, None), (4, SECOND, THIRD, D("50"), False, None)}


def _history(spark, path):
    return {tuple(row) for row in lot_state_history(spark, path, EDGE_PARAMS).drop("qty_on_hand").collect()}


@pytest.mark.parametrize("order", [*permutations([FIRST, SECOND, THIRD]), [FIRST, SECOND, FIRST, THIRD, SECOND]])
def test_nights_may_come_late_or_twice(spark, order):
    nights, path = _nights(spark), run_dir(spark, "states")
    for night in order:
        add_snapshot(nights[night], path, night)
    assert _history(spark, path) == EXPECTED
    for night, lots in nights.items():
        assert {tuple(row) for row in lots_on(spark, path, night).collect()} == {tuple(row) for row in lots.collect()}
    assert lots_on(spark, path, dt.date(2017, 1, 4)).count() == 3 and lots_on(spark, path, dt.date(2017, 1, 1)).count() == 0


def test_corrected_and_empty_snapshots(spark):
    nights, path = _nights(spark), run_dir(spark, "states")
    assert _history(spark, path) == set()
    for night in (FIRST, THIRD):
        add_snapshot(nights[night], path, night)
    add_snapshot(nights[THIRD].limit(0), path, SECOND)
    assert lots_on(spark, path, SECOND).count() == 0 and lots_on(spark, path, THIRD).count() == 4
    add_snapshot(nights[SECOND], path, SECOND)
    assert _history(spark, path) == EXPECTED and list(stored_nights(spark, path)) == [FIRST, SECOND, THIRD]
