"""Circumstances of wrong prices on small ledgers; the full result is compared with its reference SQL."""

import pytest

from stocktally.operators.circumstances import error_circumstances

from tests.edge_ledger import EDGE_PARAMS, edge_ledger


def test_share_of_wrong_prices_per_set(spark):
    found = {tuple(row)[:3]: tuple(row)[3:] for row in error_circumstances(edge_ledger(spark), EDGE_PARAMS).collect()}
    # Lot 2 has corrections: one posting on the tolerance and three off. Lot 3's only posting is off, and its line is gone.
    assert found["warehouse=1", None, None] == (11, 4, pytest.approx(1.0))
    assert found["deleted=true", None, None] == (1, 1, pytest.approx(11 / 4))
    assert found["corrected=true", "deleted=false", "warehouse=1"] == (4, 3, pytest.approx(3 / 4 * 11 / 4))


def test_nothing_off_and_nothing_tested(spark):
    ledger = edge_ledger(spark)
    right = ledger.replace(allocations=ledger.allocations.where("allocation_id = 3"))
    rows = error_circumstances(right, EDGE_PARAMS).collect()
    assert len(rows) == 41 and all((row.tested, row.off, row.lift) == (1, 0, None) for row in rows)
    assert error_circumstances(ledger.replace(allocations=ledger.allocations.limit(0)), EDGE_PARAMS).count() == 0
