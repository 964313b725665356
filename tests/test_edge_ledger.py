"""Boundary, exclusion and NULL cases of every check on the hand-written ledger."""

import datetime as dt
from decimal import Decimal

import pytest

from stocktally.operators import checks, scope

from tests.edge_ledger import EDGE_PARAMS, edge_ledger


@pytest.fixture(scope="module")
def ledger(spark):
    return edge_ledger(spark)


def ids(df, column):
    return sorted(r[column] for r in df.collect())


def test_watermarks(ledger):
    row = scope.scope_line_watermark(ledger, EDGE_PARAMS).first()
    assert (row.cutoff, row.previous_date, row.watermark) == (dt.date(2017, 1, 24), dt.date(2017, 1, 22), 20)
    alloc = scope.scope_allocation_watermark(ledger, EDGE_PARAMS).first()
    assert (alloc.line_watermark, alloc.allocation_watermark, alloc.found) == (20, 1, True)


def test_watermarks_without_earlier_day(ledger):
    early = EDGE_PARAMS.at(dt.date(2017, 1, 23))  # cutoff 2017-01-20: nothing before it
    row = scope.scope_line_watermark(ledger, early).first()
    assert (row.previous_date, row.watermark) == (None, 0)
    alloc = scope.scope_allocation_watermark(ledger, early).first()
    assert (alloc.line_watermark, alloc.allocation_watermark, alloc.found) == (0, 0, False)


def test_delivery_value(ledger):
    result = checks.delivery_value(ledger, EDGE_PARAMS)
    assert ids(result, "delivery_id") == [2, 4, 7]
    labels = {r.delivery_id: (r.product_code, r.warehouse_code) for r in result.collect()}
    assert labels[7] == (None, None) and labels[2] == ("P1", "W1")


def test_issue_price(ledger):
    result = checks.issue_price(ledger, EDGE_PARAMS)
    assert ids(result, "allocation_id") == [11, 12, 17]
    rows = {r.allocation_id: r for r in result.collect()}
    assert rows[17].doc_code is None
    assert rows[11].doc_code == "D3" and rows[11].posting_price == Decimal("10.2100")
    assert rows[12].posting_price == Decimal("9.5000")


def test_price_corrections(ledger):
    result = checks.price_corrections(ledger, EDGE_PARAMS)
    assert sorted((r.finding_id, r.correction_id) for r in result.collect()) == [
        (11, 20), (11, 21), (12, 20), (12, 21)]


def test_missing_allocations(ledger):
    assert ids(checks.missing_allocations(ledger, EDGE_PARAMS), "line_id") == [30, 33, 35]


def test_line_totals(ledger):
    result = checks.line_totals(ledger, EDGE_PARAMS)
    assert sorted((r.line_id, r.difference) for r in result.collect()) == [
        (21, Decimal("-1.0000")), (41, Decimal("0.0000"))]


def test_dangling_reservations(ledger):
    assert ids(checks.dangling_reservations(ledger, EDGE_PARAMS), "allocation_id") == [31, 32]


def test_all_findings_in_report_order(ledger):
    rows = checks.all_findings(ledger, EDGE_PARAMS).collect()
    assert len(rows) == 17
    order = [(r.check_id, r.entity_id, r.parent_id) for r in rows]
    assert order[:3] == [("A1", 2, None), ("A1", 4, None), ("A1", 7, None)]
    assert order[3:10] == [("A2", 11, None), ("A3", 20, 11), ("A3", 21, 11),
                           ("A2", 12, None), ("A3", 20, 12), ("A3", 21, 12), ("A2", 17, None)]
    assert [r.check_id for r in rows[10:]] == ["A4"] * 3 + ["A5"] * 2 + ["A6"] * 2


def test_repeated_allocation_rows_count_once(spark, ledger):
    doubled = ledger.replace(allocations=ledger.allocations.unionByName(ledger.allocations))
    assert ids(checks.issue_price(doubled, EDGE_PARAMS), "allocation_id") == [11, 12, 17]
    assert ids(checks.line_totals(doubled, EDGE_PARAMS), "line_id") == [21, 41]
    assert ids(checks.dangling_reservations(doubled, EDGE_PARAMS), "allocation_id") == [31, 32]
    assert checks.price_corrections(doubled, EDGE_PARAMS).count() == 4
