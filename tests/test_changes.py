"""The audit that judges only what changed, on the hand-written ledger."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocktally.plans import changes
from stocktally.plans.changes import audit_changes, audit_history, changed_keys, compare_nights
from stocktally.session import run_dir

from tests.edge_ledger import EDGE_PARAMS, edge_ledger

TONIGHT, BEFORE = EDGE_PARAMS, EDGE_PARAMS.at(EDGE_PARAMS.as_of - dt.timedelta(days=1))


def _rows(spark, path, params):
    return {tuple(row) for row in spark.read.schema(changes.VERDICT_SCHEMA).parquet(f"{path}/as_of={params.as_of}").collect()}


def _night(spark, ledger):
    """Made-up changes: a document is no longer cancelled, a line goes, a lot's price and an order line change."""
    return ledger.replace(
        stock_docs=ledger.stock_docs.withColumn("subkind", F.when(F.col("doc_id") == 4, 1).otherwise(F.col("subkind"))),
        stock_lines=ledger.stock_lines.where("line_id <> 33"),
        deliveries=ledger.deliveries.withColumn("unit_price", F.when(F.col("delivery_id") == 1, Decimal("12"))
                                                .otherwise(F.col("unit_price")).cast("decimal(18,4)")),
        order_lines=ledger.order_lines.limit(0))


def test_changes_follow_to_everything_they_bear_on(spark):
    before, path, full = edge_ledger(spark), run_dir(spark, "changes"), run_dir(spark, "full")
    after = _night(spark, before)
    audit_history(before, BEFORE, path)
    for _ in range(2):  # the second time, the same night runs again
        audit_changes(before, after, TONIGHT, path, BEFORE.as_of)
        audit_history(after, TONIGHT, full)
        assert _rows(spark, path, TONIGHT) == _rows(spark, full, TONIGHT)
    status = {(row.check_id, row.entity_id): row.status for row in compare_nights(spark, path, BEFORE.as_of, TONIGHT.as_of).collect()}
    assert status["A4", 34] == "new" and status["A4", 33] == "resolved" and status["A6", 30] == "new"
    assert status["A2", 1] == "new" and status["A1", 2] == "unchanged"


def test_nothing_changed_judges_nothing(spark):
    ledger = edge_ledger(spark)
    affected = changes.affected_entities(ledger, ledger, TONIGHT)
    assert all(df.count() == 0 for df in affected.values())
    repeated = ledger.allocations.unionByName(ledger.allocations.limit(3))
    assert changed_keys(ledger.allocations, repeated, "allocation_id").count() == 0
    with pytest.raises(FileNotFoundError):
        audit_changes(ledger, ledger, TONIGHT, run_dir(spark, "none"), BEFORE.as_of)
