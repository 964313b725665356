"""Physical plans: no Python in the hot path, no cartesian products, scoped scans pruned."""

import datetime as dt
import re

import pytest

from stocktally import jobs
from stocktally.operators import checks
from stocktally.operators.price_history import month_end_stock
from stocktally.params import AuditParams
from stocktally.plans.nightly import backfill_findings
from stocktally.sources.ledger import read_ledger

from tests.conftest import data_dir

PLANNED = [
    "audit_delivery_value", "audit_issue_price", "audit_issue_price_history", "audit_price_corrections",
    "audit_missing_allocations", "audit_missing_allocations_history", "audit_line_totals",
    "audit_line_totals_by_date", "audit_line_totals_history", "audit_dangling_reservations",
    "audit_all_findings", "orphan_postings_without_line", "postings_without_delivery", "unknown_product_refs",
    "line_index_drift", "duplicate_allocation_rows", "line_product_code_mismatch", "backdated_postings",
    "delivery_price_drift_summary", "top_deliveries_by_price_deviation", "approx_hot_products",
    "approx_price_deviation_quantiles", "sampled_issue_price_error_rate", "learned_price_outlier_score",
    "report_messages", "report_digest", "findings_new_since_previous_run", "line_watermark_series",
    "allocation_watermark_series", "dangling_reservation_qty_by_delivery", "audit_stock_value",
    "postings_dated_before_line",
]


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")  # show pushed filters in full
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_anti_joins_for_missing_counterparts(spark):
    ledger = read_ledger(spark, data_dir("sf0.01"))
    assert "LeftAnti" in plan_text(checks.missing_allocations(ledger, AuditParams()))
    assert "LeftAnti" in plan_text(checks.dangling_reservations(ledger, AuditParams()))


def test_scopes_reach_the_scans(spark):
    ledger = read_ledger(spark, data_dir("sf0.01"))
    params = AuditParams()
    totals = plan_text(checks.line_totals(ledger, params))
    assert "GreaterThan(line_id," in totals and "GreaterThan(owner_id," in totals
    price = plan_text(checks.issue_price(ledger, params))
    assert f"GreaterThanOrEqual(allocation_date,{params.cutoff})" in price
    missing = plan_text(checks.missing_allocations(ledger, params))
    assert "GreaterThanOrEqual(owner_id," in missing and "LessThanOrEqual(owner_id," in missing


def test_price_findings_are_computed_once(spark):
    ledger = read_ledger(spark, data_dir("sf0.01"))
    corrections = checks.price_corrections(ledger, AuditParams())._jdf.queryExecution().optimizedPlan().toString()
    assert corrections.count("Join ") <= 4
    nights = backfill_findings(ledger, AuditParams(), dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    scans = re.findall(r"Relation \[allocation_id#[^\]]*entered_at#", nights._jdf.queryExecution().optimizedPlan().toString())
    assert 1 <= len(scans) <= 4


SCALE_LIKE = {
    # As on a large ledger: no table is small enough to broadcast, and lookup scans are big.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1KB",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "100MB",
}


def test_lookups_are_pruned_by_runtime_filters_at_scale(spark):
    ledger = read_ledger(spark, data_dir("sf0.01"))
    params = AuditParams()
    for key, value in SCALE_LIKE.items():
        spark.conf.set(key, value)
    try:
        price = checks.issue_price(ledger, params)._jdf.queryExecution().optimizedPlan().toString()
        totals = checks.line_totals(ledger, params)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for key in SCALE_LIKE:
            spark.conf.unset(key)
    # The mispriced postings prune the lot, line and product scans; the lines in scope prune
    # the posting, header and product scans.
    assert price.count("might_contain") >= 3
    assert totals.count("might_contain") >= 3


def test_month_end_sums_do_not_widen_with_the_number_of_reports(spark):
    """A row of sums for each report is held while they are added up, not one with the sums of all reports."""
    ledger = read_ledger(spark, data_dir("sf0.001"))

    def sums(months: int) -> int:
        ends = [dt.date(2024, month, 28) for month in range(1, months + 1)]
        plan = plan_text(month_end_stock(ledger, AuditParams(), ends))
        return plan.count("partial_sum(") + plan.count("partial_count(")

    assert 0 < sums(12) == sums(2)
