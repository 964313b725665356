"""SQL statements of what the queries return, for testing them against another engine.

The statements are plain SQL (run on DuckDB in the tests) over views named
after the ledger tables. They are written in a different shape from the
DataFrame code, with correlated subqueries instead of joins, so that the two do
not share a mistake. ``render`` fills in a run's parameters; statements over
several nights are unions of the one-night statement, one per night.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from stocktally.params import AuditParams

SQL_DIR = Path(__file__).parent / "sql"
# Run dates of the watermark series and of the backfill and history queries.
SERIES_RANGE = (dt.date(2024, 1, 1), dt.date(2025, 1, 31))
BACKFILL_RANGE = (dt.date(2024, 12, 1), dt.date(2024, 12, 31))
# Months that the month-end stock report covers.
REPORT_YEAR = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
LAG_DAYS = 7


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _fill(name: str, **values) -> str:
    return _text(name).format(**values)


def _issue_price(params: AuditParams, scoped: bool) -> str:
    scope = f"AND allocation_date >= DATE '{params.cutoff}'" if scoped else ""
    return _fill("audit_issue_price", date_scope=scope)


def _missing(params: AuditParams, scoped: bool) -> str:
    scope = f"AND h.doc_date >= DATE '{params.cutoff}'" if scoped else ""
    return _fill("audit_missing_allocations", date_scope=scope)


def _line_totals(params: AuditParams, scope: str) -> str:
    line_scope = {"watermark": "AND s.line_id > m.watermark",
                  "date": f"AND s.line_date >= DATE '{params.cutoff}'",
                  "none": ""}[scope]
    return _fill("audit_line_totals", cutoff=params.cutoff, line_scope=line_scope)


def _all_findings(params: AuditParams) -> str:
    return _fill("audit_all_findings",
                 delivery_value=_fill("audit_delivery_value", min_delivery_id=params.min_delivery_id),
                 issue_price=_issue_price(params, True),
                 price_corrections=_fill("audit_price_corrections", issue_price=_issue_price(params, True)),
                 missing_allocations=_missing(params, True),
                 line_totals=_line_totals(params, "watermark"),
                 dangling_reservations=_text("audit_dangling_reservations"))


def _nights(params: AuditParams, first: dt.date, last: dt.date) -> str:
    nights = []
    day = first
    while day <= last:
        nights.append(_fill("nightly_findings", as_of=day, all_findings=_all_findings(params.at(day))))
        day += dt.timedelta(days=1)
    return "\nUNION ALL\n".join(f"SELECT * FROM ({night})" for night in nights)


def _series(params: AuditParams) -> str:
    first, last = SERIES_RANGE
    return _fill("line_watermark_series", first=first, last=last, days_back=params.days_back)


def render(name: str, params: AuditParams | None = None) -> str:
    """The SQL of query ``name`` with the parameters of ``params`` filled in."""
    params = params or AuditParams()
    simple = {
        "audit_delivery_value": lambda: _fill("audit_delivery_value", min_delivery_id=params.min_delivery_id),
        "audit_issue_price": lambda: _issue_price(params, True),
        "audit_issue_price_history": lambda: _issue_price(params, False),
        "audit_price_corrections": lambda: _fill("audit_price_corrections", issue_price=_issue_price(params, True)),
        "audit_missing_allocations": lambda: _missing(params, True),
        "audit_missing_allocations_history": lambda: _missing(params, False),
        "audit_line_totals": lambda: _line_totals(params, "watermark"),
        "audit_line_totals_by_date": lambda: _line_totals(params, "date"),
        "audit_line_totals_history": lambda: _line_totals(params, "none"),
        "audit_dangling_reservations": lambda: _text("audit_dangling_reservations"),
        "audit_all_findings": lambda: _all_findings(params),
        "scope_lookback": lambda: _fill("scope_lookback", cutoff=params.cutoff),
        "scope_id_floor": lambda: _fill("scope_id_floor", min_delivery_id=params.min_delivery_id),
        "scope_previous_date": lambda: _fill("scope_previous_date", cutoff=params.cutoff),
        "scope_line_watermark": lambda: _fill("scope_line_watermark", cutoff=params.cutoff),
        "scope_allocation_watermark": lambda: _fill(
            "scope_allocation_watermark", line_watermark=_fill("scope_line_watermark", cutoff=params.cutoff)),
        "line_watermark_series": lambda: _series(params),
        "allocation_watermark_series": lambda: _fill("allocation_watermark_series",
                                                     line_watermark_series=_series(params)),
        "orphan_lines_without_header": lambda: _text("orphan_lines_without_header"),
        "orphan_postings_without_line": lambda: _text("orphan_postings_without_line"),
        "postings_without_delivery": lambda: _text("postings_without_delivery"),
        "unknown_product_refs": lambda: _text("unknown_product_refs"),
        "deliveries_unknown_warehouse": lambda: _text("deliveries_unknown_warehouse"),
        "headers_without_lines": lambda: _text("headers_without_lines"),
        "line_index_drift": lambda: _text("line_index_drift"),
        "duplicate_allocation_rows": lambda: _text("duplicate_allocation_rows"),
        "line_product_code_mismatch": lambda: _text("line_product_code_mismatch"),
        "backdated_postings": lambda: _fill("backdated_postings", lag_days=LAG_DAYS),
        "reconcile_delivery_quantities": lambda: _text("reconcile_delivery_quantities"),
        "dangling_reservation_qty_by_delivery": lambda: _text("dangling_reservation_qty_by_delivery"),
        "delivery_price_drift_summary": lambda: _fill("delivery_price_drift_summary",
                                                      tested_postings=_text("tested_postings")),
        "top_deliveries_by_price_deviation": lambda: _fill("top_deliveries_by_price_deviation",
                                                           tested_postings=_text("tested_postings")),
        "findings_count_by_check": lambda: _fill("findings_count_by_check", all_findings=_all_findings(params)),
        "findings_by_product": lambda: _fill("findings_by_product", all_findings=_all_findings(params)),
        "top_products_by_findings": lambda: _fill("top_products_by_findings", all_findings=_all_findings(params)),
        "nightly_ledger_audit": lambda: _fill("nightly_findings", as_of=params.as_of,
                                              all_findings=_all_findings(params)),
        "audit_backfill": lambda: _nights(params, *BACKFILL_RANGE),
        "findings_history_merge": lambda: _fill("findings_history", last=BACKFILL_RANGE[1],
                                                findings_by_night=_nights(params, *BACKFILL_RANGE)),
        "findings_new_since_previous_run": lambda: _fill(
            "findings_new_since_previous_run", tonight=_all_findings(params),
            last_night=_all_findings(params.at(params.as_of - dt.timedelta(days=1)))),
        "ledger_snapshot_ingest": lambda: _text("ledger_snapshot_counts"),
        "allocations_upsert": lambda: _text("merged_allocations"),
        "stream_issue_price_check": lambda: _issue_price(params, False),
        "stream_issue_price_check_bounded": lambda: _issue_price(params, False).replace("FROM allocations", "FROM allocation_feed"),
        "stream_dangling_reservations": lambda: _text("audit_dangling_reservations"),
        "stream_backdated_postings": lambda: _fill("backdated_postings", lag_days=LAG_DAYS),
        "stream_daily_posting_counts": lambda: _fill("daily_posting_counts", lag_days=LAG_DAYS),
        "stream_line_totals": lambda: _line_totals(params, "none"),
        "stream_missing_allocations": lambda: _missing(params, False),
        "tested_postings": lambda: _text("tested_postings"),
        "audit_stock_value": lambda: _fill("audit_stock_value", min_delivery_id=params.min_delivery_id),
        "postings_dated_before_line": lambda: _text("postings_dated_before_line"),
        "dangling_reservation_owners": lambda: _text("dangling_reservation_owners"),
        "explain_price_findings": lambda: _text("explain_price_findings"),
        "stock_value_distortion": lambda: _text("stock_value_distortion"),
        "error_circumstances": lambda: _fill("error_circumstances", lag_days=LAG_DAYS),
        "lot_price_break": lambda: _fill("lot_price_break", tested_postings=_text("tested_postings")),
        "lookback_coverage": lambda: _text("lookback_coverage"),
        "month_end_stock": lambda: _fill("month_end_stock", first=REPORT_YEAR[0], last=REPORT_YEAR[1]),
    }
    if name not in simple:
        raise KeyError(name)
    return simple[name]()


CHECK_QUERIES = (
    "audit_delivery_value", "audit_issue_price", "audit_issue_price_history", "audit_price_corrections",
    "audit_missing_allocations", "audit_missing_allocations_history", "audit_line_totals",
    "audit_line_totals_by_date", "audit_line_totals_history", "audit_dangling_reservations",
    "audit_all_findings",
)

LEDGER_QUERIES = (
    "scope_lookback", "scope_id_floor", "scope_previous_date", "scope_line_watermark",
    "scope_allocation_watermark", "line_watermark_series", "allocation_watermark_series",
    "orphan_lines_without_header", "orphan_postings_without_line", "postings_without_delivery",
    "unknown_product_refs", "deliveries_unknown_warehouse", "headers_without_lines", "line_index_drift",
    "duplicate_allocation_rows", "line_product_code_mismatch", "backdated_postings",
    "reconcile_delivery_quantities", "dangling_reservation_qty_by_delivery", "delivery_price_drift_summary",
    "top_deliveries_by_price_deviation", "findings_count_by_check", "findings_by_product",
    "top_products_by_findings", "audit_stock_value", "postings_dated_before_line",
    "explain_price_findings", "stock_value_distortion", "lot_price_break", "lookback_coverage", "month_end_stock",
    "dangling_reservation_owners", "error_circumstances",
)

RUN_QUERIES = (
    "nightly_ledger_audit", "audit_backfill", "findings_history_merge", "findings_new_since_previous_run",
    "ledger_snapshot_ingest", "allocations_upsert",
)

STREAM_QUERIES = (
    "stream_issue_price_check", "stream_dangling_reservations", "stream_backdated_postings",
    "stream_daily_posting_counts", "stream_line_totals", "stream_missing_allocations",
    "stream_issue_price_check_bounded",
)

ALL_QUERIES = CHECK_QUERIES + LEDGER_QUERIES + RUN_QUERIES + STREAM_QUERIES
