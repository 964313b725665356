"""Ready-to-run jobs: each reads a ledger from a folder of Parquet tables and returns a DataFrame.

Every function takes ``(spark, location)`` and uses the default parameters
(run date 2024-12-31, three days of look-back, id floor 0); the functions they
wrap take a ``Ledger`` and an ``AuditParams`` for any other setting.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stocktally.operators import checks, circumstances, integrity, owners, price_history, pricing, scope
from stocktally.params import AuditParams
from stocktally.plans import history, nightly, report, snapshot, upsert
from stocktally.session import materialize, run_dir
from stocktally.sources.ledger import read_ledger
from stocktally.streaming import checks as streams
from stocktally.streaming.io import table_stream

DEFAULT_PARAMS = AuditParams()
# The range of nights a backfill or a findings history covers by default.
BACKFILL_FIRST = dt.date(2024, 12, 1)
BACKFILL_LAST = dt.date(2024, 12, 31)
# The run dates the watermark series cover by default.
SERIES_FIRST = dt.date(2024, 1, 1)
SERIES_LAST = dt.date(2025, 1, 31)
MONTH_ENDS = [dt.date(2024, month, calendar.monthrange(2024, month)[1]) for month in range(1, 13)]


def audit_delivery_value(spark: SparkSession, location: str) -> DataFrame:
    """Untouched delivery lots whose current value drifted from their initial value."""
    return checks.delivery_value(read_ledger(spark, location), DEFAULT_PARAMS)


def audit_issue_price(spark: SparkSession, location: str) -> DataFrame:
    """Recent postings priced more than 0.2 per unit away from their lot's price."""
    return checks.issue_price(read_ledger(spark, location), DEFAULT_PARAMS)


def audit_issue_price_history(spark: SparkSession, location: str) -> DataFrame:
    """The issue-price check over every posting ever booked."""
    return checks.issue_price(read_ledger(spark, location), DEFAULT_PARAMS, scoped=False)


def audit_price_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Price corrections on the lots of recent issue-price findings."""
    return checks.price_corrections(read_ledger(spark, location), DEFAULT_PARAMS)


def audit_missing_allocations(spark: SparkSession, location: str) -> DataFrame:
    """Recent live document lines that no posting books."""
    return checks.missing_allocations(read_ledger(spark, location), DEFAULT_PARAMS)


def audit_missing_allocations_history(spark: SparkSession, location: str) -> DataFrame:
    """Live document lines of any date that no posting books."""
    return checks.missing_allocations(read_ledger(spark, location), DEFAULT_PARAMS, scoped=False)


def audit_line_totals(spark: SparkSession, location: str) -> DataFrame:
    """Lines above the id watermark whose postings do not add up to their net value."""
    return checks.line_totals(read_ledger(spark, location), DEFAULT_PARAMS)


def audit_line_totals_by_date(spark: SparkSession, location: str) -> DataFrame:
    """Line-total reconciliation of lines dated on or after the cutoff."""
    return checks.line_totals(read_ledger(spark, location), DEFAULT_PARAMS, scope="date")


def audit_line_totals_history(spark: SparkSession, location: str) -> DataFrame:
    """Line-total reconciliation of every line."""
    return checks.line_totals(read_ledger(spark, location), DEFAULT_PARAMS, scope="none")


def audit_dangling_reservations(spark: SparkSession, location: str) -> DataFrame:
    """Reservations whose order line no longer exists."""
    return checks.dangling_reservations(read_ledger(spark, location), DEFAULT_PARAMS)


def audit_all_findings(spark: SparkSession, location: str) -> DataFrame:
    """All six checks as one findings table in report order."""
    return checks.all_findings(read_ledger(spark, location), DEFAULT_PARAMS)


def scope_lookback(spark: SparkSession, location: str) -> DataFrame:
    """Distinct allocation rows dated on or after the cutoff."""
    return scope.scope_lookback(read_ledger(spark, location), DEFAULT_PARAMS)


def scope_id_floor(spark: SparkSession, location: str) -> DataFrame:
    """Delivery lots above the id floor."""
    return scope.scope_id_floor(read_ledger(spark, location), DEFAULT_PARAMS)


def scope_previous_date(spark: SparkSession, location: str) -> DataFrame:
    """The latest active line date before the cutoff."""
    return scope.scope_previous_date(read_ledger(spark, location), DEFAULT_PARAMS)


def scope_line_watermark(spark: SparkSession, location: str) -> DataFrame:
    """The line-id watermark that scopes the line-total check."""
    return scope.scope_line_watermark(read_ledger(spark, location), DEFAULT_PARAMS)


def scope_allocation_watermark(spark: SparkSession, location: str) -> DataFrame:
    """The first posting of the watermark line, with a found flag."""
    return scope.scope_allocation_watermark(read_ledger(spark, location), DEFAULT_PARAMS)


def line_watermark_series(spark: SparkSession, location: str) -> DataFrame:
    """Previous active date and line watermark for every run date of the year."""
    return scope.line_watermark_series(read_ledger(spark, location), SERIES_FIRST, SERIES_LAST,
                                       DEFAULT_PARAMS.days_back)


def allocation_watermark_series(spark: SparkSession, location: str) -> DataFrame:
    """Allocation watermark and found flag for every run date of the year."""
    return scope.allocation_watermark_series(read_ledger(spark, location), SERIES_FIRST, SERIES_LAST,
                                             DEFAULT_PARAMS.days_back, DEFAULT_PARAMS.posting_kind)


# Integrity of the ledger's links.

def orphan_lines_without_header(spark: SparkSession, location: str) -> DataFrame:
    """Document lines whose header is missing."""
    return integrity.orphan_lines_without_header(read_ledger(spark, location))


def orphan_postings_without_line(spark: SparkSession, location: str) -> DataFrame:
    """Postings whose line is missing, and whether the line index still lists it."""
    return integrity.orphan_postings_without_line(read_ledger(spark, location), DEFAULT_PARAMS)


def postings_without_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Postings and reservations whose lot is NULL or missing."""
    return integrity.postings_without_delivery(read_ledger(spark, location), DEFAULT_PARAMS)


def unknown_product_refs(spark: SparkSession, location: str) -> DataFrame:
    """Rows of any ledger table naming a product the catalogue lacks."""
    return integrity.unknown_product_refs(read_ledger(spark, location))


def deliveries_unknown_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Lots whose warehouse is NULL or unknown."""
    return integrity.deliveries_unknown_warehouse(read_ledger(spark, location))


def headers_without_lines(spark: SparkSession, location: str) -> DataFrame:
    """Document headers without lines."""
    return integrity.headers_without_lines(read_ledger(spark, location))


def line_index_drift(spark: SparkSession, location: str) -> DataFrame:
    """Differences between the lines and their date index."""
    return integrity.line_index_drift(read_ledger(spark, location))


def duplicate_allocation_rows(spark: SparkSession, location: str) -> DataFrame:
    """Allocation ids stored more than once, with their number of distinct versions."""
    return integrity.duplicate_allocation_rows(read_ledger(spark, location))


def line_product_code_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Lines whose product code differs from the catalogue's."""
    return integrity.line_product_code_mismatch(read_ledger(spark, location))


def backdated_postings(spark: SparkSession, location: str) -> DataFrame:
    """Postings written more than a week after their booking date."""
    return integrity.backdated_postings(read_ledger(spark, location), DEFAULT_PARAMS)


def reconcile_delivery_quantities(spark: SparkSession, location: str) -> DataFrame:
    """Lots whose posted quantity differs from received minus on-hand quantity."""
    return integrity.reconcile_delivery_quantities(read_ledger(spark, location), DEFAULT_PARAMS)


def dangling_reservation_qty_by_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Quantity and value held by dangling reservations, per lot."""
    return integrity.dangling_reservation_qty_by_delivery(read_ledger(spark, location), DEFAULT_PARAMS)


def audit_stock_value(spark: SparkSession, location: str) -> DataFrame:
    """Lots whose current value differs from on-hand quantity times the lot price."""
    return integrity.stock_value(read_ledger(spark, location), DEFAULT_PARAMS)


def postings_dated_before_line(spark: SparkSession, location: str) -> DataFrame:
    """Postings booked before the date of their line."""
    return integrity.postings_dated_before_line(read_ledger(spark, location), DEFAULT_PARAMS)


# Pricing summaries over the whole history.

def delivery_price_drift_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: tested and off-priced postings, price range and total gap."""
    return pricing.delivery_price_drift_summary(read_ledger(spark, location), DEFAULT_PARAMS)


def top_deliveries_by_price_deviation(spark: SparkSession, location: str) -> DataFrame:
    """The twenty lots with the largest total absolute price gap."""
    return pricing.top_deliveries_by_price_deviation(read_ledger(spark, location), DEFAULT_PARAMS)


def approx_distinct_products_with_findings(spark: SparkSession, location: str) -> DataFrame:
    """Per month: off-priced postings and an approximate count of their products."""
    return pricing.approx_distinct_products_with_findings(read_ledger(spark, location), DEFAULT_PARAMS)


def approx_price_deviation_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Per warehouse: approximate quantiles of the relative price gap."""
    return pricing.approx_price_deviation_quantiles(read_ledger(spark, location), DEFAULT_PARAMS)


def sampled_issue_price_error_rate(spark: SparkSession, location: str) -> DataFrame:
    """Per month: share of off-priced postings estimated from a one-percent sample."""
    return pricing.sampled_issue_price_error_rate(read_ledger(spark, location), DEFAULT_PARAMS)


def approx_hot_products(spark: SparkSession, location: str) -> DataFrame:
    """Products holding a large share of all postings, with approximate counts."""
    return pricing.approx_hot_products(read_ledger(spark, location), DEFAULT_PARAMS)


def learned_price_outlier_score(spark: SparkSession, location: str) -> DataFrame:
    """Tested postings scored against a price model learned per product."""
    return pricing.learned_price_outlier_score(read_ledger(spark, location), DEFAULT_PARAMS)


def dangling_reservation_owners(spark: SparkSession, location: str) -> DataFrame:
    """The open order line that each dangling reservation most likely belongs to."""
    return owners.dangling_reservation_owners(read_ledger(spark, location), DEFAULT_PARAMS)


# What wrong prices did over time.

def error_circumstances(spark: SparkSession, location: str) -> DataFrame:
    """Circumstances, alone and up to three together, with their share of wrongly priced postings."""
    return circumstances.error_circumstances(read_ledger(spark, location), DEFAULT_PARAMS)


def explain_price_findings(spark: SparkSession, location: str) -> DataFrame:
    """Price findings of the whole history, told apart by whether a later correction explains them."""
    return price_history.explain_price_findings(read_ledger(spark, location), DEFAULT_PARAMS)


def stock_value_distortion(spark: SparkSession, location: str) -> DataFrame:
    """Per product and day, how far wrong prices distort a stock value worked back by postings."""
    return price_history.stock_value_distortion(read_ledger(spark, location), DEFAULT_PARAMS)


def lot_price_break(spark: SparkSession, location: str) -> DataFrame:
    """The posting from which on a lot's issues are priced wrongly."""
    return price_history.lot_price_break(read_ledger(spark, location), DEFAULT_PARAMS)


def lookback_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Price findings that the nightly audit sees and misses at each look-back setting."""
    return price_history.lookback_coverage(read_ledger(spark, location), DEFAULT_PARAMS)


def month_end_stock(spark: SparkSession, location: str) -> DataFrame:
    """Stock at every month end of 2024, valued by lots and by postings."""
    return price_history.month_end_stock(read_ledger(spark, location), DEFAULT_PARAMS, MONTH_ENDS)


# Reports over one run's findings.

def _run_findings(spark: SparkSession, location: str) -> DataFrame:
    return checks.all_findings(read_ledger(spark, location), DEFAULT_PARAMS, ordered=False)


def report_messages(spark: SparkSession, location: str) -> DataFrame:
    """One numbered message per finding, in report order."""
    return report.report_messages(_run_findings(spark, location))


def report_digest(spark: SparkSession, location: str) -> DataFrame:
    """One-row digest of the run: subject, capped body, count, whether to notify."""
    return report.report_digest(materialize(_run_findings(spark, location), "findings"), DEFAULT_PARAMS)


def findings_count_by_check(spark: SparkSession, location: str) -> DataFrame:
    """Findings and distinct product codes per check."""
    return report.findings_count_by_check(_run_findings(spark, location))


def findings_by_product(spark: SparkSession, location: str) -> DataFrame:
    """Findings per check and product code."""
    return report.findings_by_product(_run_findings(spark, location))


def top_products_by_findings(spark: SparkSession, location: str) -> DataFrame:
    """The ten product codes with the most findings."""
    return report.top_products_by_findings(_run_findings(spark, location))


# Runs that store their results.

def nightly_ledger_audit(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The nightly run: every check, findings stored by night, digest stored beside them."""
    output = output or run_dir(spark, "nightly")
    return nightly.nightly_audit(read_ledger(spark, location), DEFAULT_PARAMS,
                                 f"{output}/findings", f"{output}/digest")


def audit_backfill(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Findings of every night of December 2024, stored one partition per night."""
    output = output or run_dir(spark, "backfill")
    return nightly.run_backfill(read_ledger(spark, location), DEFAULT_PARAMS, BACKFILL_FIRST, BACKFILL_LAST,
                                f"{output}/findings")


def findings_history_merge(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """First and last sighting of every finding over the nights of December 2024."""
    output = output or run_dir(spark, "history")
    runs = nightly.run_backfill(read_ledger(spark, location), DEFAULT_PARAMS, BACKFILL_FIRST, BACKFILL_LAST,
                                f"{output}/findings")
    nights = nightly.stored_nights(spark, f"{output}/findings")
    history.merge_runs(spark, f"{output}/history", runs, nights)
    return history.read_history(spark, f"{output}/history")


def findings_new_since_previous_run(spark: SparkSession, location: str) -> DataFrame:
    """Findings new tonight or resolved since last night."""
    return nightly.new_since_previous_run(read_ledger(spark, location), DEFAULT_PARAMS)


def ledger_snapshot_ingest(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Land a typed snapshot of the eight ledger tables; per-table counts."""
    output = output or run_dir(spark, "snapshot")
    return snapshot.ingest_snapshot(read_ledger(spark, location), output, DEFAULT_PARAMS.as_of)


def allocations_upsert(spark: SparkSession, location: str, output: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the allocation extract, batch by batch, into a table keyed by allocation id."""
    output = output or run_dir(spark, "upsert")
    stream = table_stream(spark, location, "allocations", max_files_per_trigger)
    upsert.start_allocations_upsert(stream, f"{output}/table", f"{output}/checkpoint").awaitTermination()
    return upsert.read_allocations_table(spark, f"{output}/table")


# Streaming checks, run until the available input is read.

def _stream_dirs(spark: SparkSession, name: str, output: str | None) -> tuple[str, str]:
    output = output or run_dir(spark, name)
    return f"{output}/sink", f"{output}/checkpoint"


def stream_issue_price_check(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Mispriced postings flagged as allocation rows arrive."""
    sink, checkpoint = _stream_dirs(spark, "stream-issue-price", output)
    streams.start_issue_price_check(read_ledger(spark, location), DEFAULT_PARAMS,
                                    streams.allocation_stream(spark, location), sink, checkpoint).awaitTermination()
    return streams.issue_price_result(spark, sink)


def stream_issue_price_check_bounded(spark: SparkSession, location: str, output: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Mispriced postings of the allocation feed, which repeats rows, with ids remembered for 48 hours."""
    output = output or run_dir(spark, "stream-feed")
    feed = table_stream(spark, location, "allocation_feed", max_files_per_trigger)
    streams.start_issue_price_check_of_feed(read_ledger(spark, location), DEFAULT_PARAMS, feed, f"{output}/sink",
                                            f"{output}/seen", f"{output}/checkpoint").awaitTermination()
    return streams.issue_price_result(spark, f"{output}/sink")


def stream_dangling_reservations(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Dangling reservations flagged as allocation rows arrive."""
    sink, checkpoint = _stream_dirs(spark, "stream-dangling", output)
    streams.start_dangling_reservations(read_ledger(spark, location), DEFAULT_PARAMS,
                                        streams.allocation_stream(spark, location), sink,
                                        checkpoint).awaitTermination()
    return streams.dangling_result(spark, sink)


def stream_backdated_postings(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Back-dated postings flagged as allocation rows arrive."""
    sink, checkpoint = _stream_dirs(spark, "stream-backdated", output)
    streams.start_backdated_postings(DEFAULT_PARAMS, streams.allocation_stream(spark, location), sink,
                                     checkpoint).awaitTermination()
    return streams.backdated_result(spark, sink)


def stream_daily_posting_counts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Per booking date, on-time and late posting counts and the on-time value."""
    sink, checkpoint = _stream_dirs(spark, "stream-daily", output)
    streams.start_daily_posting_counts(DEFAULT_PARAMS, streams.allocation_stream(spark, location), sink,
                                       checkpoint).awaitTermination()
    return streams.daily_counts_result(spark, sink)


def stream_line_totals(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Lines out of balance, kept current as postings arrive."""
    sink, checkpoint = _stream_dirs(spark, "stream-line-totals", output)
    streams.start_line_totals(read_ledger(spark, location), DEFAULT_PARAMS,
                              streams.allocation_stream(spark, location), sink, checkpoint).awaitTermination()
    return streams.line_totals_result(spark, sink)


def stream_missing_allocations(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Live lines without a posting, kept current as lines and postings arrive."""
    sink, checkpoint = _stream_dirs(spark, "stream-missing", output)
    streams.start_missing_allocations(read_ledger(spark, location), DEFAULT_PARAMS,
                                      table_stream(spark, location, "stock_lines"),
                                      streams.allocation_stream(spark, location), sink,
                                      checkpoint).awaitTermination()
    return streams.missing_result(spark, sink)
