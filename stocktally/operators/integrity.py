"""Referential and bookkeeping integrity of the ledger.

The six checks assume links hold: a posting's line exists, a line's header
exists, a lot's warehouse and product are known. These operators report where
they do not, which is also where the checks go blind (a line without a header
never reaches the missing-posting check, a posting without a lot is never
price-tested). All are anti joins or grouped counts over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.functions.exprs import days_between, half_up, money, rounded_differs, utc_date
from stocktally.functions.frames import lookup
from stocktally.operators.checks import postings
from stocktally.operators.patterns import child_totals, unmatched
from stocktally.operators.scope import id_floor
from stocktally.params import AuditParams
from stocktally.sources.ledger import Ledger


def orphan_lines_without_header(ledger: Ledger) -> DataFrame:
    """Lines whose document header is missing (or whose doc_id is NULL)."""
    lines = ledger.stock_lines.select("line_id", "doc_id", "line_date", "product_code")
    return unmatched(lines, ledger.stock_docs, "doc_id", "doc_id")


def orphan_postings_without_line(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Postings whose line does not exist, and whether the line index still lists the owner."""
    booked = postings(ledger, params).select("allocation_id", "owner_id", "delivery_id",
                                             "allocation_date", "amount")
    orphans = unmatched(booked, ledger.stock_lines, "owner_id", "line_id")
    indexed = ledger.line_index.select("line_id").withColumn("__listed", F.lit(True))
    flagged = lookup(orphans, indexed, "owner_id", "line_id", {"in_index": "__listed"})
    return flagged.select("allocation_id", "owner_id", "delivery_id", "allocation_date", "amount",
                          F.coalesce(F.col("in_index"), F.lit(False)).alias("in_index")).distinct()


def postings_without_delivery(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Postings and reservations whose lot is NULL or missing; the price check skips them."""
    rows = (ledger.allocations
            .where(F.col("kind").isin(params.posting_kind, params.reservation_kind))
            .select("allocation_id", "kind", "delivery_id", "owner_id", "allocation_date", "qty", "amount"))
    return unmatched(rows, ledger.deliveries, "delivery_id", "delivery_id").distinct()


def unknown_product_refs(ledger: Ledger) -> DataFrame:
    """Rows of lots, lines, allocations and order lines naming a product the catalogue lacks.

    The four tables are stacked first, so the catalogue is shuffled once for a
    single anti join. NULL product ids are not references and are skipped.
    """
    sources = [("deliveries", "delivery_id"), ("stock_lines", "line_id"),
               ("allocations", "allocation_id"), ("order_lines", "order_line_id")]
    stacked = None
    for table, key in sources:
        part = (ledger.table(table).where(F.col("product_id").isNotNull())
                .select(F.lit(table).alias("source_table"), F.col(key).alias("row_id"), "product_id"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return unmatched(stacked, ledger.products, "product_id", "product_id").distinct()


def deliveries_unknown_warehouse(ledger: Ledger) -> DataFrame:
    """Lots whose warehouse is NULL or not in the warehouse dictionary."""
    lots = ledger.deliveries.select("delivery_id", "delivery_code", "warehouse_id")
    return unmatched(lots, ledger.warehouses, "warehouse_id", "warehouse_id")


def headers_without_lines(ledger: Ledger) -> DataFrame:
    """Document headers with no lines at all, cancelled ones included."""
    docs = ledger.stock_docs.select("doc_id", "doc_code", "doc_date", "subkind")
    return unmatched(docs, ledger.stock_lines, "doc_id", "doc_id")


def line_index_drift(ledger: Ledger) -> DataFrame:
    """Where the date index of lines disagrees with the lines: absent, extra, or dated differently."""
    lines = ledger.stock_lines.select("line_id", F.col("line_date"), F.lit(True).alias("__in_lines"))
    index = ledger.line_index.select("line_id", F.col("line_date").alias("index_date"),
                                     F.lit(True).alias("__in_index"))
    both = lines.join(index, "line_id", "full_outer")
    issue = (F.when(F.col("__in_index").isNull(), F.lit("missing_from_index"))
             .when(F.col("__in_lines").isNull(), F.lit("not_in_lines"))
             .when(~F.col("line_date").eqNullSafe(F.col("index_date")), F.lit("date_differs")))
    return (both.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("line_id", "issue", "line_date", "index_date"))


def duplicate_allocation_rows(ledger: Ledger) -> DataFrame:
    """Allocation ids that occur in more than one row, with the number of distinct versions.

    Identical rows (NULLs equal) are counted first, and exact copies collapse on
    each executor before any shuffle, so an id repeated a great many times never
    lands in one task; the count per id then shuffles one row per version.
    """
    allocations = ledger.allocations
    per_version = allocations.groupBy(*allocations.columns).agg(F.count(F.lit(1)).alias("__rows"))
    per_id = per_version.groupBy("allocation_id").agg(F.sum("__rows").alias("copies"),
                                                      F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("copies") > 1).select("allocation_id", "copies", "versions")


def _canonical(code):
    return F.upper(F.regexp_replace(code, r"^\s+|\s+$", ""))


def line_product_code_mismatch(ledger: Ledger) -> DataFrame:
    """Lines whose own product code differs from their product's catalogue code.

    ``cosmetic`` marks differences of case or surrounding white space only.
    """
    lines = ledger.stock_lines.select("line_id", "product_id", F.col("product_code").alias("line_code"))
    catalogue = ledger.products.select("product_id", F.col("product_code").alias("catalogue_code"))
    joined = lines.join(catalogue, "product_id", "inner")
    differs = ~F.col("line_code").eqNullSafe(F.col("catalogue_code"))
    cosmetic = (F.col("line_code").isNotNull() & F.col("catalogue_code").isNotNull()
                & (_canonical(F.col("line_code")) == _canonical(F.col("catalogue_code"))))
    return (joined.where(differs)
            .select("line_id", "product_id", "line_code", "catalogue_code",
                    F.coalesce(cosmetic, F.lit(False)).alias("cosmetic")))


def backdated_postings(ledger: Ledger, params: AuditParams, lag_days: int = 7) -> DataFrame:
    """Postings written more than ``lag_days`` after the date they are booked on (UTC dates)."""
    return backdated_rows(postings(ledger, params), lag_days).distinct()


def backdated_rows(rows: DataFrame, lag_days: int = 7) -> DataFrame:
    lag = days_between(utc_date(F.col("entered_at")), F.col("allocation_date"))
    return (rows.where(F.col("allocation_date").isNotNull())
            .select("allocation_id", "owner_id", "allocation_date", "entered_at", lag.alias("lag"))
            .where(F.col("lag") > lag_days))


def reconcile_delivery_quantities(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Lots whose stock card disagrees with their postings at three places.

    The card (``lot_stock``) says how much ever came into a lot and how much is
    left; the difference should have been issued by postings. Their quantities
    are summed once per posting, returns being negative; a lot without postings has issued
    nothing. A lot with a NULL on its card cannot be judged.
    """
    booked = postings(ledger, params).where(F.col("delivery_id").isNotNull() & F.col("qty").isNotNull())
    issued = child_totals(booked, "delivery_id", "qty", child_id="allocation_id", total="issued")
    cards = ledger.lot_stock.join(issued, "delivery_id", "left").withColumn(
        "issued", money(F.coalesce(F.col("issued"), F.lit(0))))
    left = F.col("qty_received") - F.col("qty_on_hand")
    off = cards.where(rounded_differs(F.col("issued"), left, params.qty_scale))
    labelled = lookup(off, ledger.deliveries, "delivery_id", "delivery_id", {"delivery_code": "delivery_code"})
    return labelled.select("delivery_id", "delivery_code", "qty_received", "qty_on_hand", "issued",
                           money(F.col("issued") - left).alias("difference"))


def dangling_reservation_qty_by_delivery(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Quantity and value held by reservations without an order line, per lot (NULL lot a group)."""
    held = (ledger.allocations.where(F.col("kind") == params.reservation_kind)
            .select("allocation_id", "owner_id", "delivery_id", "qty", "amount"))
    dangling = unmatched(held, ledger.order_lines, "owner_id", "order_line_id").distinct()
    per_lot = dangling.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("reservations"),
                                                  F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))
    labelled = lookup(per_lot, ledger.deliveries, "delivery_id", "delivery_id",
                      {"delivery_code": "delivery_code"})
    return labelled.select("delivery_id", "delivery_code", "reservations",
                           F.col("qty").cast("decimal(18,4)").alias("qty"),
                           F.col("amount").cast("decimal(18,4)").alias("amount"))


def stock_value(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Lots whose current value differs from on-hand quantity times the lot price at two places.

    The untouched-lot check only judges lots nothing was issued from; this one
    judges every lot above the id floor, so value drift in partly issued lots
    shows too. A NULL in any tested value drops the lot.
    """
    lots = id_floor(ledger.deliveries, "delivery_id", params.min_delivery_id)
    expected = F.col("qty_on_hand") * F.col("unit_price")
    drifted = lots.where(rounded_differs(F.col("current_value"), expected, params.money_scale))
    labelled = lookup(drifted, ledger.products, "product_id", "product_id", {"product_code": "product_code"})
    labelled = lookup(labelled, ledger.warehouses, "warehouse_id", "warehouse_id",
                      {"warehouse_code": "warehouse_code"})
    return labelled.select(
        "delivery_id", "delivery_code", "product_code", "warehouse_code", "qty_on_hand", "unit_price",
        "current_value", half_up(expected, 4).alias("expected_value"),
        half_up(F.col("current_value") - expected, params.money_scale).alias("difference"))


def postings_dated_before_line(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Postings booked on a date before the date of the line they book, with how many days early."""
    booked = postings(ledger, params).where(F.col("allocation_date").isNotNull()).select(
        "allocation_id", "owner_id", "allocation_date")
    lines = ledger.stock_lines.where(F.col("line_date").isNotNull()).select("line_id", "line_date")
    joined = booked.join(lines, F.col("owner_id") == F.col("line_id"), "inner")
    early = joined.where(F.col("allocation_date") < F.col("line_date"))
    return early.select("allocation_id", "owner_id", "allocation_date", "line_date",
                        F.datediff(F.col("line_date"), F.col("allocation_date")).alias("days_early")).distinct()
