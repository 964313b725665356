"""The six ledger checks and their union into one findings table.

Every check filters first and adds labels (codes of products, documents, lots
and warehouses) afterwards, since findings are rare: the label joins then see a
few rows, and runtime bloom filters keep the big lookup tables' scans small.
Allocation rows can arrive twice as exact copies; checks drop repeats only
among their candidate rows, after the filters (and after the label lookups,
so that runtime filters can be built from the candidates), never over the
whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.functions.exprs import bit_clear, half_up, money, rounded_equal, zero_line
from stocktally.functions.frames import lookup, sized_broadcast
from stocktally.operators.patterns import (
    attach_details, reconcile_totals, rounded_mismatch, unit_price_outliers, unmatched,
)
from stocktally.operators.scope import id_floor, line_watermark_value, lookback
from stocktally.params import AuditParams
from stocktally.schema import CHECK_ORDER, FINDINGS_SCHEMA
from stocktally.sources.ledger import Ledger


# Row bound under which the warehouse dictionary is broadcast to every task.
WAREHOUSE_BROADCAST_ROWS = 100_000


def postings(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Allocation rows that book a document line (``owner_id`` is a line id)."""
    return ledger.allocations.where(F.col("kind") == params.posting_kind)


def reservations(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Allocation rows that reserve stock for an order line (``owner_id`` is an order line id)."""
    return ledger.allocations.where(F.col("kind") == params.reservation_kind)


def with_product_code(df: DataFrame, ledger: Ledger, key: str = "product_id",
                      name: str = "product_code") -> DataFrame:
    return lookup(df, ledger.products, key, "product_id", {name: "product_code"})


def with_owner_line(df: DataFrame, ledger: Ledger, owner: str, *, doc_code: str,
                    line_columns: dict[str, str] | None = None) -> DataFrame:
    """Add the document code of the line a posting books (two hops: line, then header).

    NULL when the line or its header is missing. ``line_columns`` adds columns of
    the line itself.
    """
    line_columns = dict(line_columns or {})
    with_line = lookup(df, ledger.stock_lines, owner, "line_id",
                       {"__owner_doc": "doc_id", **line_columns})
    return lookup(with_line, ledger.stock_docs, "__owner_doc", "doc_id",
                  {doc_code: "doc_code"}).drop("__owner_doc")


def untouched_lot(params: AuditParams) -> Column:
    """True for a lot whose size equals both the received and the on-hand quantity at three places."""
    return (rounded_equal(F.col("qty"), F.col("qty_received"), params.qty_scale)
            & rounded_equal(F.col("qty"), F.col("qty_on_hand"), params.qty_scale))


def delivery_value(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Untouched lots whose current value differs from their initial value at two places.

    There is no date scope; lots at or below the id floor are skipped.
    """
    lots = id_floor(ledger.deliveries, "delivery_id", params.min_delivery_id)
    drifted = rounded_mismatch(lots, "initial_value", "current_value", params.money_scale, given=untouched_lot(params))
    labelled = with_product_code(drifted, ledger)
    # The warehouse dictionary is broadcast once its size is checked; a larger one is shuffled.
    houses = sized_broadcast(ledger.warehouses, WAREHOUSE_BROADCAST_ROWS)
    labelled = lookup(labelled, houses, "warehouse_id", "warehouse_id", {"warehouse_code": "warehouse_code"})
    return labelled.select("delivery_id", "delivery_code", "delivery_date", "product_code",
                           "warehouse_code", "initial_value", "current_value", "qty",
                           "qty_received", "qty_on_hand")


def mispriced_postings(ledger: Ledger, params: AuditParams, *, scoped: bool = True) -> DataFrame:
    """Postings whose implied unit price strays from their lot's price by more than the tolerance, unlabelled.

    ``scoped`` limits the check to postings dated on or after the cutoff; without
    it the whole history is tested. Postings without a lot are not tested.
    Repeated allocation rows stay repeated.
    """
    candidates = postings(ledger, params)
    if scoped:
        candidates = lookback(candidates, "allocation_date", params.cutoff)
    facts = candidates.select("allocation_id", "owner_id", "delivery_id", "product_id", "allocation_date",
                              "qty", "amount")
    lots = ledger.deliveries.select("delivery_id", "delivery_code", "delivery_date", "unit_price")
    return unit_price_outliers(facts, lots, "delivery_id", amount="amount", qty="qty", price="unit_price",
                               tolerance=params.price_tolerance, min_qty=params.min_abs_qty)


def label_mispriced(off: DataFrame, ledger: Ledger) -> DataFrame:
    """Mispriced postings with both prices and the codes of their document and product, once each."""
    labelled = with_product_code(with_owner_line(off, ledger, "owner_id", doc_code="doc_code"), ledger)
    # Repeats are dropped last: lookups on unique keys keep them identical, and the lookups
    # can then prune their scans with runtime filters built from the mispriced postings.
    return labelled.select(
        "allocation_id", "doc_code", "delivery_id", "delivery_code", "delivery_date",
        half_up(F.try_divide(F.col("amount"), F.col("qty")), 4).alias("posting_price"),
        F.col("unit_price").alias("delivery_price"), "product_code").distinct()


def issue_price(ledger: Ledger, params: AuditParams, *, scoped: bool = True) -> DataFrame:
    """The mispriced postings, labelled; ``scoped`` as for ``mispriced_postings``."""
    return label_mispriced(mispriced_postings(ledger, params, scoped=scoped), ledger)


def price_corrections(ledger: Ledger, params: AuditParams, findings: DataFrame | None = None) -> DataFrame:
    """For each issue-price finding, every price correction booked on the same lot.

    Corrections annotate a finding and never remove it; one on a lot repeats
    under each finding of that lot, and one that is itself a finding pairs with
    itself. Corrections of any date count. ``findings`` (allocation_id, delivery_id)
    replaces the mispriced postings of the run date.
    """
    if findings is None:
        findings = mispriced_postings(ledger, params)
    corrections = (postings(ledger, params)
                   .where((F.col("subkind") == params.correction_subkind)
                          & F.col("flag").isin(*params.correction_flags))
                   .select(F.col("allocation_id").alias("correction_id"), "delivery_id", "owner_id",
                           F.col("amount").alias("correction_amount"))
                   .distinct())
    pairs = attach_details(findings.select(F.col("allocation_id").alias("finding_id"), "delivery_id").distinct(),
                           corrections, "delivery_id")
    labelled = with_owner_line(pairs, ledger, "owner_id", doc_code="correction_doc_code",
                               line_columns={"correction_price": "unit_price"})
    return labelled.select("finding_id", "correction_id", "delivery_id", "correction_doc_code",
                           "correction_amount", "correction_price")


def missing_allocations(ledger: Ledger, params: AuditParams, *, scoped: bool = True) -> DataFrame:
    """Live document lines that no posting books.

    A line is live when its header exists and is not cancelled, it is not a kit
    line, and it is not a zero line. ``scoped`` keeps headers dated on or after
    the cutoff. Postings of any date count; reservations do not.

    With the date scope, the in-scope lines are a thin slice of the ledger. Their
    smallest and largest line id are computed first (one small job), and both
    the lines and the postings are bounded by that range, a plain comparison
    the Parquet scans prune row groups with, since ids rise with entry order.
    The anti join then never compares the whole line table with every posting.
    """
    docs = ledger.stock_docs.where(F.col("subkind") != params.cancelled_subkind)
    if scoped:
        docs = lookback(docs, "doc_date", params.cutoff)
    lines = ledger.stock_lines.where(
        bit_clear(F.col("flag"), params.kit_mask)
        & ~zero_line(F.col("qty"), F.col("unit_price"), params.zero_qty, params.zero_price))
    live = (lines.select("line_id", "doc_id", "product_code")
            .join(docs.select("doc_id", "doc_code", "doc_date"), "doc_id", "inner"))
    posted = postings(ledger, params)
    if scoped:
        low, high = live.agg(F.min("line_id"), F.max("line_id")).first()
        if low is None:
            live = live.where(F.lit(False))
        else:
            live = live.where(F.col("line_id").between(low, high))
            posted = posted.where(F.col("owner_id").between(low, high))
    unposted = unmatched(live, posted, "line_id", "owner_id")
    return unposted.select("line_id", "doc_id", "doc_code", "doc_date", "product_code")


def line_totals(ledger: Ledger, params: AuditParams, *, scope: str = "watermark",
                watermark: int | None = None) -> DataFrame:
    """Lines whose postings do not sum to the line's net value at two places.

    ``scope`` is ``"watermark"`` (ids above the line watermark, the nightly
    rule), ``"date"`` (line dated on or after the cutoff) or ``"none"``. A given
    ``watermark`` replaces the one computed for the run date. Lines without
    postings are left to the missing-posting check. The difference is rounded
    after subtracting, so a finding can show 0.00.
    """
    lines = ledger.stock_lines.where(F.col("kind") != params.unreconciled_line_kind)
    children = postings(ledger, params)
    if scope == "watermark":
        if watermark is None:
            watermark = line_watermark_value(ledger, params)
        lines = id_floor(lines, "line_id", watermark)
        children = id_floor(children, "owner_id", watermark)
    elif scope == "date":
        lines = lookback(lines, "line_date", params.cutoff)
        # Postings of lines below the smallest line id in scope cannot match: prune them at the scan.
        lowest = lines.agg(F.min("line_id")).first()[0]
        if lowest is None:
            children = children.where(F.lit(False))
        else:
            children = children.where(F.col("owner_id") >= F.lit(lowest))
    elif scope != "none":
        raise ValueError(f"unknown scope {scope!r}")
    parents = lines.select("line_id", "doc_id", "product_id", "line_date", "net_value")
    off = reconcile_totals(parents, children, "line_id", "owner_id", total="net_value", amount="amount",
                           scale=params.money_scale, child_id="allocation_id", sum_name="postings_sum")
    labelled = lookup(off, ledger.stock_docs, "doc_id", "doc_id", {"doc_code": "doc_code"})
    labelled = with_product_code(labelled, ledger)
    return labelled.select(
        "line_id", "line_date", "doc_code", "net_value", "product_code",
        money(F.col("postings_sum")).alias("postings_sum"),
        half_up(F.col("postings_sum") - F.col("net_value"), params.money_scale).alias("difference"))


def dangling_reservations(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Reservations whose order line does not exist; a NULL owner is reported. No date scope."""
    held = reservations(ledger, params).select("allocation_id", "owner_id", "delivery_id", "product_id")
    dangling = unmatched(held, ledger.order_lines, "owner_id", "order_line_id")
    labelled = with_product_code(dangling, ledger)
    labelled = lookup(labelled, ledger.deliveries, "delivery_id", "delivery_id",
                      {"delivery_code": "delivery_code"})
    # Repeats dropped last, so the lookups can prune their scans with runtime filters.
    return labelled.select("allocation_id", "owner_id", "delivery_id", "product_code", "delivery_code").distinct()


def _as_findings(df: DataFrame, check_id: str, **fields: Column | str | None) -> DataFrame:
    columns = []
    for field in FINDINGS_SCHEMA.fields:
        if field.name == "check_id":
            value = F.lit(check_id)
        elif field.name == "check_order":
            value = F.lit(CHECK_ORDER[check_id])
        else:
            given = fields.get(field.name)
            value = F.lit(None) if given is None else (F.col(given) if isinstance(given, str) else given)
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(columns)


def findings_of(check_id: str, df: DataFrame) -> DataFrame:
    """Project one check's rows onto the shared findings schema."""
    if check_id == "A1":
        return _as_findings(df, "A1", entity_id="delivery_id", ref_date="delivery_date",
                            product_code="product_code", delivery_id="delivery_id",
                            delivery_code="delivery_code", warehouse_code="warehouse_code",
                            expected="initial_value", actual="current_value",
                            difference=F.col("current_value") - F.col("initial_value"))
    if check_id == "A2":
        return _as_findings(df, "A2", entity_id="allocation_id", doc_code="doc_code",
                            ref_date="delivery_date", product_code="product_code",
                            delivery_id="delivery_id", delivery_code="delivery_code",
                            expected="delivery_price", actual="posting_price",
                            difference=F.col("posting_price") - F.col("delivery_price"))
    if check_id == "A3":
        return _as_findings(df, "A3", entity_id="correction_id", parent_id="finding_id",
                            doc_code="correction_doc_code", delivery_id="delivery_id",
                            expected="correction_price", actual="correction_amount")
    if check_id == "A4":
        return _as_findings(df, "A4", entity_id="line_id", doc_code="doc_code", ref_date="doc_date",
                            product_code="product_code")
    if check_id == "A5":
        return _as_findings(df, "A5", entity_id="line_id", doc_code="doc_code", ref_date="line_date",
                            product_code="product_code", expected="net_value", actual="postings_sum",
                            difference="difference")
    if check_id == "A6":
        return _as_findings(df, "A6", entity_id="allocation_id", product_code="product_code",
                            delivery_id="delivery_id", delivery_code="delivery_code")
    raise KeyError(check_id)


def report_order() -> list[Column]:
    """Report order: by check, each price finding followed by its corrections, then by id."""
    return [F.col("check_order").asc(), F.coalesce(F.col("parent_id"), F.col("entity_id")).asc(),
            F.col("parent_id").asc_nulls_first(), F.col("entity_id").asc()]


def run_checks(ledger: Ledger, params: AuditParams) -> dict[str, DataFrame]:
    """Each check's own rows for one run, keyed by check id."""
    return {
        "A1": delivery_value(ledger, params),
        "A2": issue_price(ledger, params),
        "A3": price_corrections(ledger, params),
        "A4": missing_allocations(ledger, params),
        "A5": line_totals(ledger, params),
        "A6": dangling_reservations(ledger, params),
    }


def all_findings(ledger: Ledger, params: AuditParams, *, ordered: bool = True) -> DataFrame:
    """Every check's findings as one typed table, duplicates kept, in report order."""
    parts = [findings_of(check_id, df) for check_id, df in run_checks(ledger, params).items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.orderBy(*report_order()) if ordered else union
