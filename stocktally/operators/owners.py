"""Likely owners of reservations whose order line is gone.

The best order line is the open one of the same product with the nearest quantity, then the
nearest id. Both are nearest-value searches in sorted order: a value's neighbours are the last one
at or before it and the first one after it, found by running maxima in either direction, so even a
product with a third of all reservations is never compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.functions.exprs import money
from stocktally.functions.frames import running_largest
from stocktally.operators.checks import reservations
from stocktally.operators.patterns import child_totals, unmatched
from stocktally.params import AuditParams
from stocktally.sources.ledger import Ledger


def neighbours(asked: DataFrame, offered: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``asked`` with ``below`` and ``above``: the nearest ``value`` of ``offered`` with equal keys on either side.

    An equal value is both. NULL where there is none, and where the asked value is NULL.
    Keys may be NULL, which equals NULL. The columns of ``asked`` must not be named below, above or seen.
    """
    kind = offered.schema[value].dataType
    fields = [field for field in asked.columns if field not in (*keys, value)]
    events = asked.select(*keys, value, *fields, F.lit(None).cast(kind).alias("seen")).unionByName(
        offered.select(*keys, value, F.col(value).alias("seen")).distinct(), allowMissingColumns=True)
    events = events.withColumn("__asks", F.col("seen").isNull())
    up = running_largest(events.where(F.col(value).isNotNull()), keys, [value, "__asks"], {"below": "seen"}).drop("below_all")
    down = running_largest(up.withColumns({"seen": -F.col("seen"), "__down": -F.col(value)}), keys, ["__down", "__asks"],
                           {"above": "seen"})
    found = down.where("__asks").select(*keys, value, *fields, "below", (-F.col("above")).cast(kind).alias("above"))
    unknown = asked.where(F.col(value).isNull()).select(
        *keys, value, *fields, F.lit(None).cast(kind).alias("below"), F.lit(None).cast(kind).alias("above"))
    return found.unionByName(unknown)


def open_order_lines(ledger: Ledger, params: AuditParams) -> DataFrame:
    """(order_line_id, product_id, open_qty): order lines of a known product with quantity not yet reserved."""
    held = child_totals(reservations(ledger, params).where(F.col("owner_id").isNotNull() & F.col("qty").isNotNull()),
                        "owner_id", "qty", child_id="allocation_id", total="held")
    lines = ledger.order_lines.where(F.col("product_id").isNotNull())
    joined = lines.join(held, F.col("order_line_id") == F.col("owner_id"), "left")
    return (joined.select("order_line_id", "product_id",
                          money(F.col("qty") - F.coalesce(F.col("held"), F.lit(0))).alias("open_qty"))
            .where(F.col("open_qty") > 0))


def dangling_reservation_owners(ledger: Ledger, params: AuditParams) -> DataFrame:
    """For each dangling reservation the open order line that it most likely belongs to.

    That is the one of the same product whose open quantity is nearest, on ties the one whose id is nearest to
    the lost owner's (ids rise with entry order), then the smaller id. An unknown quantity or owner decides nothing.
    Reservations of an unknown product, or of one without open lines, have none.
    """
    held = reservations(ledger, params).select("allocation_id", "owner_id", "product_id", "qty")
    dangling = unmatched(held, ledger.order_lines, "owner_id", "order_line_id").distinct()
    lines = open_order_lines(ledger, params)
    by_quantity = neighbours(dangling.where(F.col("product_id").isNotNull()),
                             lines.select("product_id", F.col("open_qty").alias("qty")), ["product_id"], "qty")
    # One quantity or, at equal distance, two; NULL stands for any where the reservation's own is unknown.
    under, over = F.col("qty") - F.col("below"), F.col("above") - F.col("qty")
    near = F.when(F.col("qty").isNull(), F.array(F.lit(None).cast("decimal(18,4)"))).otherwise(F.array_distinct(F.array_compact(
        F.array(F.when(F.coalesce(under <= over, F.lit(True)), F.col("below")),
                F.when(F.coalesce(over <= under, F.lit(True)), F.col("above"))))))
    wanted = by_quantity.select("allocation_id", "product_id", F.explode(near).alias("open_qty"),
                                # Without an owner the smallest id is the nearest one above.
                                F.coalesce(F.col("owner_id"), F.lit(-(1 << 62))).alias("order_line_id"))
    any_quantity = lines.join(dangling.where(F.col("qty").isNull()).select("product_id").distinct(), "product_id", "left_semi")
    offered = lines.unionByName(any_quantity.withColumn("open_qty", F.lit(None).cast("decimal(18,4)")))
    by_id = neighbours(wanted, offered, ["product_id", "open_qty"], "order_line_id")
    candidates = by_id.select("allocation_id", F.explode(F.array_compact(F.array("below", "above"))).alias("found"),
                              F.col("order_line_id").alias("lost"))
    best = candidates.groupBy("allocation_id").agg(
        F.min(F.struct(F.abs(F.col("found") - F.col("lost")), "found"))["found"].alias("order_line_id"))
    chosen = best.join(lines.select("order_line_id", "open_qty"), "order_line_id")
    return dangling.join(chosen, "allocation_id", "left").select(
        "allocation_id", "owner_id", "product_id", "qty", "order_line_id", "open_qty")
