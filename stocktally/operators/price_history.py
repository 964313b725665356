"""What wrong prices did over time: explained findings, distorted stock values, and where errors began.

These reports use the whole history, where one lot or product can hold a large share of all
postings. Running counts in time order therefore go through ``running_totals``, and
sums are taken per day or month on each executor before anything is gathered by product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocktally.functions.exprs import abs_gap, days_between, half_up, money, utc_date
from stocktally.functions.frames import running_totals
from stocktally.operators.checks import postings
from stocktally.operators.pricing import tested_postings
from stocktally.params import AuditParams
from stocktally.session import materialize
from stocktally.sources.ledger import Ledger


def explain_price_findings(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Every price finding with the corrections of its lot entered later and earlier.

    A later correction explains the finding: the lot's price now holds a change that the issue
    could not know. Corrections entered at the same time count as earlier. Findings and
    corrections are put in one time order per lot and counted along it, so no
    finding is ever paired with each correction.
    """
    found = tested_postings(ledger, params, posting_columns=("entered_at",)).where("off").select(
        "delivery_id", "entered_at", F.lit(1).alias("finding"), F.lit(0).alias("correction"), "allocation_id",
        half_up(F.col("amount") - F.col("qty") * F.col("unit_price"), 4).alias("gap"))
    corrections = (postings(ledger, params)
                   .where((F.col("subkind") == params.correction_subkind) & F.col("flag").isin(*params.correction_flags)
                          & F.col("delivery_id").isNotNull())
                   .select("delivery_id", "entered_at", F.lit(0).alias("finding"), F.lit(1).alias("correction"),
                           "allocation_id", F.lit(None).cast("decimal(18,4)").alias("gap")).distinct())
    counted = running_totals(found.unionByName(corrections), ["delivery_id"], ["entered_at", "finding"],
                             {"earlier": "correction"})
    later = F.col("earlier_all") - F.col("earlier")
    return counted.where(F.col("finding") == 1).select(
        "allocation_id", "delivery_id", "gap", later.alias("later_corrections"),
        F.col("earlier").alias("earlier_corrections"), (later > 0).alias("explained"))


def stock_value_distortion(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Per product and day, how far postings' prices lie from their lots', that day and on all later days.

    The later days' sum is how much a stock value for the end of the day is off when it is worked
    back from today by postings. Postings without quantity (price corrections), lot, date or price do not count.
    A product has at most one row per day once its gaps are summed, whatever its number of postings.
    """
    moved = (postings(ledger, params)
             .where((F.col("qty") != 0) & F.col("allocation_date").isNotNull() & F.col("amount").isNotNull())
             .select("allocation_id", "delivery_id", "product_id", "allocation_date", "qty", "amount").distinct())
    lots = ledger.deliveries.where(F.col("unit_price").isNotNull()).select("delivery_id", "unit_price")
    daily = (moved.join(lots, "delivery_id")
             .groupBy("product_id", F.col("allocation_date").alias("day"))
             .agg(F.sum(F.col("amount") - F.col("qty") * F.col("unit_price")).alias("gap")))
    later = Window.partitionBy("product_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return daily.select("product_id", "day", half_up(F.col("gap"), 4).alias("day_gap"),
                        half_up(F.coalesce(F.sum("gap").over(later), F.lit(0)), 4).alias("distortion"))


def lot_price_break(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Per lot, the posting from which on most postings are priced wrongly, with the counts before and after.

    Each posting's balance is the number of wrong minus right prices from it to the lot's last posting;
    the break has the largest balance, the earliest on ties. Lots whose balance never rises above 0 have none.
    """
    tested = tested_postings(ledger, params, posting_columns=("entered_at",)).where(F.col("off").isNotNull())
    steps = tested.select("delivery_id", "entered_at", "allocation_id", F.col("off").cast("int").alias("off"),
                          F.lit(1).alias("one"))
    placed = materialize(running_totals(steps, ["delivery_id"], ["entered_at", "allocation_id"],
                                        {"wrong": "off", "place": "one"}), "placed-postings")
    wrong_before, all_before = F.col("wrong") - F.col("off"), F.col("place") - 1
    wrong_after = F.col("wrong_all") - wrong_before
    balance = 2 * wrong_after - (F.col("place_all") - all_before)
    first_best = F.min(F.struct((-balance).alias("negative"), "place", F.col("allocation_id").alias("break_id"),
                                F.col("entered_at").alias("break_at"), wrong_before.alias("off_before"),
                                (all_before - wrong_before).alias("right_before"), wrong_after.alias("off_after"),
                                (F.col("place_all") - all_before - wrong_after).alias("right_after")))
    breaks = placed.groupBy("delivery_id").agg(first_best.alias("best")).where(F.col("best.negative") < 0).select(
        "delivery_id", "best.*")
    # Joined on lot and place, so a lot with very many postings is spread over all tasks.
    previous = placed.select("delivery_id", (F.col("place") + 1).alias("place"), F.col("allocation_id").alias("previous_id"))
    return breaks.join(previous, ["delivery_id", "place"], "left").select(
        "delivery_id", "break_id", "break_at", "previous_id", "off_before", "right_before", "off_after", "right_after")


def lookback_coverage(ledger: Ledger, params: AuditParams) -> DataFrame:
    """For every useful look-back setting, how many price findings the nightly audit sees and misses.

    A posting entered more than ``days_back`` days after its own date is never in a night's scope, nor is
    one without a date. Findings are counted per number of days first, so the running sums see a few hundred rows.
    """
    off = tested_postings(ledger, params, posting_columns=("allocation_date", "entered_at")).where("off")
    lag = F.when(F.col("allocation_date").isNotNull(), F.greatest(
        days_between(utc_date(F.col("entered_at")), F.col("allocation_date")), F.lit(0)))
    per_lag = off.groupBy(lag.alias("days_back")).agg(
        F.count(F.lit(1)).alias("findings"), F.sum(abs_gap(F.col("amount"), F.col("qty"), F.col("unit_price"))).alias("gap"))
    order = Window.orderBy(F.asc_nulls_last("days_back"))
    seen, beyond = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    return per_lag.select(
        "days_back", F.sum("findings").over(seen).alias("caught"),
        F.coalesce(F.sum("findings").over(beyond), F.lit(0)).alias("missed"),
        half_up(F.coalesce(F.sum("gap").over(beyond), F.lit(0)), 4).alias("missed_gap")).where(F.col("days_back").isNotNull())


def month_end_stock(ledger: Ledger, params: AuditParams, month_ends: Sequence[dt.date]) -> DataFrame:
    """The stock report of past month ends, valued by the lots' prices and by what postings booked.

    Quantities are worked back from the stock cards: what is on hand now plus what left the lot after
    the month end. Every lot and posting counts from one month end up to another, so it is added at the first
    and taken off again at the second; running sums per product and warehouse, over at most one row per month end,
    give the reports. ``month_ends`` should be a few dozen at most. A lot is in a report from its delivery date on,
    also when it is empty.
    """
    lots = (ledger.deliveries.where(F.col("delivery_date").isNotNull() & F.col("unit_price").isNotNull())
            .join(ledger.lot_stock.where(F.col("qty_on_hand").isNotNull()).select(
                "delivery_id", F.col("qty_on_hand").alias("left")), "delivery_id")
            .select("delivery_id", "product_id", "warehouse_id", "delivery_date", "unit_price", "left"))
    moved = (postings(ledger, params)
             .where((F.col("qty") != 0) & F.col("allocation_date").isNotNull() & F.col("amount").isNotNull())
             .select("allocation_id", "delivery_id", "allocation_date", "qty", "amount").distinct())
    days = F.array(*[F.lit(day) for day in sorted(month_ends)])

    def ends_before(date: str):
        return F.size(F.filter(days, lambda day: day < F.col(date)))

    keys, value = ["product_id", "warehouse_id"], F.col("left") * F.col("unit_price")
    held = lots.select(*keys, ends_before("delivery_date").alias("since"), F.lit(len(month_ends)).alias("until"),
                       F.lit(1).alias("lots"), F.col("left").alias("qty"), value.alias("by_lots"), value.alias("by_postings"))
    gone = moved.join(lots, "delivery_id").select(
        *keys, ends_before("delivery_date").alias("since"), ends_before("allocation_date").alias("until"),
        F.lit(0).alias("lots"), "qty", (F.col("qty") * F.col("unit_price")).alias("by_lots"),
        F.col("amount").cast("decimal(37,8)").alias("by_postings"))
    sums = ["lots", "qty", "by_lots", "by_postings"]
    changes = (held.unionByName(gone).where(F.col("since") < F.col("until"))
               .select(*keys, *sums, F.posexplode(F.array("since", "until")).alias("ends", "place"))
               .where(F.col("place") < len(month_ends))
               .groupBy(*keys, "place").agg(*[F.sum(F.when(F.col("ends") == 0, F.col(name)).otherwise(-F.col(name))).alias(name)
                                              for name in sums]))
    in_order = Window.partitionBy(*keys).orderBy("place")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # A report stays as it is until the next change.
    unchanged = F.lead("place", 1, len(month_ends)).over(in_order) - F.col("place")
    summed = (changes.select(*keys, "place", unchanged.alias("unchanged"), *[F.sum(name).over(so_far).alias(name) for name in sums])
              .where(F.col("lots") > 0)
              .select(*keys, *sums, F.explode(F.slice(days, F.col("place") + 1, F.col("unchanged"))).alias("month_end")))
    by_lots, by_postings = half_up(F.col("by_lots"), 4), half_up(F.col("by_postings"), 4)
    return summed.select("month_end", "product_id", "warehouse_id", money(F.col("qty")).alias("qty"),
                         by_lots.alias("value_by_lots"), by_postings.alias("value_by_postings"),
                         money(by_postings - by_lots).alias("gap"))
