"""Which part of the ledger a run examines.

``cutoff`` is the run date minus the look-back. The line-total check is scoped
by an id watermark instead of a date: the first line id of the latest active day
before the cutoff. Lines with a higher id count as recent whatever their date,
which takes in back-dated lines entered late and the previous active day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocktally.params import AuditParams
from stocktally.sources.ledger import Ledger


def lookback(df: DataFrame, date_col: str, cutoff: dt.date) -> DataFrame:
    """Rows dated on or after ``cutoff``; no upper bound, and NULL dates drop out."""
    return df.where(F.col(date_col) >= F.lit(cutoff))


def id_floor(df: DataFrame, id_col: str, floor: int) -> DataFrame:
    """Rows whose id is strictly above ``floor``; a plain comparison the scan can prune on."""
    return df.where(F.col(id_col) > F.lit(floor))


def scope_lookback(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Distinct allocation rows dated on or after the look-back cutoff, all kinds."""
    return lookback(ledger.allocations, "allocation_date", params.cutoff).distinct()


def scope_id_floor(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Delivery lots whose id is strictly above the configured floor."""
    return id_floor(ledger.deliveries, "delivery_id", params.min_delivery_id)


def _latest_before(line_index: DataFrame, cutoff: dt.date) -> DataFrame:
    # max over (date, -id) gives the latest date and, on that date, the smallest id,
    # in one partially aggregated pass.
    best = (line_index.where(F.col("line_date") < F.lit(cutoff))
            .agg(F.max(F.struct(F.col("line_date").alias("d"), (-F.col("line_id")).alias("neg_id")))
                 .alias("best")))
    return best.select(F.lit(cutoff).alias("cutoff"), F.col("best.d").alias("previous_date"),
                       F.coalesce(-F.col("best.neg_id"), F.lit(0).cast("long")).alias("watermark"))


def scope_previous_date(ledger: Ledger, params: AuditParams) -> DataFrame:
    """One row: the cutoff and the latest line date strictly before it (NULL if none)."""
    return _latest_before(ledger.line_index, params.cutoff).select("cutoff", "previous_date")


def scope_line_watermark(ledger: Ledger, params: AuditParams) -> DataFrame:
    """One row: cutoff, previous active date and the smallest line id on it (0 if none)."""
    return _latest_before(ledger.line_index, params.cutoff)


def line_watermark_value(ledger: Ledger, params: AuditParams) -> int:
    """The line watermark as a number, so later scans can prune on it as a literal."""
    return int(scope_line_watermark(ledger, params).first()["watermark"])


def scope_allocation_watermark(ledger: Ledger, params: AuditParams) -> DataFrame:
    """One row: line watermark, smallest posting id owned by that line (0 if none), found flag."""
    watermark = line_watermark_value(ledger, params)
    first = (ledger.allocations
             .where((F.col("kind") == params.posting_kind) & (F.col("owner_id") == F.lit(watermark)))
             .agg(F.min("allocation_id").alias("first_id")))
    return first.select(F.lit(watermark).cast("long").alias("line_watermark"),
                        F.coalesce(F.col("first_id"), F.lit(0).cast("long")).alias("allocation_watermark"),
                        F.col("first_id").isNotNull().alias("found"))


def run_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per run date from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("as_of"))


def line_watermark_series(ledger: Ledger, first: dt.date, last: dt.date, days_back: int) -> DataFrame:
    """Previous active date and line watermark for every run date from ``first`` to ``last``.

    The index is reduced to one row per active date (its smallest line id) with
    a partially aggregated group-by; an ordered pass over the calendar and those
    days then finds, for each cutoff, the latest active day strictly before it.
    Both inputs are bounded by the number of days, not by the number of lines.
    """
    spark = ledger.spark
    days = (ledger.line_index.where(F.col("line_date").isNotNull())
            .groupBy("line_date").agg(F.min("line_id").alias("first_id")))
    calendar = run_calendar(spark, first, last).withColumn(
        "cutoff", F.date_sub(F.col("as_of"), days_back))
    events = (calendar.select(F.col("cutoff").alias("d"), F.lit(0).alias("is_day"), "as_of",
                              F.lit(None).cast("date").alias("day"), F.lit(None).cast("long").alias("first_id"))
              .unionByName(days.select(F.col("line_date").alias("d"), F.lit(1).alias("is_day"),
                                       F.lit(None).cast("date").alias("as_of"),
                                       F.col("line_date").alias("day"), "first_id")))
    before = Window.orderBy("d", "is_day").rowsBetween(Window.unboundedPreceding, -1)
    walked = events.withColumn("prev", F.when(F.col("is_day") == 0, F.max(
        F.when(F.col("is_day") == 1, F.struct("day", "first_id"))).over(before)))
    return (walked.where(F.col("is_day") == 0)
            .select("as_of", F.col("d").alias("cutoff"), F.col("prev.day").alias("previous_date"),
                    F.coalesce(F.col("prev.first_id"), F.lit(0).cast("long")).alias("watermark")))


def allocation_watermark_series(ledger: Ledger, first: dt.date, last: dt.date, days_back: int,
                                posting_kind: int = 37) -> DataFrame:
    """The allocation watermark and found flag for every run date from ``first`` to ``last``."""
    series = line_watermark_series(ledger, first, last, days_back)
    # At most one watermark per run date: a bound set by the date range.
    marks = F.broadcast(series.select(F.col("watermark").alias("owner_id")).distinct())
    firsts = (ledger.allocations.where(F.col("kind") == posting_kind)
              .join(marks, "owner_id", "left_semi")
              .groupBy("owner_id").agg(F.min("allocation_id").alias("first_id")))
    joined = series.join(firsts, series["watermark"] == firsts["owner_id"], "left")
    return joined.select("as_of", F.col("watermark").alias("line_watermark"),
                         F.coalesce(F.col("first_id"), F.lit(0).cast("long")).alias("allocation_watermark"),
                         F.col("first_id").isNotNull().alias("found"))
