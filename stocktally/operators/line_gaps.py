"""Which postings explain why a line's postings do not add up to its value.

The search for one to three postings compares amounts as whole numbers. Lines that are out of
balance are few, and of their postings only those matter that differ in amount, so a
line with very many postings stays small; its search is dealt over several tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stocktally.functions.exprs import half_up
from stocktally.operators.checks import postings
from stocktally.operators.patterns import reconcile_totals
from stocktally.params import AuditParams
from stocktally.session import materialize
from stocktally.sources.ledger import Ledger

MOST_CHOSEN = 3  # more postings than that fit too easily by chance
UNITS = 10_000  # amounts have four decimals
# First postings that one task tries in its search for three.
TRIED_PER_TASK = 4_096


def fewest_that_fit(ids: np.ndarray, amounts: np.ndarray, low: int, high: int, start: int = 0,
                    stop: int | None = None) -> list[int] | None:
    """The fewest postings (one to three) whose amounts sum to ``low``..``high``; the lowest ids of equally few.

    ``ids`` ascend. Only postings from ``start`` to ``stop`` are tried as the first of three, so the best
    of all parts' answers is the answer.
    """
    single = np.flatnonzero((amounts >= low) & (amounts <= high))
    if len(single):
        return [int(ids[single[0]])]
    order = np.argsort(amounts)
    ranked = amounts[order]

    def pair(low: int, high: int, first: int = -1) -> list[int] | None:
        """The positions of the first two postings after ``first`` whose amounts sum to ``low``..``high``."""
        second = amounts[first + 1:]
        begin, end = np.searchsorted(ranked, low - second, "left"), np.searchsorted(ranked, high - second, "right")
        # No posting is its own partner, nor is the one chosen already.
        partners = end - begin - ((2 * second >= low) & (2 * second <= high))
        if first >= 0:
            partners -= (second + amounts[first] >= low) & (second + amounts[first] <= high)
        hits = np.flatnonzero(partners > 0)
        if not len(hits):
            return None
        at = int(hits[0]) + first + 1
        fitting = order[begin[hits[0]]:end[hits[0]]]
        return [at, int(fitting[(fitting != at) & (fitting != first)].min())]

    found = pair(low, high)
    for first in range(start, min(len(ids), len(ids) if stop is None else stop)):
        if found:
            break
        rest = pair(low - int(amounts[first]), high - int(amounts[first]), first)
        found = rest and [first, *rest]
    return found and sorted(int(ids[at]) for at in found)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _search(ids: pd.Series, amounts: pd.Series, low: pd.Series, high: pd.Series, start: pd.Series) -> pd.Series:
    return pd.Series([fewest_that_fit(*line, line[-1] + TRIED_PER_TASK) for line in zip(ids, amounts, low, high, start)],
                     dtype="object")


def surplus_line_postings(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Every line out of balance with the fewest postings, one to three, without which it balances.

    Of equally few postings those with the lowest ids count; without a fitting choice all three are NULL.
    Postings without an amount are never chosen. A task holds a line's different amounts, up to three postings of each.
    """
    lines = ledger.stock_lines.where(F.col("kind") != params.unreconciled_line_kind).select("line_id", "net_value")
    off = materialize(reconcile_totals(lines, postings(ledger, params), "line_id", "owner_id", total="net_value", amount="amount",
                                       scale=params.money_scale, child_id="allocation_id", sum_name="total"), "lines-off")
    booked = (postings(ledger, params).where(F.col("amount").isNotNull())
              .select(F.col("owner_id").alias("line_id"), "allocation_id", "amount")
              .join(off.select("line_id"), "line_id", "left_semi").distinct())
    alike = Window.partitionBy("line_id", "amount").orderBy("allocation_id")
    useful = booked.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= MOST_CHOSEN)
    gathered = useful.groupBy("line_id").agg(F.array_sort(F.collect_list(F.struct(
        "allocation_id", (F.col("amount") * UNITS).cast("long").alias("units")))).alias("postings"))

    # What is left may be anything that rounds, half away from zero, to the line's rounded value.
    total, value = ((column * UNITS).cast("long") for column in (F.col("total"), F.round("net_value", params.money_scale)))
    half = UNITS // 10 ** params.money_scale // 2
    least = value - (half - 1) - (value > 0).cast("long")
    most = value + (half - 1) + (value < 0).cast("long")
    parts = (gathered.join(off.select("line_id", (total - most).alias("low"), (total - least).alias("high")), "line_id")
             .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("postings") - 1, F.lit(TRIED_PER_TASK))))
             .repartition("line_id", "start"))
    found = (parts.select("line_id", _search("postings.allocation_id", "postings.units", "low", "high", "start").alias("chosen"))
             .where(F.col("chosen").isNotNull())
             .groupBy("line_id").agg(F.min(F.struct(F.size("chosen").alias("size"), "chosen")).alias("best")))
    return off.join(found, "line_id", "left").select(
        "line_id", half_up(F.col("total") - F.col("net_value"), params.money_scale).alias("difference"),
        *[F.get("best.chosen", F.lit(place)).alias(f"posting_{place + 1}") for place in range(MOST_CHOSEN)])
