"""Five table-agnostic reconciliation patterns.

Each takes DataFrames and column names and returns the violating rows; the
ledger checks in ``stocktally.operators.checks`` are presets of them. A user can
point the same patterns at their own tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.functions.exprs import dec, gap_exceeds, rounded_differs


def rounded_mismatch(df: DataFrame, left: str, right: str, scale: int,
                     given: Column | None = None) -> DataFrame:
    """Rows where ``left`` and ``right`` differ after rounding, whenever ``given`` holds.

    A NULL on either side, or in ``given``, keeps the row out.
    """
    condition = rounded_differs(F.col(left), F.col(right), scale)
    if given is not None:
        condition = condition & given
    return df.where(condition)


def unit_price_outliers(facts: DataFrame, prices: DataFrame, on: str, *, amount: str, qty: str,
                        price: str, tolerance, min_qty) -> DataFrame:
    """Facts whose implied unit price ``amount / qty`` strays more than ``tolerance`` from ``price``.

    Only facts with ``|qty| > min_qty`` and a matching price row are tested. The
    quantity guard is pushed below the join so it filters at the scan.
    """
    tested = facts.where(F.abs(F.col(qty)) > dec(min_qty))
    joined = tested.join(prices, on, "inner")
    return joined.where(gap_exceeds(F.col(amount), F.col(qty), F.col(price), tolerance))


def attach_details(findings: DataFrame, details: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Every detail row related to each finding; a detail repeats under each of its findings."""
    return findings.join(details, on, "inner")


def unmatched(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              exempt: Column | None = None) -> DataFrame:
    """Rows of ``left`` whose key equals no ``right`` key, unless ``exempt``.

    A NULL key matches nothing and is reported. Written as an anti join, never
    ``NOT IN``, which would drop every row once ``right`` holds a NULL.
    """
    candidates = left if exempt is None else left.where(~exempt)
    keys = right.select(F.col(right_key).alias("__match_key"))
    return candidates.join(keys, F.col(left_key) == F.col("__match_key"), "left_anti")


def child_totals(children: DataFrame, child_key: str, amount: str, *, child_id: str | None = None,
                 total: str = "children_total") -> DataFrame:
    """Sum ``amount`` per ``child_key``, counting each distinct child row once.

    Repeated rows are dropped in a shuffle hashed on the whole (narrow) row,
    which spreads evenly however many children one parent has; the sums are
    then combined on each executor before the second, small shuffle by parent.
    A parent holding a third of all children therefore never lands in a single
    task. NULL amounts are skipped, and an all-NULL group sums to NULL.
    """
    columns = [c for c in (child_id, child_key, amount) if c]
    distinct = children.select(*columns).distinct()
    return distinct.groupBy(child_key).agg(F.sum(amount).alias(total))


def reconcile_totals(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str, *,
                     total: str, amount: str, scale: int, child_id: str | None = None,
                     sum_name: str = "children_total") -> DataFrame:
    """Parents whose children's ``amount`` does not sum to ``total`` at ``scale`` places.

    Parents without children, or with a NULL on either side, are not reported:
    a missing child is a different finding.
    """
    sums = child_totals(children, child_key, amount, child_id=child_id, total=sum_name)
    joined = parents.join(sums, F.col(parent_key) == F.col(child_key), "inner")
    if child_key != parent_key:
        joined = joined.drop(child_key)
    return joined.where(rounded_differs(F.col(sum_name), F.col(total), scale))
