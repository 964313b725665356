"""Circumstances that go with wrongly priced postings, to help find what causes them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.functions.exprs import days_between, utc_date
from stocktally.operators.checks import postings
from stocktally.operators.pricing import tested_postings
from stocktally.params import AuditParams
from stocktally.session import materialize
from stocktally.sources.ledger import Ledger

LATE_DAYS = 7
MOST_TOGETHER = 3
# In alphabetical order, as the sets list them.
CIRCUMSTANCES = ("corrected", "deleted", "late", "subkind", "warehouse", "weekday")


def posting_circumstances(ledger: Ledger, params: AuditParams, late_days: int = LATE_DAYS) -> DataFrame:
    """Every tested posting with a known price: whether it is ``off``, and one column per circumstance.

    corrected: the lot has a price correction; deleted: the posting's line is gone; late: entered more than
    ``late_days`` days after its own date; subkind: of the line's document; warehouse: of the lot;
    weekday: of entry, Monday is 1.
    """
    corrections = postings(ledger, params).where(
        (F.col("subkind") == params.correction_subkind) & F.col("flag").isin(*params.correction_flags))
    lots = ledger.deliveries.where(F.col("unit_price").isNotNull()).join(
        corrections.select("delivery_id", F.lit(True).alias("corrected")).distinct(), "delivery_id", "left")
    # Stored, so that the lots have a shuffle of their own and Spark can split one with very many postings.
    lots = materialize(lots.select("delivery_id", "unit_price", "warehouse_id", F.coalesce("corrected", F.lit(False)).alias("corrected")),
                       "corrected-lots")
    tested = tested_postings(ledger, params, ("unit_price", "warehouse_id", "corrected"),
                             ("owner_id", "allocation_date", "entered_at"), lots=lots)
    lines = ledger.stock_lines.select(F.col("line_id").alias("owner_id"), "doc_id", F.lit(False).alias("deleted"))
    entered = utc_date(F.col("entered_at"))
    return (tested.where(F.col("off").isNotNull())
            .join(lines, "owner_id", "left")
            .join(ledger.stock_docs.select("doc_id", "subkind"), "doc_id", "left")
            .select("off", "corrected", F.coalesce("deleted", F.lit(True)).alias("deleted"),
                    (days_between(entered, F.col("allocation_date")) > late_days).alias("late"), "subkind",
                    F.col("warehouse_id").alias("warehouse"), (F.weekday(entered) + 1).alias("weekday")))


def error_circumstances(ledger: Ledger, params: AuditParams) -> DataFrame:
    """For every set of one to three circumstances that postings share, how many are tested and how many are off.

    ``lift`` is the set's share of wrong prices over that of all postings; NULL if no price is wrong. Postings are
    counted per combination of all circumstances first, on each executor; only those counts are spread over the sets.
    """
    counts = materialize(posting_circumstances(ledger, params).groupBy(*CIRCUMSTANCES).agg(
        F.count(F.lit(1)).alias("tested"), F.count(F.when(F.col("off"), 1)).alias("off")), "circumstance-counts")
    overall = counts.agg((F.sum("off") / F.sum("tested")).alias("share")).first()["share"]

    def written(name: str) -> Column:
        return F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit("null")))

    sets = [F.struct(*[(written(names[at]) if at < len(names) else F.lit(None).cast("string")).alias(f"c{at + 1}")
                       for at in range(MOST_TOGETHER)])
            for size in range(1, MOST_TOGETHER + 1) for names in combinations(CIRCUMSTANCES, size)]
    shared = counts.select("tested", "off", F.inline(F.array(*sets))).groupBy("c1", "c2", "c3").agg(
        F.sum("tested").alias("tested"), F.sum("off").alias("off"))
    lift = F.col("off") / F.col("tested") / F.lit(overall) if overall else F.lit(None).cast("double")
    return shared.withColumn("lift", lift)
