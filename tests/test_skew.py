"""A lot holding a third of all postings: split by adaptive execution, same answer."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocktally.functions.frames import frequent_keys, join_apart, running_largest, running_totals
from stocktally.operators import checks
from stocktally.params import AuditParams
from stocktally.schema import LEDGER_SCHEMAS
from stocktally.sources.ledger import Ledger

PARAMS = AuditParams()

SKEW_SETTINGS = {
    # As on a large ledger: nothing is broadcast, and partitions are judged skewed early.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def skewed_ledger(spark) -> Ledger:
    """Made-up ledger: 30,000 postings, 10,000 of them on lot 1, every 50th one mispriced."""
    day = PARAMS.as_of
    postings = spark.range(1, 30_001).select(
        F.col("id").alias("allocation_id"), F.lit(37).alias("kind"), F.lit(0).alias("subkind"),
        F.lit(0).alias("flag"), (F.col("id") % 5000 + 1).alias("owner_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).alias("delivery_id"),
        F.lit(1).cast("long").alias("product_id"), F.lit(day).alias("allocation_date"),
        F.lit(Decimal("2")).cast("decimal(18,4)").alias("qty"),
        F.when(F.col("id") % 50 == 0, F.lit(Decimal("25"))).otherwise(F.lit(Decimal("20")))
        .cast("decimal(18,4)").alias("amount"),
        F.lit(dt.datetime(2024, 12, 31, 8)).alias("entered_at"))
    lots = spark.range(1, 1000).select(
        F.col("id").alias("delivery_id"), F.concat(F.lit("L"), F.col("id").cast("string")).alias("delivery_code"),
        F.lit(day).alias("delivery_date"), F.lit(1).cast("long").alias("product_id"),
        F.lit(1).cast("long").alias("warehouse_id"), *[F.lit(Decimal(v)).cast("decimal(18,4)").alias(n) for n, v in (
            ("unit_price", "10"), ("qty", "100"), ("qty_received", "100"), ("qty_on_hand", "100"),
            ("initial_value", "1000"), ("current_value", "1000"))])
    lines = spark.range(1, 5001).select(
        F.col("id").alias("line_id"), (F.col("id") % 50 + 1).alias("doc_id"), F.lit(1).cast("long").alias("product_id"),
        F.lit("P1").alias("product_code"), F.lit(day).alias("line_date"), F.lit(0).alias("kind"), F.lit(0).alias("flag"),
        *[F.lit(Decimal(v)).cast("decimal(18,4)").alias(n) for n, v in (("qty", "12"), ("unit_price", "10"),
                                                                        ("net_value", "120"))])
    frames = {
        "allocations": postings, "deliveries": lots, "stock_lines": lines,
        "stock_docs": spark.range(1, 51).select(F.col("id").alias("doc_id"), F.lit("D").alias("doc_code"),
                                                F.lit(day).alias("doc_date"), F.lit(1).alias("subkind")),
        "products": spark.createDataFrame([(1, "P1", "made-up product")], LEDGER_SCHEMAS["products"]),
    }
    return Ledger.from_frames(spark, frames)


def _final_plan(df) -> tuple[list, str]:
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


def test_hot_lot_is_split_and_the_answer_is_unchanged(spark):
    ledger = skewed_ledger(spark)
    plain_rows = sorted(tuple(r) for r in checks.issue_price(ledger, PARAMS, scoped=False).collect())
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        rows, plan = _final_plan(checks.issue_price(ledger, PARAMS, scoped=False))
    finally:
        for key in SKEW_SETTINGS:
            spark.conf.unset(key)
    assert "isFinalPlan=true" in plan
    assert "skew=true" in plan, plan
    assert sorted(tuple(r) for r in rows) == plain_rows
    assert len(rows) == 600


def test_frequent_keys_are_joined_apart(spark):
    # Made-up rows: key 1 holds half of them, one key has no partner, one is NULL.
    df = spark.createDataFrame([(1, i) for i in range(6)] + [(2, 6), (2, 7), (3, 8), (4, 9), (None, 10)], "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, name string")
    assert frequent_keys(df, "k", 2, min_rows=1) == [1, 2]
    assert frequent_keys(df, "k", min_rows=3) == [1] and frequent_keys(df, "k") == []
    expected = sorted(tuple(r) for r in df.join(dim, "k").collect())
    for keys in ([], [1], [1, 2, 3, 4]):
        assert sorted(tuple(r) for r in join_apart(df, dim, "k", keys).collect()) == expected


def test_line_sums_combine_before_the_shuffle_by_line(spark):
    ledger = skewed_ledger(spark)
    plan = checks.line_totals(ledger, PARAMS, scope="none")._jdf.queryExecution().executedPlan().toString()
    # Repeats are dropped in a shuffle on the whole row, then partial sums are combined per line
    # before the (small) shuffle by line.
    assert "partial_sum" in plan
    assert plan.index("hashpartitioning(owner_id") < plan.index("partial_sum")

def test_running_values_of_a_hot_group_span_partitions(spark):
    # Made-up rows: one group holds 9 in 10 of them, one group is NULL.
    rows = [(None if i % 50 == 0 else i if i % 10 == 0 else 1, (i * 7919) % 1000, i % 5) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, at long, v long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sums = [tuple(r) for r in running_totals(df, ["k"], ["at"], {"run": "v"}).collect()]
        highs = [tuple(r) for r in running_largest(df, ["k"], ["at"], {"high": "v"}).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def expected(function):
        return {(k, at, v, function(w for g, a, w in rows if g == k and a <= at), function(w for g, _, w in rows if g == k))
                for k, at, v in rows}

    assert len(sums) == len(highs) == 1000
    assert set(sums) == expected(sum) and set(highs) == expected(max)
