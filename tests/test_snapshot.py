"""Declared schemas on load and typed snapshots that appear all at once."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocktally.plans.snapshot import ingest_snapshot, latest_run, read_snapshot
from stocktally.schema import LEDGER_SCHEMAS
from stocktally.session import run_dir
from stocktally.sources.ledger import Ledger, SchemaMismatch, conform, read_ledger

from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck
from stocktally.operators.reference_sql import render


def test_missing_column_fails(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/stock_lines.parquet").drop("net_value")
    with pytest.raises(SchemaMismatch, match="net_value"):
        conform(lines, "stock_lines")


def test_mistyped_column_fails(spark):
    lots = spark.read.parquet(f"{data_dir('sf0.001')}/deliveries.parquet").withColumn(
        "unit_price", F.col("unit_price").cast("string"))
    with pytest.raises(SchemaMismatch, match="unit_price"):
        conform(lots, "deliveries")


def test_values_that_do_not_fit_raise_instead_of_rounding(spark):
    # Made-up lot prices with more decimals than the ledger keeps.
    rows = spark.createDataFrame([(1, Decimal("1.23456"))], "delivery_id bigint, unit_price decimal(20,6)")
    padded = rows.select("delivery_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                          for f in LEDGER_SCHEMAS["deliveries"].fields[1:5]],
                         "unit_price",
                         *[F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMAS["deliveries"].fields[6:]])
    with pytest.raises(Exception, match="does not fit"):
        conform(padded, "deliveries").collect()
    exact = rows.withColumn("unit_price", F.lit(Decimal("1.2300")).cast("decimal(20,6)"))
    padded_exact = exact.select("delivery_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                 for f in LEDGER_SCHEMAS["deliveries"].fields[1:5]],
                                "unit_price",
                                *[F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in LEDGER_SCHEMAS["deliveries"].fields[6:]])
    assert conform(padded_exact, "deliveries").first().unit_price == Decimal("1.2300")


def test_snapshot_counts_and_relabel(spark):
    source_dir = data_dir("odd")
    target = run_dir(spark, "snapshot-test")
    label = dt.date(2024, 12, 31)
    stats = ingest_snapshot(read_ledger(spark, source_dir), target, label)
    assert_same_rows(stats, duck(source_dir).sql(render("ledger_snapshot_ingest")).fetchall())
    first_run = latest_run(spark, target, label)
    snap = read_snapshot(spark, target, label)
    assert snap.allocations.count() == snap.allocations.select("allocation_id").distinct().count()

    # A second run with the same label, from a ledger with fewer lots, replaces the first for readers.
    source = read_ledger(spark, source_dir)
    fewer = Ledger.from_frames(spark, {name: source.table(name) for name in LEDGER_SCHEMAS})
    fewer = fewer.replace(deliveries=source.deliveries.where(F.col("delivery_id") % 2 == 0))
    ingest_snapshot(fewer, target, label, tables=tuple(LEDGER_SCHEMAS))
    assert latest_run(spark, target, label) != first_run
    assert read_snapshot(spark, target, label).deliveries.count() == source.deliveries.where(
        F.col("delivery_id") % 2 == 0).count()


def test_unfinished_snapshot_is_invisible(spark):
    target = run_dir(spark, "snapshot-stop")
    label = dt.date(2024, 12, 30)
    ingest_snapshot(read_ledger(spark, data_dir("sf0.001")), target, label)
    finished = latest_run(spark, target, label)
    # A run that wrote a table and stopped before finishing: no entry in the run list.
    (spark.read.parquet(f"{data_dir('sf0.001')}/products.parquet").limit(3)
     .withColumn("as_of", F.lit(label)).withColumn("run", F.lit("stopped-run"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of", "run").parquet(f"{target}/products"))
    assert latest_run(spark, target, label) == finished
    assert read_snapshot(spark, target, label).products.count() == spark.read.parquet(
        f"{data_dir('sf0.001')}/products.parquet").count()
