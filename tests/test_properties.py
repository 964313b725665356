"""Properties that hold for any ledger, checked on generated and real-shaped inputs."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocktally.operators import checks
from stocktally.params import AuditParams
from stocktally.schema import LEDGER_SCHEMAS
from stocktally.sources.ledger import Ledger, read_ledger

from tests.conftest import data_dir

PARAMS = AuditParams()
CENT = Decimal("0.0001")


def consistent_ledger(spark, seed: int) -> Ledger:
    """A made-up ledger in which every link holds and every total adds up."""
    rng = random.Random(seed)
    day = PARAMS.as_of - dt.timedelta(days=1)
    lots, lines, allocations, order_lines = [], [], [], []
    for lot in range(1, 11):
        price = Decimal(rng.randint(100, 99999)) / 100
        size = Decimal(rng.randint(1, 500))
        lots.append((lot, f"L{lot}", day, 1, 1, price, size, size, size, size * price, size * price))
    allocation_id = 1
    for line in range(1, 41):
        lot = lots[rng.randrange(len(lots))]
        pieces = [Decimal(rng.randint(1, 9)) for _ in range(rng.randint(1, 3))]
        qty = sum(pieces)
        net = sum(p * lot[5] for p in pieces)
        lines.append((line, 1 + line % 4, 1, "P1", day, 0, 0, qty, lot[5], net))
        for piece in pieces:
            allocations.append((allocation_id, 37, 0, 0, line, lot[0], 1, day, piece, piece * lot[5],
                                dt.datetime(day.year, day.month, day.day, 9)))
            allocation_id += 1
    for order_line in range(1, 6):
        order_lines.append((order_line, 1, 1, Decimal(1)))
        allocations.append((allocation_id, 26, 0, 0, order_line, 1, 1, day, Decimal(1), lots[0][5],
                            dt.datetime(day.year, day.month, day.day, 9)))
        allocation_id += 1
    rows = {
        "deliveries": lots, "stock_lines": lines, "allocations": allocations, "order_lines": order_lines,
        "stock_docs": [(d, f"D{d}", day, 1) for d in range(1, 5)],
        "products": [(1, "P1", "made-up product")], "warehouses": [(1, "W1")],
        "line_index": [(r[0], r[4]) for r in lines],
    }
    return Ledger.from_frames(spark, {n: spark.createDataFrame(r, LEDGER_SCHEMAS[n]) for n, r in rows.items()})


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_consistent_ledger_has_no_findings(spark, seed):
    ledger = consistent_ledger(spark, seed)
    assert checks.all_findings(ledger, PARAMS).count() == 0
    assert checks.line_totals(ledger, PARAMS, scope="none").count() == 0


@pytest.fixture(scope="module")
def real(spark):
    return read_ledger(spark, data_dir("sf0.01"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_splitting_postings_keeps_line_totals(spark, real):
    posting = F.col("kind") == 37
    split = real.allocations.where(posting & (F.col("allocation_id") % 3 == 0))
    half = F.round(F.col("amount") / 2, 4).cast("decimal(18,4)")
    first = split.withColumn("allocation_id", -2 * F.col("allocation_id")).withColumn("amount", half)
    second = (split.withColumn("allocation_id", -2 * F.col("allocation_id") - 1)
              .withColumn("amount", (F.col("amount") - half).cast("decimal(18,4)")))
    rest = real.allocations.where(~(posting & (F.col("allocation_id") % 3 == 0)))
    changed = real.replace(allocations=rest.unionByName(first).unionByName(second))
    assert _rows(checks.line_totals(changed, PARAMS, scope="none")) == _rows(
        checks.line_totals(real, PARAMS, scope="none"))


def test_no_line_is_both_unposted_and_unbalanced(real):
    missing = checks.missing_allocations(real, PARAMS, scoped=False).select("line_id")
    unbalanced = checks.line_totals(real, PARAMS, scope="none").select("line_id")
    assert missing.intersect(unbalanced).count() == 0


def test_repartitioned_and_repeated_input_gives_the_same_findings(spark, real):
    reshuffled = real.replace(allocations=real.allocations.repartition(11),
                              stock_lines=real.stock_lines.repartition(5))
    doubled = real.replace(allocations=real.allocations.unionByName(real.allocations))
    expected = _rows(checks.all_findings(real, PARAMS))
    assert _rows(checks.all_findings(reshuffled, PARAMS)) == expected
    assert _rows(checks.all_findings(doubled, PARAMS)) == expected
