"""Stored runs: nightly reruns, restarted backfills, history merges and new findings."""

import datetime as dt

from pyspark.sql import functions as F

from stocktally.operators import checks
from stocktally.plans import history, nightly
from stocktally.session import run_dir
from stocktally.sources.ledger import read_ledger

from tests.conftest import data_dir
from tests.edge_ledger import EDGE_PARAMS, edge_ledger


def test_nightly_rerun_replaces_its_partition(spark):
    ledger = edge_ledger(spark)
    out = run_dir(spark, "nightly-test")
    first = nightly.nightly_audit(ledger, EDGE_PARAMS, f"{out}/findings", f"{out}/digest").count()
    other_night = EDGE_PARAMS.at(EDGE_PARAMS.as_of + dt.timedelta(days=1))
    nightly.nightly_audit(ledger, other_night, f"{out}/findings", f"{out}/digest")
    again = nightly.nightly_audit(ledger, EDGE_PARAMS, f"{out}/findings", f"{out}/digest").count()
    assert first == again == 17
    stored = spark.read.parquet(f"{out}/findings")
    assert stored.where(F.col("as_of") == EDGE_PARAMS.as_of).count() == 17
    assert stored.select("as_of").distinct().count() == 2
    digest = spark.read.parquet(f"{out}/digest").where(F.col("as_of") == EDGE_PARAMS.as_of).collect()
    assert len(digest) == 1 and digest[0].finding_count == 17


def test_nightly_text_report(spark):
    import glob
    import os

    ledger = edge_ledger(spark)
    out = run_dir(spark, "nightly-report")
    for _ in range(2):  # a rerun replaces the night's report
        nightly.nightly_audit(ledger, EDGE_PARAMS, f"{out}/findings", f"{out}/digest", f"{out}/report")
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "report", f"as_of={EDGE_PARAMS.as_of}", "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    assert len(lines) == 17 and lines[0].startswith("A1 ") and lines[-1].startswith("A6 ")


def test_backfill_equals_one_run_per_night(spark):
    ledger = edge_ledger(spark)
    first, last = dt.date(2017, 1, 20), dt.date(2017, 1, 29)
    backfilled = nightly.backfill_findings(ledger, EDGE_PARAMS, first, last)
    got = sorted(tuple(r) for r in backfilled.collect())
    expected = []
    day = first
    while day <= last:
        for row in checks.all_findings(ledger, EDGE_PARAMS.at(day), ordered=False).collect():
            expected.append(tuple(row) + (day,))
        day += dt.timedelta(days=1)
    assert got == sorted(expected)


def test_restarted_backfill_keeps_one_copy_per_night(spark):
    ledger = read_ledger(spark, data_dir("sf0.001"))
    out = run_dir(spark, "backfill-test")
    params = EDGE_PARAMS.at(dt.date(2024, 12, 31)).with_(min_delivery_id=0)
    first, last = dt.date(2024, 12, 20), dt.date(2024, 12, 31)
    nightly.run_backfill(ledger, params, first, dt.date(2024, 12, 25), f"{out}/findings")
    resumed = nightly.run_backfill(ledger, params, first, last, f"{out}/findings", skip_done=True)
    full = nightly.backfill_findings(ledger, params, first, last)
    assert sorted(tuple(r) for r in resumed.collect()) == sorted(tuple(r) for r in full.collect())


def test_history_merge_is_idempotent(spark):
    ledger = edge_ledger(spark)
    path = run_dir(spark, "history-test")
    runs = nightly.backfill_findings(ledger, EDGE_PARAMS, dt.date(2017, 1, 22), dt.date(2017, 1, 29))
    early = runs.where(F.col("as_of") <= dt.date(2017, 1, 25))
    v1 = history.merge_runs(spark, path, early)
    v2 = history.merge_runs(spark, path, runs)
    snapshot = sorted(tuple(r) for r in history.read_history(spark, path).collect())
    v3 = history.merge_runs(spark, path, runs)
    assert (v1, v2, v3) == (0, 1, 1)
    assert sorted(tuple(r) for r in history.read_history(spark, path).collect()) == snapshot
    rows = {(r.check_id, r.entity_id, r.parent_id): r for r in history.read_history(spark, path).collect()}
    a1 = rows[("A1", 2, None)]
    assert (a1.first_seen, a1.last_seen, a1.runs_seen, a1.open) == (
        dt.date(2017, 1, 22), dt.date(2017, 1, 29), 8, True)
    # A posting dated 2017-01-24 is in scope until 2017-01-27, then resolved.
    price = rows[("A2", 11, None)]
    assert (price.first_seen, price.last_seen, price.runs_seen, price.open) == (
        dt.date(2017, 1, 22), dt.date(2017, 1, 27), 6, False)


def test_new_and_resolved_findings(spark):
    ledger = edge_ledger(spark)
    changes = nightly.new_since_previous_run(ledger, EDGE_PARAMS.at(dt.date(2017, 1, 28)))
    statuses = {(r.status, r.check_id, r.entity_id) for r in changes.collect()}
    assert ("resolved", "A2", 11) in statuses and ("resolved", "A4", 30) in statuses
    assert not any(s == "new" for s, _, _ in statuses)
