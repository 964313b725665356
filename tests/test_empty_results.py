"""Runs, versions and batches without rows are stored as such and replace earlier ones."""

import datetime as dt

from pyspark.sql import functions as F

from stocktally import AuditParams, Ledger
from stocktally.functions.folders import stored_parts
from stocktally.plans import history, nightly, snapshot
from stocktally.schema import LEDGER_SCHEMAS
from stocktally.session import run_dir
from stocktally.streaming.io import read_latest, write_version
from tests.edge_ledger import edge_ledger

NIGHT = dt.date(2024, 12, 31)


def _empty(spark):
    return Ledger.from_frames(spark, {name: spark.createDataFrame([], schema) for name, schema in LEDGER_SCHEMAS.items()})


def test_a_clean_night_is_stored_and_replaces_an_earlier_run(spark):
    out, params = run_dir(spark, "clean"), AuditParams(as_of=NIGHT)
    for ledger in (_empty(spark), edge_ledger(spark), _empty(spark)):
        stored = nightly.nightly_audit(ledger, params, f"{out}/findings", f"{out}/digest", f"{out}/report")
        digest = spark.read.parquet(f"{out}/digest").collect()
        assert len(digest) == 1 and digest[0].finding_count == stored.count()
        assert digest[0].should_notify == (stored.count() > 0)
    assert stored.count() == 0


def test_clean_nights_close_findings_and_replace_a_backfill(spark):
    out, params, first = run_dir(spark, "clean-range"), AuditParams(as_of=NIGHT), NIGHT - dt.timedelta(days=1)
    found = nightly.run_backfill(edge_ledger(spark), params, first, first, f"{out}/findings")
    assert found.count() > 0
    both = nightly.run_backfill(_empty(spark), params, first, NIGHT, f"{out}/findings", skip_done=True)
    assert both.count() == found.count() and stored_parts(spark, f"{out}/findings", "as_of") == [str(first), str(NIGHT)]
    history.merge_runs(spark, f"{out}/history", both, [first, NIGHT])
    assert history.read_history(spark, f"{out}/history").filter(F.col("open")).count() == 0
    assert nightly.run_backfill(_empty(spark), params, first, NIGHT, f"{out}/findings").count() == 0


def test_an_empty_version_is_the_latest(spark):
    path = run_dir(spark, "versions")
    for version, rows in enumerate([[(1,)], []]):
        write_version(spark.createDataFrame(rows, "line_id bigint"), path, version)
        assert read_latest(spark, path, "line_id bigint").count() == len(rows)


def test_a_snapshot_of_empty_tables_has_a_row_for_each(spark):
    path = run_dir(spark, "snapshot")
    rows = snapshot.ingest_snapshot(_empty(spark), path, NIGHT).collect()
    assert {r.table_name for r in rows} == set(LEDGER_SCHEMAS) and {r.rows_read for r in rows} == {0}
    assert snapshot.read_snapshot(spark, path, NIGHT).products.count() == 0
