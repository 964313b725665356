"""Streaming checks over an extract that arrives in files, with restarts and a replayed batch.

The allocation extract of sf0.01 is cut into files written in two waves; each
query runs one file per micro-batch, stops after the first wave, resumes from
its checkpoint after the second, and finally replays its last batch. The end
result must equal the batch version of the check.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktally import jobs
from stocktally.functions.keyed_table import merge_rows, read_rows
from stocktally.operators import checks, integrity
from stocktally.params import AuditParams
from stocktally.plans import upsert
from stocktally.session import run_dir
from stocktally.sources.ledger import read_ledger
from stocktally.streaming import checks as streams
from stocktally.streaming.io import remember_ids, table_stream

from tests.conftest import data_dir
from tests.helpers import assert_same_rows

PARAMS = AuditParams()


def _write_wave(df, folder, files, mode):
    df.repartition(files).write.mode(mode).parquet(folder)


@pytest.fixture(scope="module")
def waves(spark):
    """A location whose allocations and stock_lines arrive in two waves of files."""
    source = data_dir("sf0.01")
    location = run_dir(spark, "stream-source")
    tables = {}
    for table, key in (("allocations", "allocation_id"), ("stock_lines", "line_id")):
        df = spark.read.parquet(f"{source}/{table}.parquet").withColumn("__pos", F.monotonically_increasing_id())
        cut = df.approxQuantile("__pos", [0.6], 0.0)[0]
        tables[table] = (df.where(F.col("__pos") <= cut).drop("__pos"), df.where(F.col("__pos") > cut).drop("__pos"))
    def add(wave):
        for table, parts in tables.items():
            _write_wave(parts[wave], f"{location}/{table}.parquet", 3, "overwrite" if wave == 0 else "append")
    return location, add


def _replay_last_batch(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    # Both files were made by this test's own run; without them the batch counts as unfinished.
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


CASES = {
    "issue_price": (lambda led, s, sink, ck: streams.start_issue_price_check(led, PARAMS, s, sink, ck),
                    streams.issue_price_result,
                    lambda led: checks.issue_price(led, PARAMS, scoped=False)),
    "dangling": (lambda led, s, sink, ck: streams.start_dangling_reservations(led, PARAMS, s, sink, ck),
                 streams.dangling_result, lambda led: checks.dangling_reservations(led, PARAMS)),
    "backdated": (lambda led, s, sink, ck: streams.start_backdated_postings(PARAMS, s, sink, ck),
                  streams.backdated_result, lambda led: integrity.backdated_postings(led, PARAMS)),
    "line_totals": (lambda led, s, sink, ck: streams.start_line_totals(led, PARAMS, s, sink, ck),
                    streams.line_totals_result, lambda led: checks.line_totals(led, PARAMS, scope="none")),
}


@pytest.mark.parametrize("case", list(CASES))
def test_stream_restart_and_replay_match_batch(spark, waves, case):
    location, add = waves
    start, result, batch = CASES[case]
    add(0)
    ledger = read_ledger(spark, data_dir("sf0.01"))
    out = run_dir(spark, f"stream-{case}")
    sink, checkpoint = f"{out}/sink", f"{out}/checkpoint"

    def run():
        stream = table_stream(spark, location, "allocations", max_files_per_trigger=1)
        start(ledger, stream, sink, checkpoint).awaitTermination()

    run()
    add(1)
    run()
    _replay_last_batch(checkpoint)
    run()
    expected = batch(ledger.replace(allocations=spark.read.parquet(f"{location}/allocations.parquet")))
    assert_same_rows(result(spark, sink), [tuple(r) for r in expected.collect()])


def test_feed_is_judged_once_however_late_a_copy_comes(spark):
    source, location = data_dir("sf0.01"), run_dir(spark, "feed-source")
    feed = spark.read.parquet(f"{source}/allocation_feed.parquet").withColumn("__at", F.monotonically_increasing_id())
    total = feed.count()
    ledger, out = read_ledger(spark, source), run_dir(spark, "stream-feed")

    def run():
        stream = table_stream(spark, location, "allocation_feed", max_files_per_trigger=1)
        streams.start_issue_price_check_of_feed(ledger, PARAMS, stream, f"{out}/sink", f"{out}/seen",
                                                f"{out}/checkpoint").awaitTermination()

    def send(rows):
        rows.drop("__at").coalesce(1).write.mode("append").parquet(f"{location}/allocation_feed.parquet")

    parts = [feed.where((F.col("__at") * 4 / total).cast("int") == part) for part in range(4)]
    send(parts[0])
    run()
    send(parts[2])
    run()
    _replay_last_batch(f"{out}/checkpoint")
    run()
    send(parts[1])  # weeks late
    send(parts[3].unionByName(parts[0]))  # copies that come months after their originals
    run()
    expected = checks.issue_price(ledger.replace(allocations=feed.drop("__at")), PARAMS, scoped=False)
    assert_same_rows(streams.issue_price_result(spark, f"{out}/sink"), [tuple(r) for r in expected.collect()])
    assert expected.count() > 0


def test_ids_are_forgotten_after_the_delay(spark):
    # Made-up rows: id 1 comes again within two days, id 2 after five.
    def batch(*rows):
        return spark.createDataFrame([(i, dt.datetime(2024, 10, day, 12)) for i, day in rows], "id long, at timestamp")

    path = run_dir(spark, "seen")

    def fresh(number, *rows):
        left = remember_ids(batch(*rows), path, number, dt.timedelta(hours=48), "id", "at")
        return sorted(row.id for row in left.collect())

    assert fresh(0, (1, 1), (2, 1)) == [1, 2]
    assert fresh(1, (1, 1), (3, 2)) == [3]
    assert fresh(1, (1, 1), (3, 2)) == [3]  # replayed
    assert fresh(2, (4, 6), (2, 1)) == [2, 4]
    assert fresh(3, (2, 1), (4, 6)) == [2]


def test_daily_counts_match_reference_after_restart(spark, waves):
    location, add = waves
    add(0)
    out = run_dir(spark, "stream-daily")
    sink, checkpoint = f"{out}/sink", f"{out}/checkpoint"

    def run():
        stream = table_stream(spark, location, "allocations", max_files_per_trigger=2)
        streams.start_daily_posting_counts(PARAMS, stream, sink, checkpoint).awaitTermination()

    run()
    add(1)
    run()
    _replay_last_batch(checkpoint)
    run()
    one_pass = jobs.stream_daily_posting_counts(spark, location)
    assert_same_rows(streams.daily_counts_result(spark, sink), [tuple(r) for r in one_pass.collect()])
    assert one_pass.count() > 300


def test_missing_allocations_with_two_streams(spark, waves):
    location, add = waves
    add(0)
    ledger = read_ledger(spark, data_dir("sf0.01"))
    out = run_dir(spark, "stream-missing")
    sink, checkpoint = f"{out}/sink", f"{out}/checkpoint"

    def run():
        streams.start_missing_allocations(
            ledger, PARAMS, table_stream(spark, location, "stock_lines", max_files_per_trigger=1),
            table_stream(spark, location, "allocations", max_files_per_trigger=1), sink, checkpoint
        ).awaitTermination()

    run()
    add(1)
    run()
    expected = checks.missing_allocations(ledger, PARAMS, scoped=False)
    assert_same_rows(streams.missing_result(spark, sink), [tuple(r) for r in expected.collect()])


def test_upsert_batches_replay_and_replacement(spark, waves):
    location, add = waves
    add(0)
    out = run_dir(spark, "upsert-test")
    table, checkpoint = f"{out}/table", f"{out}/checkpoint"

    def run(where=location):
        stream = table_stream(spark, where, "allocations", max_files_per_trigger=1)
        upsert.start_allocations_upsert(stream, table, checkpoint, span=5_000).awaitTermination()

    run()
    add(1)
    run()
    _replay_last_batch(checkpoint)
    run()
    everything = spark.read.parquet(f"{location}/allocations.parquet")
    assert_same_rows(upsert.read_allocations_table(spark, table), [tuple(r) for r in everything.distinct().collect()])

    # A later extract re-sends one id with a corrected amount (made-up correction): it replaces the row.
    one = everything.orderBy("allocation_id").limit(1).withColumn("amount", (F.col("amount") + 1).cast("decimal(18,4)"))
    one.write.mode("append").parquet(f"{location}/allocations.parquet")
    run()
    merged = upsert.read_allocations_table(spark, table)
    assert merged.count() == everything.select("allocation_id").distinct().count()
    row = merged.where(F.col("allocation_id") == one.first().allocation_id).first()
    assert row.amount == one.first().amount


def test_merge_writes_only_the_ranges_it_changes(spark):
    path, schema = run_dir(spark, "keyed"), StructType.fromDDL("id long, value string")

    def merge(batch_id, rows, removed=()):
        keys = spark.createDataFrame([(row[0],) for row in rows] + [(i,) for i in removed], "id long")
        return merge_rows(spark.createDataFrame(rows, schema), path, batch_id, "id", keys, span=10)

    def stored():
        return sorted(map(tuple, read_rows(spark, path, schema).collect()))

    assert stored() == []
    assert merge(0, [(i, "a") for i in range(25)] + [(None, "x")]) == [0, 1, 2]
    assert merge(1, [(30, "b"), (3, "a"), (14, "a")]) == [3]  # two rows are as stored
    assert merge(2, [(14, None)], removed=[7, 99]) == [0, 1]
    expected = [(i, "a") for i in range(25) if i not in (7, 14)] + [(14, None), (30, "b")]
    assert stored() == sorted(expected, key=lambda row: row[0])
    assert merge(2, [(14, None)], removed=[7, 99]) == [0, 1]  # replayed
    assert merge(3, [], removed=[30]) == [3] and merge(4, [], removed=[30]) == []
    assert stored() == sorted(expected[:-1], key=lambda row: row[0])
    assert schema.names == ["id", "value"]
