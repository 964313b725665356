"""Messages, digest and row numbering on the hand-written ledger."""

import pytest
from pyspark.sql import functions as F

from stocktally.functions.frames import number_rows
from stocktally.operators import checks
from stocktally.plans.report import DIGEST_TITLE, report_digest, report_messages
from stocktally.schema import FINDINGS_SCHEMA

from tests.edge_ledger import EDGE_PARAMS, edge_ledger


@pytest.fixture(scope="module")
def findings(spark):
    return checks.all_findings(edge_ledger(spark), EDGE_PARAMS, ordered=False)


def test_messages_numbered_in_report_order(findings):
    rows = report_messages(findings).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, 18))
    assert [(r.check_id, r.entity_id) for r in rows[3:6]] == [("A2", 11), ("A3", 20), ("A3", 21)]
    assert all(r.message for r in rows)
    by_entity = {(r.check_id, r.entity_id, r.parent_id): r.message for r in rows}
    assert by_entity[("A1", 7, None)].startswith("A1 ") and "lot 7 " in by_entity[("A1", 7, None)]
    assert "(none)" in by_entity[("A1", 7, None)]  # no product and no warehouse
    assert "posting 11" in by_entity[("A3", 20, 11)]


def test_digest_counts_and_notifies(findings):
    row = report_digest(findings, EDGE_PARAMS).first()
    assert (row.finding_count, row.should_notify, row.lines_in_body, row.truncated) == (17, True, 17, False)
    assert row.subject == DIGEST_TITLE
    body_lines = row.body.split("\n")
    assert body_lines[1] == "" and len(body_lines) == 2 + 17
    assert body_lines[2].startswith("A1 ")


def test_digest_caps_body_and_labels_subject(findings):
    row = report_digest(findings, EDGE_PARAMS.with_(max_lines=5, db_label="PROD")).first()
    assert (row.finding_count, row.lines_in_body, row.truncated) == (17, 5, True)
    assert row.subject == f"{DIGEST_TITLE} PROD"
    assert len(row.body.split("\n")) == 2 + 5


def test_digest_of_a_clean_run(spark):
    empty = spark.createDataFrame([], FINDINGS_SCHEMA)
    quiet = report_digest(empty, EDGE_PARAMS).first()
    assert (quiet.finding_count, quiet.should_notify, quiet.lines_in_body, quiet.truncated) == (0, False, 0, False)
    forced = report_digest(empty, EDGE_PARAMS.with_(force_notify=True)).first()
    assert forced.should_notify is True


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5003).alias("k"))
    numbered = number_rows(df, [F.col("k")], "seq").collect()
    assert sorted(r.seq for r in numbered) == list(range(1, 5001))
    assert [r.k for r in sorted(numbered, key=lambda r: r.seq)] == sorted(r.k for r in numbered)


def test_text_report_keeps_report_order(spark, findings):
    import glob
    import os

    from stocktally.plans.report import write_report_text
    from stocktally.session import run_dir

    path = run_dir(spark, "report-text")
    messages = report_messages(findings)
    write_report_text(messages.repartition(3), path)
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    assert lines == [r.message for r in messages.orderBy("seq").collect()]


def test_messages_stay_on_one_line(spark):
    # A made-up finding whose product code carries a line break.
    row = [("A4", 3, 1, None, "D1", None, "P1\nX", None, None, None, None, None, None)]
    messages = report_messages(spark.createDataFrame(row, FINDINGS_SCHEMA)).collect()
    assert "\n" not in messages[0].message and "P1 X" in messages[0].message
