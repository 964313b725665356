"""Declared conversions, ledger sources described by settings, and runs over several ledgers."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocktally.__main__ import main
from stocktally.plans.ledgers import LedgerRun, audit_ledgers
from stocktally.session import run_dir
from stocktally.sources.conversions import DateText, NumberText, Rounded, load_converted, parse_conversion
from stocktally.sources.ledger import SchemaMismatch, write_ledger
from stocktally.sources.settings import open_source

from tests.edge_ledger import EDGE_PARAMS, edge_frames, edge_ledger
from tests.helpers import assert_same_rows

DOCS = "doc_id long, doc_code string, doc_date string, subkind int"


def test_dates_convert_or_are_set_aside(spark):
    texts = ["2024-02-29", " 2024-01-05 ", None, "2023-02-29", "2024-1-5", "05.01.2024", "", "2024-01-05 10:00"]
    rows = spark.createDataFrame([(i, "D", text, 1) for i, text in enumerate(texts)], DOCS)
    quarantine = run_dir(spark, "quarantine")
    loaded = load_converted(rows, "stock_docs", {"doc_date": DateText()}, quarantine)
    assert {row.doc_id: row.doc_date for row in loaded.collect()} == {0: dt.date(2024, 2, 29), 1: dt.date(2024, 1, 5), 2: None}
    aside = spark.read.parquet(quarantine).select("doc_id", F.inline("rejected")).collect()
    assert {(row.doc_id, row.column_name, row.value) for row in aside} == {(i, "doc_date", texts[i]) for i in range(3, 8)}


def test_numbers_convert_or_are_set_aside(spark):
    values = [(1, 1.00005, "2.5"), (2, -1.00005, " 3 "), (3, float("inf"), "1"), (4, 1e300, "1"), (5, None, None),
              (6, 0.1, "x"), (7, 0.1, "1.00001")]
    rows = spark.createDataFrame(values, "delivery_id long, qty_received double, qty_on_hand string")
    declared = {"qty_received": Rounded(), "qty_on_hand": NumberText()}
    loaded = {row.delivery_id: row[1:] for row in load_converted(rows, "lot_stock", declared, run_dir(spark, "q")).collect()}
    assert loaded == {1: (Decimal("1.0001"), Decimal("2.5")), 2: (Decimal("-1.0001"), Decimal("3")), 5: (None, None)}


def test_undeclared_differences_stop_the_load(spark):
    rows = spark.createDataFrame([(1, "D", "2024-01-01", 1)], DOCS)
    for conversions in ({}, {"doc_date": Rounded()}, {"doc_date": DateText(), "nothing": DateText()}):
        with pytest.raises(SchemaMismatch):
            load_converted(rows, "stock_docs", conversions, run_dir(spark, "q"))
    with pytest.raises(SchemaMismatch):  # floating-point money without a conversion
        load_converted(spark.createDataFrame([(1, 1.5, 1.5)], "delivery_id long, qty_received double, qty_on_hand double"),
                       "lot_stock", {}, run_dir(spark, "q"))
    assert parse_conversion("date:dd.MM.yyyy") == DateText("dd.MM.yyyy") and parse_conversion("rounded") == Rounded()
    with pytest.raises(ValueError):
        parse_conversion("guess")


def test_command_line_audits_a_group_of_described_sources(spark, tmp_path, capsys):
    frames, plain, foreign = edge_frames(spark), str(tmp_path / "plain"), str(tmp_path / "foreign")
    write_ledger(frames, plain)
    # The second company's export has its own table and column names and keeps dates as text (made up).
    write_ledger({name: df for name, df in frames.items() if name != "stock_docs"}, foreign)
    frames["stock_docs"].select(F.col("doc_id").alias("number"), "doc_code", F.date_format("doc_date", "dd.MM.yyyy").alias("written"),
                                "subkind").write.parquet(f"{foreign}/papers.parquet")
    audit = {"days_back": EDGE_PARAMS.days_back, "min_delivery_id": EDGE_PARAMS.min_delivery_id}
    described = {"folder": foreign, "tables": {"stock_docs": "papers"},
                 "columns": {"stock_docs": {"number": "doc_id", "written": "doc_date"}},
                 "conversions": {"stock_docs": {"doc_date": "date:dd.MM.yyyy"}}}
    sources = [{"label": "plain", "folder": plain, **audit}, {"label": "other/foreign", **described, **audit}]
    (tmp_path / "sources.json").write_text(json.dumps(sources))
    main(["group", "--sources", str(tmp_path / "sources.json"), "--output", str(tmp_path / "out"), "--as-of", str(EDGE_PARAMS.as_of)])
    digests = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert [row["db_label"] for row in digests] == ["other/foreign", "plain"]
    assert digests[0]["finding_count"] == digests[1]["finding_count"] > 0
    opened = open_source(spark, described, str(tmp_path / "q"))
    assert_same_rows(opened.stock_docs, [tuple(row) for row in frames["stock_docs"].collect()])
    with pytest.raises(ValueError):
        open_source(spark, {"folder": "x", "jdbc": {}}, "q")


def test_every_ledger_of_a_run_needs_its_own_label(spark):
    run = LedgerRun(edge_ledger(spark), EDGE_PARAMS.with_(db_label="a"))
    for runs in ([run, run], [LedgerRun(run.ledger, EDGE_PARAMS)]):
        with pytest.raises(ValueError):
            audit_ledgers(runs, "unused")
