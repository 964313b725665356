"""Source options and command-line parsing that need no database or cluster."""

import datetime as dt

from stocktally.__main__ import _parser
from stocktally.params import AuditParams
from stocktally.sources.jdbc import jdbc_options


def test_jdbc_read_is_sliced_by_key_range():
    options = jdbc_options("jdbc:example://db/erp", "lines", key="id", bounds=(1, 1_000_000), num_partitions=16,
                           query_timeout=60)
    assert options["partitionColumn"] == "id"
    assert (options["lowerBound"], options["upperBound"], options["numPartitions"]) == ("1", "1000000", "16")
    assert options["queryTimeout"] == "60" and options["dbtable"] == "lines"


def test_jdbc_read_without_bounds_is_one_query():
    options = jdbc_options("jdbc:example://db/erp", "goods", key="id", bounds=None, num_partitions=16)
    assert "partitionColumn" not in options


def test_command_line_defaults():
    args = _parser().parse_args(["backfill", "--ledger", "in", "--output", "out", "--first", "2024-12-01",
                                 "--last", "2024-12-31", "--skip-done"])
    assert (args.first, args.last, args.skip_done, args.days_back) == (
        dt.date(2024, 12, 1), dt.date(2024, 12, 31), True, 3)


def test_params_for_today():
    params = AuditParams.for_today(days_back=5)
    assert params.as_of == dt.date.today() and params.cutoff == dt.date.today() - dt.timedelta(days=5)


def test_source_columns_are_renamed_then_conformed(spark):
    from pyspark.sql import functions as F

    from stocktally.sources.jdbc import rename_columns
    from stocktally.sources.ledger import conform

    from tests.conftest import data_dir

    # The same table as an ERP would name its columns (made-up source names).
    theirs = {"doc_id": "number", "doc_code": "label", "doc_date": "written_on", "subkind": "type_code"}
    source = spark.read.parquet(f"{data_dir('sf0.001')}/stock_docs.parquet").select(
        *[F.col(ours).alias(src) for ours, src in theirs.items()], F.lit(1).alias("extra"))
    docs = conform(rename_columns(source, {src: ours for ours, src in theirs.items()}), "stock_docs")
    assert docs.columns == ["doc_id", "doc_code", "doc_date", "subkind"]
    assert docs.count() == source.count()
