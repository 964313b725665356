"""The checks as Structured Streaming queries over arriving allocation rows.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``;
each ``*_result`` function reads what the query has stored. The lookup tables
(lots, lines, headers, order lines, products) are read whole as static
DataFrames and joined per micro-batch.

Where the verdict depends on one row only (price, dangling, back-dated), each
micro-batch is judged as a batch query and repeats are dropped against the
findings earlier batches stored, so no streaming state is kept. Where a total
is kept (daily counts, line totals, unmatched lines), repeats are dropped with
streaming deduplication on ``allocation_id`` and the totals live in the state
store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocktally.functions.exprs import bit_clear, dec, gap_exceeds, utc_date, zero_line
from stocktally.functions.keyed_table import merge_rows, read_rows
from stocktally.operators import checks
from stocktally.operators.integrity import backdated_rows
from stocktally.params import AuditParams
from stocktally.sources.ledger import Ledger
from stocktally.streaming.io import (
    append_new, previous_version, read_batches, read_latest, read_version, remember_ids, table_stream, write_version,
)

ISSUE_PRICE_SCHEMA = ("allocation_id bigint, doc_code string, delivery_id bigint, delivery_code string, "
                      "delivery_date date, posting_price decimal(18,4), delivery_price decimal(18,4), "
                      "product_code string")
DANGLING_SCHEMA = ("allocation_id bigint, owner_id bigint, delivery_id bigint, product_code string, "
                   "delivery_code string")
BACKDATED_SCHEMA = "allocation_id bigint, owner_id bigint, allocation_date date, entered_at timestamp, lag int"
DAILY_SCHEMA = "allocation_date date, on_time bigint, late bigint, on_time_amount decimal(18,4)"
LINE_TOTALS_SCHEMA = ("line_id bigint, line_date date, doc_code string, net_value decimal(18,4), "
                      "product_code string, postings_sum decimal(18,4), difference decimal(18,4)")
MISSING_SCHEMA = "line_id bigint, doc_id bigint, doc_code string, doc_date date, product_code string"


def drop_repeats(stream: DataFrame) -> DataFrame:
    """Drop repeated allocation rows; every id seen stays in the state store, so any arrival order is exact."""
    return stream.dropDuplicates(["allocation_id"])


def _start(df: DataFrame, name: str, checkpoint: str, handler, mode: str = "append",
           trigger: dict | None = None) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_issue_price_check(ledger: Ledger, params: AuditParams, stream: DataFrame, sink: str,
                            checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flag mispriced postings as they arrive; a posting's verdict never changes later.

    The stream only keeps candidate postings; each micro-batch is then judged
    as an ordinary batch query, so the lookups of lots, lines and products are
    pruned by runtime filters built from the batch instead of reading those
    tables whole every batch. A posting flagged by an earlier batch is not
    stored again, so the sink itself is the deduplication state and holds
    findings only.
    """
    candidates = stream.where((F.col("kind") == params.posting_kind)
                              & (F.abs(F.col("qty")) > dec(params.min_abs_qty)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = checks.issue_price(ledger.replace(allocations=batch), params, scoped=False)
        append_new(found, sink, batch_id)

    return _start(candidates, "issue_price_check", checkpoint, handle, trigger=trigger)


def start_issue_price_check_of_feed(ledger: Ledger, params: AuditParams, feed: DataFrame, sink: str, seen: str,
                                    checkpoint: str, delay: dt.timedelta = dt.timedelta(hours=48),
                                    trigger: dict | None = None) -> StreamingQuery:
    """The price check over a feed that sends rows again, remembering posting ids for ``delay`` only.

    Copies normally come within the delay, measured by ``entered_at``; they are dropped before
    anything is looked up. A copy that comes later is judged again, but the sink holds each posting
    once, so it is not stored twice. No row is ever dropped for being late, as a watermark would do.
    """
    booked = feed.where(F.col("kind") == params.posting_kind)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        fresh = remember_ids(batch, seen, batch_id, delay, "allocation_id", "entered_at")
        append_new(checks.issue_price(ledger.replace(allocations=fresh), params, scoped=False), sink, batch_id)
        batch.unpersist()

    return _start(booked, "issue_price_check_of_feed", checkpoint, handle, trigger=trigger)


def start_dangling_reservations(ledger: Ledger, params: AuditParams, stream: DataFrame, sink: str,
                                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flag reservations whose order line does not exist, as they arrive.

    As for the price check, each micro-batch is judged as a batch query and a
    reservation stored by an earlier batch is not stored again.
    """
    held = stream.where(F.col("kind") == params.reservation_kind)

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = checks.dangling_reservations(ledger.replace(allocations=batch), params)
        append_new(found, sink, batch_id)

    return _start(held, "dangling_reservations", checkpoint, handle, trigger=trigger)


def start_backdated_postings(params: AuditParams, stream: DataFrame, sink: str, checkpoint: str,
                             lag_days: int = 7, trigger: dict | None = None) -> StreamingQuery:
    """Flag postings written more than ``lag_days`` after their booking date, as they arrive."""
    late = backdated_rows(stream.where(F.col("kind") == params.posting_kind), lag_days)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.distinct(), sink, batch_id)

    return _start(late, "backdated_postings", checkpoint, handle, trigger=trigger)


def start_daily_posting_counts(params: AuditParams, stream: DataFrame, sink: str, checkpoint: str,
                               lag_days: int = 7, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-day posting counts, on time and late, and the on-time value.

    Postings are deduplicated by id in the state store; a streaming aggregation
    by booking date emits the days a batch changed, and each batch stores a new
    version of the day table with those days replaced.
    """
    posted = drop_repeats(stream.where(F.col("kind") == params.posting_kind)).where(
        F.col("allocation_date").isNotNull())
    on_time = F.datediff(utc_date(F.col("entered_at")), F.col("allocation_date")) <= lag_days
    days = posted.groupBy("allocation_date").agg(
        F.count(F.when(on_time, 1)).alias("on_time"),
        F.count(F.when(~on_time, 1)).alias("late"),
        F.sum(F.when(on_time, F.col("amount"))).cast("decimal(18,4)").alias("on_time_amount"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        previous = read_version(spark, sink, previous_version(spark, sink, batch_id), DAILY_SCHEMA)
        kept = previous.join(batch.select("allocation_date"), "allocation_date", "left_anti")
        write_version(kept.unionByName(batch), sink, batch_id)
        batch.unpersist()

    return _start(days, "daily_posting_counts", checkpoint, handle, mode="update", trigger=trigger)


def start_line_totals(ledger: Ledger, params: AuditParams, stream: DataFrame, sink: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep every line's posting total current and store the lines out of balance.

    The running total per line lives in the state store; each batch receives
    the lines whose total changed, judges them against their net value, and
    replaces those lines in the stored out-of-balance table. A line that
    balances again drops out.
    """
    totals = (drop_repeats(stream.where(F.col("kind") == params.posting_kind))
              .groupBy("owner_id").agg(F.sum("amount").alias("postings_sum")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        lines = ledger.stock_lines.where(F.col("kind") != params.unreconciled_line_kind)
        changed = batch.select(F.col("owner_id").alias("line_id"), "postings_sum")
        joined = lines.select("line_id", "doc_id", "product_id", "line_date", "net_value").join(changed, "line_id")
        off = joined.where(F.round("postings_sum", params.money_scale) != F.round("net_value", params.money_scale))
        labelled = checks.lookup(off, ledger.stock_docs, "doc_id", "doc_id", {"doc_code": "doc_code"})
        labelled = checks.with_product_code(labelled, ledger).select(
            "line_id", "line_date", "doc_code", "net_value", "product_code",
            F.col("postings_sum").cast("decimal(18,4)").alias("postings_sum"),
            F.round(F.col("postings_sum") - F.col("net_value"), params.money_scale)
            .cast("decimal(18,4)").alias("difference"))
        merge_rows(labelled, sink, batch_id, "line_id", replaced=changed)
        batch.unpersist()

    return _start(totals, "line_totals", checkpoint, handle, mode="update", trigger=trigger)


def start_missing_allocations(ledger: Ledger, params: AuditParams, lines: DataFrame, allocations: DataFrame,
                              sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the set of live lines that no posting owns, over a stream of lines and one of allocations.

    Both streams become events keyed by line id; a streaming aggregation keeps,
    per line, the line itself (once it has arrived) and whether any posting owns
    it. Each batch judges the lines it changed again and replaces them in the stored
    table of unmatched lines, removing a line once a posting arrives.
    """
    line_fields = ["doc_id", "product_code", "flag", "qty", "unit_price"]
    line_events = lines.select("line_id", F.struct(*line_fields).alias("line"),
                               F.lit(0).alias("posted"))
    posting_events = (allocations.where((F.col("kind") == params.posting_kind) & F.col("owner_id").isNotNull())
                      .select(F.col("owner_id").alias("line_id"),
                              F.lit(None).cast(line_events.schema["line"].dataType).alias("line"),
                              F.lit(1).alias("posted")))
    per_line = line_events.unionByName(posting_events).groupBy("line_id").agg(
        F.max("line").alias("line"), F.max("posted").alias("posted"))
    docs = ledger.stock_docs.where(F.col("subkind") != params.cancelled_subkind).select(
        "doc_id", "doc_code", "doc_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        candidates = (batch.where((F.col("posted") == 0) & F.col("line").isNotNull())
                      .select("line_id", "line.*")
                      .where(bit_clear(F.col("flag"), params.kit_mask)
                             & ~zero_line(F.col("qty"), F.col("unit_price"), params.zero_qty, params.zero_price)))
        unmatched_now = candidates.join(docs, "doc_id").select(
            "line_id", "doc_id", "doc_code", "doc_date", "product_code")
        merge_rows(unmatched_now, sink, batch_id, "line_id", replaced=batch)
        batch.unpersist()

    return _start(per_line, "missing_allocations", checkpoint, handle, mode="update", trigger=trigger)


def issue_price_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, ISSUE_PRICE_SCHEMA)


def dangling_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, DANGLING_SCHEMA)


def backdated_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, BACKDATED_SCHEMA)


def daily_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_latest(spark, sink, DAILY_SCHEMA)


def line_totals_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_rows(spark, sink, LINE_TOTALS_SCHEMA)


def missing_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_rows(spark, sink, MISSING_SCHEMA)


def allocation_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, location, "allocations", max_files_per_trigger)
