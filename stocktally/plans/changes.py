"""Audit the whole history every night, judging again only what changed since the last snapshot.

Two snapshots are compared row by row through hashes. From the records that were inserted,
changed or deleted follow the lots, postings, lines and reservations whose verdict can differ: the
checks run over those alone, and every other finding is carried over from the night before. The
result equals a full audit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.functions.folders import read_part, stored_parts, write_part
from stocktally.operators import checks
from stocktally.params import AuditParams
from stocktally.schema import LEDGER_SCHEMAS, TABLE_KEYS
from stocktally.session import materialize
from stocktally.sources.ledger import Ledger

VERDICT_SCHEMA = "check_id string, entity_id bigint, expected decimal(18,4), actual decimal(18,4)"
COMPARED = ("deliveries", "allocations", "stock_lines", "stock_docs", "order_lines")


def changed_keys(before: DataFrame, after: DataFrame, key: str, also: tuple[str, ...] = ()) -> DataFrame:
    """``key`` and the ``also`` columns of every row version that only one of two snapshots holds.

    A changed row appears with its old and its new values. Repeats of a row count once.
    """
    def hashed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(key, *also, F.xxhash64(*df.columns).alias("version"), F.lit(sign).alias("side"))

    sides = hashed(before, 1).unionByName(hashed(after, 2)).groupBy(key, *also, "version").agg(
        F.min("side").alias("first"), F.max("side").alias("last"))
    return sides.where(F.col("first") == F.col("last")).select(key, *also).distinct()


def _verdicts(ledger: Ledger, params: AuditParams, only: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The history's findings in VERDICT_SCHEMA; ``only`` names the entities to judge by check (column ``entity_id``)."""
    # Labels are not stored, so the dictionaries are left out; Spark then drops their lookups.
    ledger = ledger.replace(**{name: ledger.spark.createDataFrame([], LEDGER_SCHEMAS[name]) for name in ("products", "warehouses")})

    def keep(check: str, df: DataFrame, column: str) -> DataFrame:
        return df if only is None else df.join(only[check].select(F.col("entity_id").alias(column)), column, "left_semi")

    def with_(check: str, **columns: str) -> Ledger:
        return ledger.replace(**{table: keep(check, ledger.table(table), column) for table, column in columns.items()})

    parts = {
        "A1": checks.delivery_value(with_("A1", deliveries="delivery_id"), params),
        "A2": checks.issue_price(with_("A2", allocations="allocation_id"), params, scoped=False),
        "A4": checks.missing_allocations(with_("A4", stock_lines="line_id", allocations="owner_id"), params, scoped=False),
        "A5": checks.line_totals(with_("A5", stock_lines="line_id", allocations="owner_id"), params, scope="none"),
        "A6": checks.dangling_reservations(with_("A6", allocations="allocation_id"), params),
    }
    found = None
    for check, df in parts.items():
        part = checks.findings_of(check, df).select("check_id", "entity_id", "expected", "actual")
        found = part if found is None else found.unionByName(part)
    return found


def affected_entities(before: Ledger, after: Ledger, params: AuditParams) -> dict[str, DataFrame]:
    """Per check, the entities (``entity_id``) whose verdict a change between two snapshots can bear on."""
    also = {"allocations": ("kind", "owner_id")}
    changed = {name: materialize(changed_keys(before.table(name), after.table(name), TABLE_KEYS[name], also.get(name, ())),
                                 f"changed-{name}") for name in COMPARED}

    def ids(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.col(column).alias("entity_id"))

    def followers(table: str, column: str, parent: str, entity: str) -> DataFrame:
        """Records of a table that name a changed parent."""
        parents = changed[parent].select(F.col(TABLE_KEYS[parent]).alias(column))
        return ids(after.table(table).join(parents, column, "left_semi"), entity)

    allocations = changed["allocations"]
    booked = ids(allocations.where(F.col("kind") == params.posting_kind), "owner_id")
    lines = ids(changed["stock_lines"], "line_id").unionByName(booked)
    return {
        "A1": ids(changed["deliveries"], "delivery_id"),
        "A2": ids(allocations, "allocation_id").unionByName(followers("allocations", "delivery_id", "deliveries", "allocation_id")),
        "A4": lines.unionByName(followers("stock_lines", "doc_id", "stock_docs", "line_id")),
        "A5": lines,
        "A6": ids(allocations, "allocation_id").unionByName(followers("allocations", "owner_id", "order_lines", "allocation_id")),
    }


def audit_history(ledger: Ledger, params: AuditParams, path: str) -> None:
    """Judge the whole history of ``ledger`` and store its findings as the night ``params.as_of``."""
    write_part(_verdicts(ledger, params), path, "as_of", params.as_of)


def audit_changes(before: Ledger, after: Ledger, params: AuditParams, path: str, last_night: dt.date) -> None:
    """Store the findings of ``after`` as the night ``params.as_of``, building on those of ``last_night``.

    ``before`` is the snapshot that ``last_night`` was judged on. The night before is only
    read, so running a night again stores the same findings again.
    """
    spark = after.spark
    if str(last_night) not in stored_parts(spark, path, "as_of"):
        raise FileNotFoundError(f"no findings of {last_night} under {path}; run audit_history on that snapshot first")
    affected = {check: materialize(df.where(F.col("entity_id").isNotNull()).distinct(), f"affected-{check}")
                for check, df in affected_entities(before, after, params).items()}
    again = None
    for check, df in affected.items():
        part = df.select(F.lit(check).alias("check_id"), "entity_id")
        again = part if again is None else again.unionByName(part)
    carried = read_part(spark, path, "as_of", last_night, VERDICT_SCHEMA).join(again, ["check_id", "entity_id"], "left_anti")
    write_part(carried.unionByName(_verdicts(after, params, affected)), path, "as_of", params.as_of)


def compare_nights(spark, path: str, last_night: dt.date, tonight: dt.date) -> DataFrame:
    """Every finding of either night with its status: new, resolved, changed or unchanged."""
    old, new = (read_part(spark, path, "as_of", night, VERDICT_SCHEMA).withColumn("there", F.lit(True)).alias(name)
                for night, name in ((last_night, "old"), (tonight, "new")))
    both = old.join(new, ["check_id", "entity_id"], "full_outer")
    same = F.col("old.expected").eqNullSafe(F.col("new.expected")) & F.col("old.actual").eqNullSafe(F.col("new.actual"))
    status = (F.when(F.col("old.there").isNull(), "new").when(F.col("new.there").isNull(), "resolved")
              .when(same, "unchanged").otherwise("changed"))
    gone = F.col("new.there").isNull()
    return both.select("check_id", "entity_id", status.alias("status"),
                       *[F.when(gone, F.col(f"old.{name}")).otherwise(F.col(f"new.{name}")).alias(name) for name in ("expected", "actual")])
