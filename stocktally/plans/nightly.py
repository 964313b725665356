"""Nightly runs, backfills over a range of nights, and the history of findings across runs.

A backfill does not rerun the audit once per night. Each check's rule, apart
from its scope, does not depend on the run date, so every check runs once, with
the widest scope any night of the range has, and each finding is expanded to
the nights whose scope admits it: all nights for checks without a date scope, the nights up to
``date + days_back`` for date-scoped ones, and the nights whose line watermark
lies below the line id for the line-total check. The expansion is a bounded
``sequence`` per finding, never a cross product of tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.functions.folders import mark_part, read_part, read_parts, stored_parts, write_part
from stocktally.operators import checks
from stocktally.operators.scope import line_watermark_series
from stocktally.params import AuditParams
from stocktally.plans.report import (
    report_digest, report_messages, write_findings, write_night_report,
)
from stocktally.schema import FINDING_IDENTITY, FINDINGS_SCHEMA
from stocktally.session import materialize
from stocktally.sources.ledger import Ledger

FINDING_COLUMNS = [f.name for f in FINDINGS_SCHEMA.fields]


def _expand(df: DataFrame, first: dt.date, last: Column) -> DataFrame:
    """One row per run date from ``first`` to ``last``; none when ``last`` is before ``first``."""
    nights = F.when(last >= F.lit(first), F.sequence(F.lit(first), last, F.expr("INTERVAL 1 DAY")))
    return df.withColumn("as_of", F.explode(nights))


def backfill_findings(ledger: Ledger, params: AuditParams, first: dt.date, last: dt.date) -> DataFrame:
    """The findings of every nightly run from ``first`` to ``last``, with the run date ``as_of``.

    Equal to running ``all_findings`` once per night, but the ledger is read
    once for the whole range.
    """
    last_night = F.lit(last)

    def within_lookback(date_col: str) -> Column:
        # A row dated d is in scope while as_of - days_back <= d; an undated row never is.
        # (least() skips NULLs, so the NULL case is spelled out.)
        date = F.col(date_col)
        return F.when(date.isNotNull(), F.least(last_night, F.date_add(date, params.days_back)))

    a1 = _expand(checks.findings_of("A1", checks.delivery_value(ledger, params)), first, last_night)

    # Nothing dated before the first night's cutoff is in scope on any night of the range, so the
    # date-scoped checks run once with that cutoff, and their scans prune everything older.
    earliest = params.at(first)
    # The mispriced postings are few and serve three times, so they are found once and stored.
    off = materialize(checks.mispriced_postings(ledger, earliest).distinct(), "mispriced-postings")
    price_last = off.select(F.col("allocation_id").alias("__finding"),
                              within_lookback("allocation_date").alias("__last"))
    a2 = (checks.findings_of("A2", checks.label_mispriced(off, ledger))
          .join(price_last, F.col("entity_id") == F.col("__finding")))
    a2 = _expand(a2, first, F.col("__last"))
    corrections = checks.findings_of("A3", checks.price_corrections(ledger, params, off))
    a3 = _expand(corrections.join(price_last, F.col("parent_id") == F.col("__finding")),
                 first, F.col("__last"))

    missing = checks.findings_of("A4", checks.missing_allocations(ledger, earliest, scoped=True))
    a4 = _expand(missing, first, within_lookback("ref_date"))

    # Line totals: only lines above the lowest watermark of the range can be in any night's scope.
    series = line_watermark_series(ledger, first, last, params.days_back).select("as_of", "watermark")
    lowest = series.agg(F.min("watermark")).first()[0] or 0
    totals = checks.findings_of("A5", checks.line_totals(ledger, params, watermark=lowest))
    # One watermark per night: a bound set by the date range, so the series is broadcast.
    a5 = (_expand(totals, first, last_night).join(F.broadcast(series), "as_of")
          .where(F.col("entity_id") > F.col("watermark")))

    a6 = _expand(checks.findings_of("A6", checks.dangling_reservations(ledger, params)), first, last_night)

    parts = [part.select(*FINDING_COLUMNS, "as_of") for part in (a1, a2, a3, a4, a5, a6)]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


def nightly_audit(ledger: Ledger, params: AuditParams, findings_path: str, digest_path: str,
                  report_path: str | None = None) -> DataFrame:
    """Run every check for ``params.as_of``, store its findings and digest, return the stored rows.

    The findings become the ``as_of`` partition of the findings table and the
    digest row the ``as_of`` partition of the digest table; a rerun of the same
    night replaces both. The digest is built from the stored findings, so the
    two always agree, and the checks run once. With ``report_path`` the night's
    messages are also stored there as text, one line per finding.
    """
    write_findings(checks.all_findings(ledger, params, ordered=False), findings_path, params.as_of)
    stored = (read_part(ledger.spark, findings_path, "as_of", params.as_of, FINDINGS_SCHEMA)
              .withColumn("as_of", F.lit(params.as_of)))
    write_part(report_digest(stored.drop("as_of"), params), digest_path, "as_of", params.as_of)
    if report_path is not None:
        write_night_report(report_messages(stored.drop("as_of")), report_path, params.as_of)
    return stored


def run_backfill(ledger: Ledger, params: AuditParams, first: dt.date, last: dt.date,
                 findings_path: str, *, skip_done: bool = False) -> DataFrame:
    """Backfill the findings table for the nights ``first`` to ``last``; return the stored rows.

    Each night is its own partition, replaced as a whole, also where a night has
    no findings, so rerunning a stopped backfill never duplicates a night. With
    ``skip_done`` the nights already stored are left as they are, and only the
    range of the others is computed.
    """
    nights = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    done = stored_nights(ledger.spark, findings_path) if skip_done else []
    missing = [night for night in nights if night not in done]
    if missing:
        findings = materialize(backfill_findings(ledger, params, missing[0], missing[-1])
                               .where(F.col("as_of").isin(missing)), "backfill")
        (findings.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of").parquet(findings_path))
        # A dynamic overwrite leaves nights without rows alone: each of those is stored as empty. A night
        # counts as finished by its own marker.
        found = {row[0] for row in findings.select("as_of").distinct().collect()}
        for night in missing:
            if night in found:
                mark_part(ledger.spark, findings_path, "as_of", night)
            else:
                write_part(findings.limit(0), findings_path, "as_of", night)
    return read_parts(ledger.spark, findings_path, "as_of", nights, FINDINGS_SCHEMA, "date")


def stored_nights(spark, findings_path: str) -> list[dt.date]:
    """Run dates already stored in a findings table (partition values, read from the folder names)."""
    return [dt.date.fromisoformat(night) for night in stored_parts(spark, findings_path, "as_of")]


def new_since_previous_run(ledger: Ledger, params: AuditParams) -> DataFrame:
    """Findings present tonight but not last night (``new``) or the reverse (``resolved``).

    Both nights come from one backfill pass; one grouping by finding identity
    then tells which nights each finding appears in.
    """
    tonight = params.as_of
    both = backfill_findings(ledger, params, tonight - dt.timedelta(days=1), tonight)
    per_identity = both.groupBy(*FINDING_IDENTITY).agg(
        F.min("as_of").alias("first_night"), F.max("as_of").alias("last_night"),
        F.first("product_code").alias("product_code"), F.first("ref_date").alias("ref_date"))
    changed = per_identity.where(F.col("first_night") == F.col("last_night"))
    status = F.when(F.col("last_night") == F.lit(tonight), F.lit("new")).otherwise(F.lit("resolved"))
    return changed.select(status.alias("status"), *FINDING_IDENTITY, "product_code", "ref_date")
