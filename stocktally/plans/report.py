"""Readable output of a run: one message per finding, a capped digest, and the findings sink.

Messages are numbered in report order without gathering the findings in one
task (see ``number_rows``). The digest body keeps at most ``max_lines``
messages, so the one value that is collected has a fixed bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocktally.functions.exprs import text_or
from stocktally.functions.folders import write_part
from stocktally.functions.frames import number_rows
from stocktally.operators.checks import report_order
from stocktally.params import AuditParams
from stocktally.schema import CHECK_ORDER

DIGEST_TITLE = "Ledger audit findings"
DIGEST_CAVEAT = ("Findings can be false positives: for example, issues booked after a receipt price "
                 "correction show a price gap although the ledger is right.")
MISSING = "(none)"


def _t(name: str):
    # Line breaks inside a stored code would split the message; they become spaces.
    return F.regexp_replace(text_or(F.col(name), MISSING), r"[\r\n]+", " ")


def _message(check_id: str):
    """The message template of one check; every field the check carries is shown."""
    templates = {
        "A1": ("A1 delivery value drift: lot %s (code %s, dated %s), product %s, warehouse %s: "
               "initial value %s, current value %s, difference %s",
               ["entity_id", "delivery_code", "ref_date", "product_code", "warehouse_code",
                "expected", "actual", "difference"]),
        "A2": ("A2 issue price: posting %s on document %s, lot %s (code %s, dated %s), product %s: "
               "lot price %s, posting price %s, difference %s",
               ["entity_id", "doc_code", "delivery_id", "delivery_code", "ref_date", "product_code",
                "expected", "actual", "difference"]),
        "A3": ("A3 price correction %s for posting %s on lot %s: document %s, line price %s, "
               "correction amount %s",
               ["entity_id", "parent_id", "delivery_id", "doc_code", "expected", "actual"]),
        "A4": ("A4 missing posting: line %s of document %s dated %s, product %s",
               ["entity_id", "doc_code", "ref_date", "product_code"]),
        "A5": ("A5 line total: line %s of document %s dated %s, product %s: net value %s, "
               "postings sum %s, difference %s",
               ["entity_id", "doc_code", "ref_date", "product_code", "expected", "actual", "difference"]),
        "A6": ("A6 dangling reservation: allocation %s, product %s, lot %s (code %s)",
               ["entity_id", "product_code", "delivery_id", "delivery_code"]),
    }
    template, fields = templates[check_id]
    return F.format_string(template, *[_t(f) for f in fields])


def message_text():
    """A column rendering a findings row as one line of English text."""
    expr = None
    for check_id in CHECK_ORDER:
        branch = _message(check_id)
        expr = (F.when(F.col("check_id") == check_id, branch) if expr is None
                else expr.when(F.col("check_id") == check_id, branch))
    fallback = F.format_string("%s finding %s", _t("check_id"), _t("entity_id"))
    return expr.otherwise(fallback)


def report_messages(findings: DataFrame) -> DataFrame:
    """One numbered message per finding, in report order."""
    numbered = number_rows(findings, report_order(), "seq")
    return numbered.select("seq", "check_id", "check_order", "entity_id", "parent_id",
                           message_text().alias("message"))


def report_digest(findings: DataFrame, params: AuditParams) -> DataFrame:
    """One row: subject, capped body, number of findings and whether to notify.

    Only the first ``max_lines`` findings are sorted out, by a top-k, and rendered; the others are just
    counted. Both read ``findings``, so give a stored table where computing them costs much.
    """
    limit = params.max_lines
    first = findings.orderBy(*report_order()).limit(limit)
    # NULLs come first in a sorted array of structs, as they do in report order.
    place = ["check_order", F.coalesce("parent_id", "entity_id").alias("group"), "parent_id", "entity_id"]
    lines = first.select(F.lit(0).cast("long").alias("found"), F.struct(*place, message_text().alias("message")).alias("line"))
    counted = findings.agg(F.count(F.lit(1)).alias("found"))
    summary = counted.unionByName(lines, allowMissingColumns=True).agg(
        F.sum("found").alias("finding_count"), F.collect_list("line").alias("lines"))
    subject = DIGEST_TITLE if params.db_label is None else f"{DIGEST_TITLE} {params.db_label}"
    ordered = F.transform(F.array_sort(F.col("lines")), lambda line: line["message"])
    body = F.concat(F.lit(DIGEST_CAVEAT + "\n\n"), F.array_join(ordered, "\n"))
    count = F.col("finding_count")
    return summary.select(
        F.lit(subject).alias("subject"), body.alias("body"), count.alias("finding_count"),
        ((count > 0) | F.lit(bool(params.force_notify))).alias("should_notify"),
        F.least(count, F.lit(limit).cast("long")).alias("lines_in_body"),
        (count > F.lit(limit)).alias("truncated"))


def write_findings(findings: DataFrame, path: str, as_of: dt.date) -> None:
    """Store one run's findings as the ``as_of`` partition of a findings table.

    Only that partition is replaced, also by a run without findings: a rerun of
    the same night leaves one copy, and other nights are untouched.
    """
    write_part(findings, path, "as_of", as_of)


def findings_count_by_check(findings: DataFrame) -> DataFrame:
    """Findings and distinct product codes per check, with a row for every check."""
    spark = findings.sparkSession
    checks = spark.createDataFrame(list(CHECK_ORDER.items()), "check_id string, check_order int")
    counts = findings.groupBy("check_id").agg(F.count(F.lit(1)).alias("findings"),
                                              F.countDistinct("product_code").alias("products"))
    return (F.broadcast(checks).join(counts, "check_id", "left")
            .select("check_id", "check_order",
                    F.coalesce(F.col("findings"), F.lit(0).cast("long")).alias("findings"),
                    F.coalesce(F.col("products"), F.lit(0).cast("long")).alias("products")))


def findings_by_product(findings: DataFrame) -> DataFrame:
    """Findings per check and exact product code; a NULL code is a group of its own."""
    return findings.groupBy("check_id", "product_code").agg(F.count(F.lit(1)).alias("findings"))


def top_products_by_findings(findings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` product codes with the most findings, ties by code."""
    counts = (findings.where(F.col("product_code").isNotNull())
              .groupBy("product_code").agg(F.count(F.lit(1)).alias("findings")))
    leaders = counts.orderBy(F.col("findings").desc(), F.col("product_code").asc()).limit(top)
    order = Window.orderBy(F.col("findings").desc(), F.col("product_code").asc())
    return leaders.select(F.row_number().over(order).alias("rank"), "product_code", "findings")


def write_report_text(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the messages as plain text lines in report order.

    The sort range-partitions by ``seq``, so the part files, read in name
    order, hold the lines in report order; no single task writes them all.
    An existing folder is an error unless ``mode`` says otherwise.
    """
    messages.orderBy("seq").select("message").write.mode(mode).text(path)


def write_night_report(messages: DataFrame, path: str, as_of) -> None:
    """Store one night's messages as text under ``as_of=<date>``, in report order.

    Like the findings, the night's folder is replaced on a rerun and other
    nights are untouched.
    """
    messages.orderBy("seq").select("message").write.mode("overwrite").text(f"{path}/as_of={as_of}")
