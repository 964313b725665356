"""One nightly run over several ledgers, each with its own label, settings, findings and digest.

Ids repeat between ledgers and mean different records there, so every ledger is audited
by its own plan over its own tables: nothing can match across two of them, and the result is the
same whether a ledger is audited alone or with others. A few ledgers run at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.functions.folders import read_part, stored_parts
from stocktally.params import AuditParams
from stocktally.plans.nightly import nightly_audit
from stocktally.schema import FINDINGS_SCHEMA
from stocktally.sources.ledger import Ledger

DIGEST_SCHEMA = ("subject string, body string, finding_count bigint, should_notify boolean, lines_in_body bigint, "
                 "truncated boolean")


@dataclass(frozen=True)
class LedgerRun:
    """One ledger and the settings of its audit; ``params.db_label`` names it."""

    ledger: Ledger
    params: AuditParams


def _folder(path: str, label: str) -> str:
    return f"{path}/db_label={quote(label, safe='')}"


def audit_ledgers(runs: Sequence[LedgerRun], output: str, max_parallel: int = 4) -> None:
    """Audit every ledger; store findings and digest under its label and run date.

    ``<output>/findings`` and ``<output>/digest`` have a folder per label, and in it one per
    run date, which a rerun replaces, also when nothing is found any more. Every ledger must have a label of
    its own. If an audit fails, the others still finish and are stored; then the first failure is raised.
    """
    labels = [run.params.db_label for run in runs]
    if not all(labels) or len(set(labels)) < len(labels):
        raise ValueError("every ledger of a run needs a db_label of its own")

    def audit(run: LedgerRun) -> None:
        nightly_audit(run.ledger, run.params, _folder(f"{output}/findings", run.params.db_label),
                      _folder(f"{output}/digest", run.params.db_label))

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        started = [pool.submit(audit, run) for run in runs]
    for finished in started:
        finished.result()


def _read(spark: SparkSession, path: str, labels: Sequence[str], as_of: dt.date, schema) -> DataFrame:
    parts = [read_part(spark, _folder(path, label), "as_of", as_of, schema).select(F.lit(label).alias("db_label"), "*")
             for label in labels if str(as_of) in stored_parts(spark, _folder(path, label), "as_of")]
    if not parts:
        return spark.createDataFrame([], schema).select(F.lit("").alias("db_label"), "*")
    return reduce(DataFrame.unionByName, parts)


def read_findings(spark: SparkSession, output: str, labels: Sequence[str], as_of: dt.date) -> DataFrame:
    """The stored findings of one night for the given ledgers, with ``db_label``."""
    return _read(spark, f"{output}/findings", labels, as_of, FINDINGS_SCHEMA)


def read_digests(spark: SparkSession, output: str, labels: Sequence[str], as_of: dt.date) -> DataFrame:
    """One digest row for each of the given ledgers that was audited that night, with ``db_label``."""
    return _read(spark, f"{output}/digest", labels, as_of, DIGEST_SCHEMA)
