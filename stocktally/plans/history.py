"""The history of findings across nightly runs.

The history table holds one row per finding identity (check, entity, parent;
a NULL parent is a value) with the first and last run it was seen in and the
number of runs. It is stored in numbered versions under one folder: merging
runs reads the latest version and writes the next, so a merge stopped midway
leaves the previous version intact. Each version also records which run dates
it contains, and a run date already merged is skipped, so merging it again
changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.functions.folders import read_part, stored_parts, write_part
from stocktally.schema import FINDING_IDENTITY

HISTORY_SCHEMA = ("check_id string, entity_id bigint, parent_id bigint, first_seen date, "
                  "last_seen date, runs_seen bigint")


def _latest_version(spark: SparkSession, path: str) -> int | None:
    return max(map(int, stored_parts(spark, f"{path}/runs", "version")), default=None)


def _version(spark: SparkSession, path: str, part: str, version: int | None, schema: str) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return read_part(spark, f"{path}/{part}", "version", version, schema)


def merge_runs(spark: SparkSession, path: str, runs: DataFrame, nights: list[dt.date] | None = None) -> int:
    """Merge runs' findings (``as_of`` plus the identity columns) into the history at ``path``.

    ``nights`` lists the run dates that ``runs`` covers, those without findings
    included; without it only dates with findings are known. Returns the version now current. Run dates the history already holds are
    ignored; if nothing new remains, no version is written.
    """
    current = _latest_version(spark, path)
    history = _version(spark, path, "findings", current, HISTORY_SCHEMA)
    merged_dates = _version(spark, path, "runs", current, "as_of date")
    fresh = runs.select("as_of", *FINDING_IDENTITY).join(merged_dates, "as_of", "left_anti")
    covered = runs.select("as_of") if nights is None else spark.createDataFrame([(n,) for n in nights], "as_of date")
    fresh_dates = covered.distinct().join(merged_dates, "as_of", "left_anti")
    if fresh_dates.limit(1).count() == 0:
        return current if current is not None else -1
    seen = (fresh.distinct().groupBy(*FINDING_IDENTITY)
            .agg(F.min("as_of").alias("new_first"), F.max("as_of").alias("new_last"),
                 F.count(F.lit(1)).alias("new_runs")))
    same = [history[c].eqNullSafe(seen[c]) for c in FINDING_IDENTITY]
    joined = history.join(seen, same[0] & same[1] & same[2], "full_outer")
    combined = joined.select(
        *[F.coalesce(history[c], seen[c]).alias(c) for c in FINDING_IDENTITY],
        F.least(history["first_seen"], seen["new_first"]).alias("first_seen"),
        F.greatest(history["last_seen"], seen["new_last"]).alias("last_seen"),
        (F.coalesce(history["runs_seen"], F.lit(0)) + F.coalesce(seen["new_runs"], F.lit(0)))
        .alias("runs_seen"))
    version = 0 if current is None else current + 1
    # Findings first, run dates last: a version counts once its run dates are written.
    write_part(combined, f"{path}/findings", "version", version)
    write_part(merged_dates.unionByName(fresh_dates), f"{path}/runs", "version", version)
    return version


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The current history, with ``open`` true for findings seen in the latest merged run."""
    current = _latest_version(spark, path)
    history = _version(spark, path, "findings", current, HISTORY_SCHEMA)
    latest_run = _version(spark, path, "runs", current, "as_of date").agg(F.max("as_of")).first()[0]
    return history.select(*FINDING_IDENTITY, "first_seen", "last_seen", "runs_seen",
                          (F.col("last_seen") == F.lit(latest_run)).alias("open"))
