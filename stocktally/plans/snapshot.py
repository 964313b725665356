"""Land a typed snapshot of the eight ledger tables for the audits to read.

Each table is read with its declared schema (a missing or mistyped column
stops the run, a value its type cannot hold raises), exact repeated rows are
dropped, and the table is written under ``<target>/<table>`` in the partition
``as_of=<label>/run=<id>``. Only after every table is written does the run add
its entry to ``<target>/_runs``; readers take the newest finished run of a
label, so a stopped run is never visible and a new run with the same label
replaces the earlier snapshot for every reader.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stocktally.functions.folders import folder_exists
from stocktally.schema import LEDGER_SCHEMAS, TABLE_KEYS
from stocktally.sources.ledger import Ledger

STATS_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, distinct_keys bigint, null_keys bigint"


def ingest_snapshot(source: Ledger, target: str, as_of: dt.date,
                    tables: tuple[str, ...] = tuple(LEDGER_SCHEMAS), max_parallel: int = 4) -> DataFrame:
    """Write a snapshot labelled ``as_of`` of ``tables`` from ``source``; return per-table counts."""
    spark = source.spark
    run_id = uuid.uuid4().hex[:16]

    def land(name: str) -> tuple:
        table = source.table(name)
        key = TABLE_KEYS[name]
        # The source is read once: its rows are counted on their way into the snapshot.
        seen = Observation()
        counted = table.observe(seen, F.count(F.lit(1)).alias("rows"),
                                F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"))
        counted.distinct().write.parquet(f"{target}/{name}/as_of={as_of}/run={run_id}")
        stored = _snapshot_table(spark, target, name, as_of, run_id).agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("keys")).first()
        # Spark reports nothing for a table that it knows to be empty.
        read = seen.get if stored["rows"] else {"rows": 0, "null_keys": 0}
        return name, read["rows"], stored["rows"], stored["keys"], read["null_keys"]

    # Tables are independent jobs; a few run at once so small tables do not leave the cluster idle.
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        stats = list(pool.map(land, tables))
    # The run becomes visible only now, with every table in place.
    (spark.createDataFrame([(as_of, run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                           "as_of date, run string, finished_at timestamp")
     .write.mode("append").parquet(f"{target}/_runs"))
    return spark.createDataFrame(stats, STATS_SCHEMA)


def _snapshot_table(spark: SparkSession, target: str, name: str, as_of: dt.date, run_id: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMAS[name]).parquet(f"{target}/{name}/as_of={as_of}/run={run_id}")


def latest_run(spark: SparkSession, target: str, as_of: dt.date) -> str | None:
    """The newest finished run for ``as_of``, or None."""
    if not folder_exists(spark, f"{target}/_runs"):
        return None
    runs = spark.read.parquet(f"{target}/_runs").where(F.col("as_of") == F.lit(as_of))
    row = runs.orderBy(F.col("finished_at").desc(), F.col("run").desc()).select("run").first()
    return None if row is None else row[0]


def read_snapshot(spark: SparkSession, target: str, as_of: dt.date) -> Ledger:
    """The ledger as of the newest finished snapshot labelled ``as_of``."""
    run_id = latest_run(spark, target, as_of)
    if run_id is None:
        raise FileNotFoundError(f"no finished snapshot labelled {as_of} under {target}")
    return Ledger(spark, lambda name: _snapshot_table(spark, target, name, as_of, run_id))
