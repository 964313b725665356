"""Stream sources and idempotent micro-batch sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.functions.folders import part_names, read_part, read_parts, stored_parts, write_part
from stocktally.schema import TABLE_SCHEMAS
from stocktally.sources.ledger import conform

MICROS_IN_HOUR = 3_600_000_000


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def table_stream(spark: SparkSession, location: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` under ``location`` in file order, with its declared schema.

    ``<location>/<table>.parquet`` may be a folder that extract files are added
    to, or a single file, which is then read as one batch.
    """
    path = f"{location.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", f"{table}.parquet").parquet(location)
    return conform(stream, table)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows as partition ``batch=<id>``, replacing it if it exists."""
    write_part(df, path, "batch", batch_id)


def earlier_keys(spark: SparkSession, path: str, batch_id: int, key: str) -> DataFrame:
    """The ``key`` values stored by batches before ``batch_id`` (none before the first batch)."""
    earlier = [batch for batch in stored_parts(spark, path, "batch") if int(batch) < batch_id]
    return read_parts(spark, path, "batch", earlier, f"{key} bigint", "long").select(key)


def append_new(found: DataFrame, path: str, batch_id: int, key: str = "allocation_id") -> None:
    """Store the rows of ``found`` whose key no earlier batch stored, as batch ``batch_id``.

    Earlier batches are only read, so replaying a batch recomputes the same
    rows and replaces its own partition: nothing is lost or repeated.
    """
    fresh = found.join(earlier_keys(found.sparkSession, path, batch_id, key), key, "left_anti")
    write_batch(fresh, path, batch_id)


def remember_ids(batch: DataFrame, path: str, batch_id: int, delay: dt.timedelta, key: str, time: str) -> DataFrame:
    """The rows of ``batch`` whose ``key`` no earlier batch brought within ``delay`` of the newest ``time`` seen.

    Keys are kept by the hour of their ``time`` in ``<path>/hour=<h>/batch=<id>``, and only the hours
    within the delay are ever read: what is older is forgotten. A replayed batch
    ignores and replaces what it stored before.
    """
    spark, micros = batch.sparkSession, int(delay.total_seconds() * 1_000_000)
    at = F.unix_micros(time)
    newest = batch.agg(F.max(at)).first()[0]
    if newest is None:
        return batch
    hours = [int(hour) for hour in part_names(spark, path, "hour")]
    # What earlier batches brought decides as well when the batch itself comes late.
    least = max([newest, *[hour * MICROS_IN_HOUR for hour in hours]]) - micros
    recent = [f"{path}/hour={hour}" for hour in hours if (hour + 1) * MICROS_IN_HOUR > least]
    fresh = batch
    if recent:
        known = (spark.read.schema(f"{key} bigint, at bigint, hour bigint, batch bigint").option("basePath", path)
                 .parquet(*recent).where((F.col("batch") < batch_id) & (F.col("at") > least)))
        fresh = batch.join(known.select(key), key, "left_anti")
    (batch.select(key, at.alias("at")).where(F.col("at") > least).distinct()
     .withColumn("hour", F.expr(f"at div {MICROS_IN_HOUR}")).withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(path))
    return fresh


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows stored by ``write_batch`` (empty with ``schema`` if nothing was written)."""
    return read_parts(spark, path, "batch", stored_parts(spark, path, "batch"), schema, "long").drop("batch")


def previous_version(spark: SparkSession, path: str, before: int) -> int | None:
    """The latest stored version below ``before``, or None."""
    return max((v for v in map(int, stored_parts(spark, path, "version")) if v < before), default=None)


def read_version(spark: SparkSession, path: str, version: int | None, schema: str) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return read_part(spark, path, "version", version, schema)


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Store a whole table as version ``version``; earlier versions stay readable."""
    write_part(df, path, "version", version)


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest version of a versioned table."""
    latest = previous_version(spark, path, 1 << 62)
    return read_version(spark, path, latest, schema)
