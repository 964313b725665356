"""A stored table kept current by key, of which a batch rewrites only the ranges of keys that it changes.

The rows of each range of ``span`` keys lie in folders named after the range and the batch that wrote
them. A small list per batch says which folder of each range is current, so a merge stopped midway
stays invisible, and a replayed batch replaces its own folders. As ids rise with entry order, most
batches touch the newest ranges only; rows sent again unchanged touch none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktally.functions.folders import read_part, stored_parts, write_part
from stocktally.session import materialize

SPAN = 4_000_000  # keys in a range
LIST_SCHEMA = "range bigint, written_by bigint"


def _current(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """The batch that last wrote each range, as of the last batch (below ``before``): one entry per SPAN keys."""
    batches = [b for b in map(int, stored_parts(spark, f"{path}/ranges", "batch")) if before is None or b < before]
    if not batches:
        return {}
    return dict(map(tuple, read_part(spark, f"{path}/ranges", "batch", max(batches), LIST_SCHEMA).collect()))


def _read(spark: SparkSession, path: str, schema: str | T.StructType, current: dict[int, int]) -> DataFrame:
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not current:
        return spark.createDataFrame([], schema)
    with_part = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    rows = spark.read.schema(with_part).parquet(f"{path}/rows")
    return rows.where(F.col("part").isin([f"{r}-{batch}" for r, batch in current.items()])).drop("part")


def read_rows(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table after the last complete batch; empty if there was none."""
    return _read(spark, path, schema, _current(spark, path))


def merge_rows(rows: DataFrame, path: str, batch_id: int, key: str, replaced: DataFrame | None = None,
               span: int = SPAN) -> list[int]:
    """Put ``rows``, one per ``key``, in place of the stored rows with a key in ``replaced``; return the ranges written.

    ``replaced`` holds at least the keys of ``rows``, which it defaults to; further keys are removed. NULL keys
    are left out. ``span`` must stay the same for the life of a table.
    """
    spark, columns = rows.sparkSession, rows.columns
    of_key = F.expr(f"{key} div {span}")
    rows = rows.where(F.col(key).isNotNull())
    replaced = (rows if replaced is None else replaced).select(key).where(F.col(key).isNotNull())
    current = _current(spark, path, batch_id)
    touched = [row[0] for row in replaced.select(of_key).distinct().collect()]
    stored = {r: current[r] for r in touched if r in current}
    if stored:
        rows = materialize(rows, "merged-rows")
        old = _read(spark, path, rows.schema, stored)
        pairs = (old.join(replaced, key, "left_semi").select(key, F.struct(*columns).alias("old"))
                 .join(rows.select(key, F.struct(*columns).alias("new")), key, "full"))
        touched = [row[0] for row in pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(of_key).distinct().collect()]
        rows = rows.where(of_key.isin(touched))
        kept = _read(spark, path, rows.schema, {r: stored[r] for r in touched if r in stored})
        rows = kept.join(replaced, key, "left_anti").select(columns).unionByName(rows)
    if touched:
        # Few files per range: small ones are put together, large ones split.
        (rows.withColumn("part", F.concat_ws("-", of_key, F.lit(batch_id))).hint("rebalance", "part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{path}/rows"))
        current |= dict.fromkeys(touched, batch_id)
        write_part(spark.createDataFrame(list(current.items()), LIST_SCHEMA).coalesce(1), f"{path}/ranges", "batch", batch_id)
    return sorted(touched)
