"""Every lot's past states, kept from nightly snapshots.

A night stores only the lots that changed since the snapshot before it: new and changed rows, and a
mark for lots that are gone. ``<path>/changes/run=<id>`` holds such changes, and the newest
``<path>/nights/version=<n>`` says which of them make up the history. A version becomes visible when
it is complete, so a stopped run leaves the history as it was. A late or repeated
snapshot writes its own changes and those of the next night anew; all other nights stay. One
writer at a time may add snapshots.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stocktally.functions.exprs import rounded_differs
from stocktally.functions.folders import read_part, stored_parts, write_part
from stocktally.operators.checks import untouched_lot
from stocktally.params import AuditParams
from stocktally.schema import LEDGER_SCHEMAS

LOT_COLUMNS = [field.name for field in LEDGER_SCHEMAS["deliveries"].fields]
STATE_COLUMNS = [name for name in LOT_COLUMNS if name != "delivery_id"]
CHANGE_SCHEMA = T.StructType([*LEDGER_SCHEMAS["deliveries"].fields, T.StructField("gone", T.BooleanType()),
                              T.StructField("night", T.DateType())])
NIGHT_SCHEMA = "night date, run string"


def stored_nights(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """The nights of the history in order, each with the run that holds its changes."""
    versions = stored_parts(spark, f"{path}/nights", "version")
    if not versions:
        return {}
    newest = max(versions, key=int)
    return dict(sorted(read_part(spark, f"{path}/nights", "version", newest, NIGHT_SCHEMA).collect()))


def _changes(spark: SparkSession, path: str, runs: list[str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(*[f"{path}/changes/run={run}" for run in runs])


def _lots(spark: SparkSession, path: str, runs: list[str]) -> DataFrame:
    """The lots as they stand after the changes of ``runs``."""
    newest = F.max_by(F.struct(*STATE_COLUMNS, "gone"), "night").alias("state")
    return (_changes(spark, path, runs).groupBy("delivery_id").agg(newest).where(~F.col("state.gone"))
            .select("delivery_id", "state.*").drop("gone"))


def _store_changes(before: DataFrame, after: DataFrame, path: str, night: dt.date) -> str:
    """Write what differs between two states of all lots; return the run that holds it."""
    sides = [df.select("delivery_id", F.struct(*STATE_COLUMNS).alias(name)) for df, name in ((before, "old"), (after, "new"))]
    changed = sides[0].join(sides[1], "delivery_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    run = uuid.uuid4().hex[:16]
    (changed.select("delivery_id", *[F.col(f"new.{name}").alias(name) for name in STATE_COLUMNS],
                    F.col("new").isNull().alias("gone"), F.lit(night).alias("night"))
     .write.parquet(f"{path}/changes/run={run}"))
    return run


def add_snapshot(lots: DataFrame, path: str, night: dt.date) -> None:
    """Add one night's lots (one row per lot, all with an id) to the history at ``path``.

    The nights may come in any order, and a night given again replaces what it held.
    """
    spark = lots.sparkSession
    nights = stored_nights(spark, path)
    added = {night: _store_changes(_lots(spark, path, [run for day, run in nights.items() if day < night]), lots, path, night)}
    following = next((day for day in nights if day > night), None)
    if following is not None:
        known = _lots(spark, path, [run for day, run in nights.items() if day <= following])
        added[following] = _store_changes(lots, known, path, following)
    version = max(map(int, stored_parts(spark, f"{path}/nights", "version")), default=0) + 1
    rows = spark.createDataFrame(list({**nights, **added}.items()), NIGHT_SCHEMA).coalesce(1)
    write_part(rows, f"{path}/nights", "version", version)


def lots_on(spark: SparkSession, path: str, night: dt.date) -> DataFrame:
    """All lots as the last snapshot up to ``night`` shows them."""
    return _lots(spark, path, [run for day, run in stored_nights(spark, path).items() if day <= night])


def lot_state_history(spark: SparkSession, path: str, params: AuditParams) -> DataFrame:
    """One row per lot and unbroken run of snapshots that show it unchanged, with the night its value first went wrong.

    A state is wrong when an untouched lot's current value differs from its initial value.
    """
    nights = stored_nights(spark, path)
    days = list(nights)
    # One row per stored night.
    previous = F.broadcast(spark.createDataFrame(list(zip(days[1:], days)), "next date, last date"))
    lot = Window.partitionBy("delivery_id")
    wrong = untouched_lot(params) & rounded_differs(F.col("initial_value"), F.col("current_value"), params.money_scale)
    states = (_changes(spark, path, list(nights.values()))
              .withColumn("next", F.lead("night").over(lot.orderBy("night")))
              .withColumn("value_wrong", ~F.col("gone") & F.coalesce(wrong, F.lit(False)))
              .withColumn("first_wrong", F.min(F.when(F.col("value_wrong"), F.col("night"))).over(lot))
              .where(~F.col("gone")))
    return states.join(previous, "next", "left").select(
        "delivery_id", F.col("night").alias("valid_from"), F.coalesce("last", F.lit(days[-1] if days else None).cast("date")).alias("valid_to"),
        "qty_on_hand", "current_value", "value_wrong", "first_wrong")
