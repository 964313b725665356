"""Load ledger tables with declared schemas.

Each table is checked against ``TABLE_SCHEMAS`` when it is opened: a missing
column or one of the wrong type stops the run before any check reads it. Narrow
numeric types are widened only when the value survives the cast unchanged; a
value the declared type cannot hold raises instead of being rounded or clipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktally.schema import OPTIONAL_COLUMNS, TABLE_SCHEMAS

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with an unusable type."""


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    if isinstance(target, _INTEGRAL):
        return isinstance(source, _INTEGRAL) or isinstance(source, T.DecimalType)
    if isinstance(target, T.DecimalType):
        return isinstance(source, _INTEGRAL) or isinstance(source, _FRACTIONAL)
    if isinstance(target, T.TimestampType):
        return isinstance(source, T.TimestampNTZType)
    return False


def widens(source: T.DataType, target: T.DataType) -> bool:
    """Whether ``target`` is a wider whole-number type, which holds every value of ``source``."""
    widths = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
    return type(source) in widths and type(target) in widths and widths.index(type(source)) < widths.index(type(target))


def exact_cast(column: Column, source: T.DataType, target: T.DataType, label: str) -> Column:
    """Cast ``column`` to ``target``, raising when a non-NULL value would change."""
    if source == target:
        return column
    if widens(source, target):
        return column.cast(target)  # always exact, and filters on it reach the scan
    converted = column.try_cast(target)
    if isinstance(target, T.TimestampType):
        return column.cast(target)
    lossless = converted.isNotNull() & (converted.cast(source) == column)
    return F.when(column.isNull() | lossless, converted).otherwise(
        F.raise_error(F.concat(F.lit(f"value of {label} does not fit {target.simpleString()}: "),
                               column.cast("string"))).cast(target))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` with the declared types."""
    declared = TABLE_SCHEMAS[table]
    optional = OPTIONAL_COLUMNS.get(table, frozenset())
    present = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in declared.fields:
        found = present.get(field.name.lower())
        if found is None:
            if field.name in optional:
                columns.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            raise SchemaMismatch(f"{table}: column {field.name} is missing")
        if not _castable(found.dataType, field.dataType):
            raise SchemaMismatch(
                f"{table}.{field.name}: stored as {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
        columns.append(exact_cast(F.col(found.name), found.dataType, field.dataType,
                                  f"{table}.{field.name}").alias(field.name))
    return df.select(columns)


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read ``<location>/<table>.parquet`` (a file or a folder of files) and conform it."""
    return conform(spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet"), table)


class Ledger:
    """The ledger tables of one source, opened lazily and conformed once each.

    Checks take a ``Ledger`` and touch only the tables they need, so a query
    reads only those files, and Catalyst prunes their columns.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame] | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self._loader = loader
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(f"not a ledger table: {name}")
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"ledger has no table {name}")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **frames: DataFrame) -> "Ledger":
        """A ledger with some tables swapped, for instance for a micro-batch of allocations."""
        merged = dict(self._frames)
        merged.update({name: conform(df, name) for name, df in frames.items()})
        return Ledger(self.spark, self._loader, merged)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Ledger":
        return cls(spark, None, {name: conform(df, name) for name, df in frames.items()})


def read_ledger(spark: SparkSession, location: str) -> Ledger:
    """A ledger whose tables are Parquet files named after the tables under ``location``."""
    return Ledger(spark, lambda name: read_table(spark, location, name))


def write_ledger(frames: Mapping[str, DataFrame], location: str, max_parallel: int = 4,
                 mode: str = "errorifexists") -> None:
    """Write ledger tables as ``<location>/<table>.parquet`` folders, several tables at a time.

    Each table is its own Spark job; running a few at once keeps the cluster
    busy while small tables finish. Every table is conformed to its declared
    schema first. An existing table is an error unless ``mode`` says otherwise.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, df = item
        conform(df, name).write.mode(mode).parquet(f"{location.rstrip('/')}/{name}.parquet")

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        list(pool.map(write, frames.items()))
