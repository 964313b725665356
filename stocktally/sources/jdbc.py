"""Read ledger tables straight from the ERP database over JDBC.

Large tables are read in parallel slices of their integer key
(``partitionColumn``), each slice a separate range query, so no single
connection pulls a whole table. Source column names can differ from ours; a
``column_map`` renames them before the declared schema is enforced.

A partitioned read is not one database snapshot: rows written between the
slice queries can show up as false orphans. For a nightly audit prefer an
exported snapshot (see ``stocktally.plans.snapshot``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.schema import LEDGER_SCHEMAS, TABLE_KEYS
from stocktally.sources.ledger import Ledger, conform


def jdbc_options(url: str, source_table: str, *, key: str | None = None,
                 bounds: tuple[int, int] | None = None, num_partitions: int = 1,
                 query_timeout: int = 60, fetch_size: int = 10_000,
                 properties: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options for ``spark.read.format('jdbc')``; slices the read when bounds are known."""
    options = {"url": url, "dbtable": source_table, "queryTimeout": str(query_timeout),
               "fetchsize": str(fetch_size)}
    if key and bounds and num_partitions > 1:
        options.update(partitionColumn=key, lowerBound=str(bounds[0]),
                       upperBound=str(bounds[1]), numPartitions=str(num_partitions))
    options.update(dict(properties or {}))
    return options


def key_bounds(spark: SparkSession, url: str, source_table: str, key: str,
               properties: Mapping[str, str] | None = None) -> tuple[int, int] | None:
    """Smallest and largest key, computed by the database in a one-row query."""
    probe = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source_table}) bounds"
    row = (spark.read.format("jdbc").options(**jdbc_options(url, probe, properties=properties))
           .load().first())
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def rename_columns(df: DataFrame, column_map: Mapping[str, str] | None) -> DataFrame:
    """Rename source columns to ours (``column_map`` maps theirs to ours); others keep their names."""
    column_map = dict(column_map or {})
    return df.select([F.col(c).alias(column_map.get(c, c)) for c in df.columns])


def open_jdbc_table(spark: SparkSession, url: str, table: str, *, source_table: str | None = None,
                    column_map: Mapping[str, str] | None = None, num_partitions: int = 1,
                    query_timeout: int = 60, properties: Mapping[str, str] | None = None) -> DataFrame:
    """One ledger table over JDBC under the ledger's column names, in the types the database gives.

    ``column_map`` maps source column names to ours. With ``num_partitions`` > 1
    the read is split into key ranges between the key's minimum and maximum.
    """
    source_table = source_table or table
    column_map = dict(column_map or {})
    ours_to_theirs = {ours: theirs for theirs, ours in column_map.items()}
    key = TABLE_KEYS[table]
    bounds = None
    if num_partitions > 1:
        bounds = key_bounds(spark, url, source_table, ours_to_theirs.get(key, key), properties)
    df = (spark.read.format("jdbc")
          .options(**jdbc_options(url, source_table, key=ours_to_theirs.get(key, key), bounds=bounds,
                                  num_partitions=num_partitions, query_timeout=query_timeout,
                                  properties=properties))
          .load())
    return rename_columns(df, column_map)


def read_jdbc_table(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """One ledger table over JDBC, conformed to its declared schema; ``options`` as for ``open_jdbc_table``."""
    return conform(open_jdbc_table(spark, url, table, **options), table)


def jdbc_ledger(spark: SparkSession, url: str, *, source_tables: Mapping[str, str] | None = None,
                column_maps: Mapping[str, Mapping[str, str]] | None = None,
                num_partitions: Mapping[str, int] | None = None, query_timeout: int = 60,
                properties: Mapping[str, str] | None = None) -> Ledger:
    """A ledger read over JDBC; each table is opened when a check first needs it."""
    source_tables = dict(source_tables or {})
    column_maps = dict(column_maps or {})
    num_partitions = dict(num_partitions or {})

    def load(name: str) -> DataFrame:
        return read_jdbc_table(spark, url, name, source_table=source_tables.get(name, name),
                               column_map=column_maps.get(name), query_timeout=query_timeout,
                               num_partitions=num_partitions.get(name, 1), properties=properties)

    assert set(source_tables) <= set(LEDGER_SCHEMAS)
    return Ledger(spark, load)
