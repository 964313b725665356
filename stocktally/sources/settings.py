"""A ledger source described by settings, as a JSON file gives them.

    {"label": "main",
     "folder": "/data/ledger",                      or
     "jdbc": {"url": "jdbc:...", "properties": {"user": "audit", "password": "$ERP_PASSWORD"},
              "partitions": {"allocations": 32}, "timeout": 60},
     "tables": {"allocations": "postings_export"},
     "columns": {"allocations": {"booked_on": "allocation_date"}},
     "conversions": {"allocations": {"allocation_date": "date:yyyy-MM-dd", "amount": "rounded"}},
     "days_back": 3, "min_delivery_id": 0}

``tables`` and ``columns`` give the source's own names where they differ from the ledger's.
Environment variables in JDBC properties are filled in, so no password need stand in the file.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stocktally.params import AuditParams
from stocktally.schema import LEDGER_SCHEMAS
from stocktally.sources.conversions import load_converted, parse_conversion
from stocktally.sources.jdbc import open_jdbc_table, rename_columns
from stocktally.sources.ledger import Ledger, conform

KNOWN = {"label", "folder", "jdbc", "tables", "columns", "conversions", "days_back", "min_delivery_id"}


def open_source(spark: SparkSession, settings: Mapping[str, Any], quarantine: str) -> Ledger:
    """The ledger that ``settings`` describe; each table is opened when a check first needs it.

    Rows that do not convert go to ``<quarantine>/<table>``.
    """
    unknown = set(settings) - KNOWN
    if unknown or ("folder" in settings) == ("jdbc" in settings):
        raise ValueError(f"a source has either a folder or a jdbc entry, and no entry {', '.join(sorted(unknown)) or 'else'}")
    for entry in ("tables", "columns", "conversions"):
        if set(settings.get(entry, {})) - set(LEDGER_SCHEMAS):
            raise ValueError(f"{entry} names a table that a ledger does not have")
    columns, tables = settings.get("columns", {}), settings.get("tables", {})
    conversions = {table: {column: parse_conversion(text) for column, text in declared.items()}
                   for table, declared in settings.get("conversions", {}).items()}

    def raw(table: str) -> DataFrame:
        name = tables.get(table, table)
        if "folder" in settings:
            return rename_columns(spark.read.parquet(f"{settings['folder'].rstrip('/')}/{name}.parquet"), columns.get(table))
        jdbc = settings["jdbc"]
        properties = {key: os.path.expandvars(str(value)) for key, value in jdbc.get("properties", {}).items()}
        return open_jdbc_table(spark, jdbc["url"], table, source_table=name, column_map=columns.get(table),
                               num_partitions=jdbc.get("partitions", {}).get(table, 1),
                               query_timeout=jdbc.get("timeout", 60), properties=properties)

    def load(table: str) -> DataFrame:
        if table in conversions:
            return load_converted(raw(table), table, conversions[table], f"{quarantine}/{table}")
        return conform(raw(table), table)

    return Ledger(spark, load)


def audit_params(settings: Mapping[str, Any], defaults: AuditParams) -> AuditParams:
    """``defaults`` with the label and scope that ``settings`` give."""
    return defaults.with_(db_label=settings.get("label", defaults.db_label),
                          days_back=int(settings.get("days_back", defaults.days_back)),
                          min_delivery_id=int(settings.get("min_delivery_id", defaults.min_delivery_id)))
