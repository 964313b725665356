"""Reading ledger tables: Parquet extracts or a JDBC database, with declared schemas."""

from stocktally.sources.ledger import Ledger, read_ledger, read_table, conform
from stocktally.sources.jdbc import read_jdbc_table, jdbc_ledger

__all__ = ["Ledger", "read_ledger", "read_table", "conform", "read_jdbc_table", "jdbc_ledger"]
