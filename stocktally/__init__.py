"""stocktally: audit an inventory ledger for inconsistencies with Spark.

The ledger is eight tables (delivery lots, document headers and lines, the
allocations that tie lines and reservations to lots, order lines, products,
warehouses and a date index of lines). Every check is a plain DataFrame
transformation, so Catalyst prunes columns, pushes filters into the scan and
plans the joins; the results share one typed findings schema.
"""

from stocktally.params import AuditParams
from stocktally.schema import LEDGER_SCHEMAS, FINDINGS_SCHEMA
from stocktally.sources.ledger import Ledger, read_ledger

__all__ = ["AuditParams", "LEDGER_SCHEMAS", "FINDINGS_SCHEMA", "Ledger", "read_ledger"]
