"""Declared schemas of the ledger tables and of the findings table.

The first column of every ledger table is its key. Quantities and money are
DECIMAL(18,4) so that rounding and tolerance tests are exact; comparing on
doubles would make values such as 50.005 round differently from the source.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LEDGER_SCHEMAS: dict[str, T.StructType] = {
    "deliveries": _struct(
        ("delivery_id", T.LongType()),
        ("delivery_code", T.StringType()),
        ("delivery_date", T.DateType()),
        ("product_id", T.LongType()),
        ("warehouse_id", T.LongType()),
        ("unit_price", MONEY),
        ("qty", MONEY),
        ("qty_received", MONEY),
        ("qty_on_hand", MONEY),
        ("initial_value", MONEY),
        ("current_value", MONEY),
    ),
    "allocations": _struct(
        ("allocation_id", T.LongType()),
        ("kind", T.IntegerType()),
        ("subkind", T.IntegerType()),
        ("flag", T.IntegerType()),
        ("owner_id", T.LongType()),
        ("delivery_id", T.LongType()),
        ("product_id", T.LongType()),
        ("allocation_date", T.DateType()),
        ("qty", MONEY),
        ("amount", MONEY),
        ("entered_at", T.TimestampType()),
    ),
    "stock_lines": _struct(
        ("line_id", T.LongType()),
        ("doc_id", T.LongType()),
        ("product_id", T.LongType()),
        ("product_code", T.StringType()),
        ("line_date", T.DateType()),
        ("kind", T.IntegerType()),
        ("flag", T.IntegerType()),
        ("qty", MONEY),
        ("unit_price", MONEY),
        ("net_value", MONEY),
    ),
    "stock_docs": _struct(
        ("doc_id", T.LongType()),
        ("doc_code", T.StringType()),
        ("doc_date", T.DateType()),
        ("subkind", T.IntegerType()),
    ),
    "products": _struct(
        ("product_id", T.LongType()),
        ("product_code", T.StringType()),
        ("product_name", T.StringType()),
    ),
    "warehouses": _struct(
        ("warehouse_id", T.LongType()),
        ("warehouse_code", T.StringType()),
    ),
    "order_lines": _struct(
        ("order_line_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("qty", MONEY),
    ),
    "line_index": _struct(
        ("line_id", T.LongType()),
        ("line_date", T.DateType()),
    ),
}

# Tables beside the ledger's eight that some reports read. The feed sends allocation rows as they are entered.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "lot_stock": _struct(
        ("delivery_id", T.LongType()),
        ("qty_received", MONEY),
        ("qty_on_hand", MONEY),
    ),
    "allocation_feed": LEDGER_SCHEMAS["allocations"],
}
TABLE_SCHEMAS: dict[str, T.StructType] = {**LEDGER_SCHEMAS, **SIDE_SCHEMAS}

# Columns a source may lack without failing the load; they are read as NULL.
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {
    "products": frozenset({"product_name"}),
    "order_lines": frozenset({"order_id", "product_id", "qty"}),
}

TABLE_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in LEDGER_SCHEMAS.items()}

FINDINGS_SCHEMA = _struct(
    ("check_id", T.StringType()),
    ("check_order", T.IntegerType()),
    ("entity_id", T.LongType()),
    ("parent_id", T.LongType()),
    ("doc_code", T.StringType()),
    ("ref_date", T.DateType()),
    ("product_code", T.StringType()),
    ("delivery_id", T.LongType()),
    ("delivery_code", T.StringType()),
    ("warehouse_code", T.StringType()),
    ("expected", MONEY),
    ("actual", MONEY),
    ("difference", MONEY),
)

FINDING_IDENTITY = ("check_id", "entity_id", "parent_id")

# The six checks, in report order.
CHECK_ORDER: dict[str, int] = {"A1": 1, "A2": 2, "A3": 2, "A4": 3, "A5": 4, "A6": 5}
