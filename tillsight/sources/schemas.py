"""Declared schemas of the input tables and of the report.

Inputs are always read with these schemas, never inferred, so a file with a
changed type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


QTY = DecimalType(12, 3)
PRICE = DecimalType(14, 4)
PERCENT = DecimalType(5, 2)
TS = TimestampNTZType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "stores": _schema(("id", LongType()), ("name", StringType())),
    "categories": _schema(("id", LongType()), ("name", StringType()), ("parent_id", LongType())),
    "partners": _schema(("id", LongType()), ("name", StringType())),
    "users": _schema(
        ("id", LongType()), ("partner_id", LongType()), ("login", StringType()), ("active", BooleanType())
    ),
    "templates": _schema(
        ("id", LongType()),
        ("name", StringType()),
        ("categ_id", LongType()),
        ("barcode", StringType()),
        ("list_price", PRICE),
        ("standard_price", PRICE),
        ("active", BooleanType()),
    ),
    "variants": _schema(
        ("id", LongType()),
        ("product_tmpl_id", LongType()),
        ("barcode", StringType()),
        ("default_code", StringType()),
        ("active", BooleanType()),
    ),
    "product_stock": _schema(
        ("template_id", LongType()),
        ("on_hand", QTY),
        ("forecast_qty", QTY),
        ("incoming_qty", QTY),
        ("outgoing_qty", QTY),
        ("reorder_rules", IntegerType()),
        ("reorder_min", QTY),
        ("reorder_max", QTY),
    ),
    "sessions": _schema(
        ("id", LongType()),
        ("config_id", LongType()),
        ("name", StringType()),
        ("user_id", LongType()),
        ("start_at", TS),
        ("stop_at", TS),
    ),
    "sales_orders": _schema(
        ("id", LongType()),
        ("name", StringType()),
        ("date_order", TS),
        ("session_id", LongType()),
        ("user_id", LongType()),
        ("create_date", TS),
    ),
    "order_lines": _schema(
        ("id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("qty", QTY),
        ("price_unit", PRICE),
        ("discount", PERCENT),
        ("create_date", TS),
        ("write_date", TS),
    ),
}

# Kept apart from the tables of the report, which does without it.
PRICE_HISTORY_SCHEMA = _schema(
    ("id", LongType()),
    ("template_id", LongType()),
    ("list_price", PRICE),
    ("standard_price", PRICE),
    ("valid_from", TS),
    ("valid_to", TS),
)

ORDER_LINE_COLUMNS = [f.name for f in TABLE_SCHEMAS["order_lines"].fields]

# The stored and returned report: key, sales measures, trailing averages,
# cost and margin, barcode, then the stock block.
REPORT_SCHEMA = StructType(
    [
        StructField("seller_id", LongType(), True),
        StructField("store_id", LongType(), True),
        StructField("template_id", LongType(), True),
        StructField("category_id", LongType(), True),
        StructField("gross_sales", DoubleType(), True),
        StructField("units", DoubleType(), True),
        StructField("discounts", DoubleType(), True),
        StructField("net_sales", DoubleType(), True),
        StructField("avg_daily_sales", DoubleType(), True),
        StructField("avg_daily_units", DoubleType(), True),
        StructField("total_cost", DoubleType(), True),
        StructField("list_margin", DoubleType(), True),
        StructField("unit_cost", DoubleType(), True),
        StructField("barcode", StringType(), True),
        StructField("on_hand", DoubleType(), True),
        StructField("forecast_qty", DoubleType(), True),
        StructField("incoming_qty", DoubleType(), True),
        StructField("outgoing_qty", DoubleType(), True),
        StructField("reorder_rules", IntegerType(), True),
        StructField("reorder_min", DoubleType(), True),
        StructField("reorder_max", DoubleType(), True),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
KEY = ["seller_id", "store_id", "template_id"]
STOCK_COLUMNS = [
    "on_hand",
    "forecast_qty",
    "incoming_qty",
    "outgoing_qty",
    "reorder_rules",
    "reorder_min",
    "reorder_max",
]
