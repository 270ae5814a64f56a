"""Schemas for invoice lines and the tables that contain them."""

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 3)

# Money is summed as decimals, so totals, ties and ranks do not depend on how rows are partitioned.
MONEY = DecimalType(38, 3)

LINE_SCHEMA = StructType(
    [
        StructField("invoice_id", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", LongType()),
        StructField("invoice_date", TimestampNTZType()),
        StructField("unit_price", PRICE),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)
LINE_COLUMNS = tuple(LINE_SCHEMA.fieldNames())
LINE_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in LINE_SCHEMA
)

CLEAN_LINE_SCHEMA = f"{LINE_DDL}, total_price decimal(38,3), is_cancellation boolean"

FEED_SCHEMA = StructType(
    [
        StructField("feed_no", LongType()),
        StructField("received_at", TimestampNTZType()),
        *LINE_SCHEMA.fields,
    ]
)

# Sort keys that define the line order for each source type.
LEDGER_ORDER = ("row_no",)
WORKBOOK_ORDER = ("file_id", "sheet_row")
FILE_ORDER = ("source_file", "source_row")
FEED_ORDER = ("received_at", "feed_no")
