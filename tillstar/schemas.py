"""Column lists and Spark schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight content columns of an invoice line, in export order.
RAW_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.DoubleType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

# Raw lines as the daily exports deliver them: arrival order and landing file first.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("source_file", T.StringType()),
        *RAW_SCHEMA.fields,
    ]
)

LEDGER_COLUMNS = ["unique_row_id", *RAW_COLUMNS]

# What a ledger version stores: the key, the eight fields as received, and
# the arrival order of the kept copy (null when the feed has no sequence).
LEDGER_STORE_SCHEMA = T.StructType(
    [
        T.StructField("unique_row_id", T.StringType()),
        *RAW_SCHEMA.fields,
        T.StructField("ingest_seq", T.LongType()),
    ]
)

STG_COLUMNS = [
    "transaction_id",
    "invoice_number",
    "product_code",
    "product_description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "total_amount",
    "country",
]

PRICE_TYPE = T.DecimalType(28, 10)
CUSTOMER_ID_TYPE = T.DecimalType(18, 0)
AMOUNT_TYPE = T.DecimalType(18, 4)

FACT_COLUMNS = [
    "transaction_id",
    "invoice_number",
    "date_key",
    "customer_key",
    "product_key",
    "time_key",
    "quantity",
    "total_amount",
    "is_return",
]

DIM_DATE_COLUMNS = [
    "date_key",
    "date",
    "year",
    "month_number",
    "month_name",
    "day_of_month",
    "day_of_year",
    "day_of_week_number",
    "day_of_week_name",
    "quarter",
]

DIM_TIME_COLUMNS = ["time_key", "time", "hour", "minute", "second", "day_period"]
