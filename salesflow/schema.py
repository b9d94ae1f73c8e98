"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

# The 14 positional fields of a raw sales line, in file order.
SALES_COLUMNS = [
    "transaction_id", "date", "customer_id", "product_id", "product_name",
    "category", "quantity", "unit_price", "discount", "payment_method",
    "city", "state", "order_status", "rating",
]

# The header line every landed sales file starts with.
DEFAULT_HEADER = ",".join(SALES_COLUMNS)

# Text fields that must be non-empty for a record to be valid.
REQUIRED_COLUMNS = [
    "transaction_id", "date", "customer_id", "product_id", "product_name",
    "category", "payment_method", "city", "state", "order_status",
]

STRING_COLUMNS = [c for c in SALES_COLUMNS if c not in ("quantity", "unit_price", "discount", "rating")]

MONEY = T.DecimalType(18, 2)

SALES_TYPES = {
    **{c: T.StringType() for c in STRING_COLUMNS},
    "quantity": T.LongType(),
    "unit_price": T.DoubleType(),
    "discount": T.DoubleType(),
    "rating": T.DoubleType(),
}

SALES_SCHEMA = T.StructType([T.StructField(c, SALES_TYPES[c]) for c in SALES_COLUMNS])

CLEANED_COLUMNS = SALES_COLUMNS + ["revenue"]
CLEANED_SCHEMA = T.StructType(SALES_SCHEMA.fields + [T.StructField("revenue", MONEY)])

# All 14 fields as text, as a header-aware CSV reader yields them.
SALES_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SALES_COLUMNS])

# One product of a catalogue response; extra keys are ignored.
CATALOG_PRODUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
])

CATALOG_BODY = T.StructType([T.StructField("products", T.ArrayType(CATALOG_PRODUCT))])

# Order status values that count as completed.
COMPLETED_STATUSES = ("Delivered", "Shipped")
