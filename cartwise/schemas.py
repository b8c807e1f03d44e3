"""Table schemas: the stored star schema, the raw feeds and the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored fact table: one row per purchased line, no key.
TRANSACTION_COLUMNS = [
    "basket_num", "hshd_num", "purchase", "product_num", "spend",
    "units", "store_r", "week_num", "year",
]
TRANSACTIONS = T.StructType([
    T.StructField("basket_num", T.LongType()),
    T.StructField("hshd_num", T.LongType()),
    T.StructField("purchase", T.DateType()),
    T.StructField("product_num", T.LongType()),
    T.StructField("spend", T.DecimalType(12, 2)),
    T.StructField("units", T.IntegerType()),
    T.StructField("store_r", T.StringType()),
    T.StructField("week_num", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])

# Household dimension, keyed by hshd_num.
HOUSEHOLD_COLUMNS = [
    "hshd_num", "l", "age_range", "marital", "income_range", "homeowner",
    "hshd_composition", "hh_size", "children",
]
HOUSEHOLDS = T.StructType([
    T.StructField("hshd_num", T.LongType()),
    T.StructField("l", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in HOUSEHOLD_COLUMNS[2:]],
])

# Product dimension, keyed by product_num.
PRODUCT_COLUMNS = ["product_num", "department", "commodity", "brand_ty", "natural_organic_flag"]
PRODUCTS = T.StructType([
    T.StructField("product_num", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in PRODUCT_COLUMNS[1:]],
])

TABLE_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "households": HOUSEHOLDS,
    "products": PRODUCTS,
}
TABLE_KEYS = {"transactions": None, "households": "hshd_num", "products": "product_num"}

# Landing folder rows, as the binaryFile source (renamed) or a table of files provides them.
LANDING_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def update_feed_schema(table: str) -> T.StructType:
    """Raw dimension feed: one row per file line, every value still text."""
    columns = HOUSEHOLD_COLUMNS if table == "households" else PRODUCT_COLUMNS
    return T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("present", T.ArrayType(T.StringType())),
        *[T.StructField(c, T.StringType()) for c in columns],
    ])


# Explore listing: nine purchase, eight household and four product columns, display order.
EXPLORE_COLUMNS = [
    "hshd_num", "basket_num", "purchase", "product_num", "spend", "units", "store_r",
    "week_num", "year",
    "l", "age_range", "marital", "income_range", "homeowner", "hshd_composition",
    "hh_size", "children",
    "department", "commodity", "brand_ty", "natural_organic_flag",
]
