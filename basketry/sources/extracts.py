"""The five raw extracts of the shop, read with an explicit schema.

Business columns arrive as text exactly as written in the source files; the
landing step adds `ingest_seq` (position in the extract, smaller = earlier) and,
for orders, order lines and returns, `loaded_at` (landing time, UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.csv_records import DAMAGED, read_csv

# Extract name on disk -> clean table name.
EXTRACT_NAMES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "order_items": "shop_order_items",
    "returns": "shop_returns",
}

BUSINESS_COLUMNS = {
    "customers": ["customer_id", "customer_name", "gender", "age", "city", "state", "country", "signup_date"],
    "products": ["product_id", "product_name", "category", "sub_category", "brand", "cost_price", "selling_price"],
    "orders": ["order_id", "customer_id", "order_date", "shipment_date", "payment_method", "order_status",
               "total_amount"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "price_per_unit", "discount"],
    "returns": ["return_id", "order_id", "return_reason", "return_date"],
}

_LANDED = {"orders", "order_items", "returns"}


def _schema(table: str) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS[table]]
    fields.append(T.StructField("ingest_seq", T.LongType(), False))
    if table in _LANDED:
        fields.append(T.StructField("loaded_at", T.TimestampType(), False))
    return T.StructType(fields)


RAW_SCHEMAS = {t: _schema(t) for t in BUSINESS_COLUMNS}

# New addresses of customers arrive as a feed of their own, extract `shop_customer_changes`.
CUSTOMER_CHANGES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("customer_id", "city", "state", "country", "changed_on")]
    + [T.StructField("ingest_seq", T.LongType(), False), T.StructField("loaded_at", T.TimestampType(), False)])


def extract_path(base: str, table: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{EXTRACT_NAMES[table]}.{fmt}"


def numbered_extract(records: DataFrame, table: str) -> DataFrame:
    """Records of a CSV extract with the columns of the raw table: their number is the place in the extract, no landing time is known."""
    known = records.select(*BUSINESS_COLUMNS[table], F.col("row_number").alias("ingest_seq"))
    return known.withColumn("loaded_at", F.lit(None).cast("timestamp")) if table in _LANDED else known


def read_extract(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract (`parquet` or `csv` with header) with its all-string schema; damaged CSV records are left out."""
    path = extract_path(base, table, fmt)
    if fmt == "parquet":
        return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)
    if fmt == "csv":
        return numbered_extract(read_csv(spark, path, BUSINESS_COLUMNS[table]).where(F.col(DAMAGED).isNull()), table)
    raise ValueError(f"unsupported extract format {fmt!r}")


def read_extracts(spark: SparkSession, base: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {t: read_extract(spark, base, t, fmt) for t in BUSINESS_COLUMNS}
