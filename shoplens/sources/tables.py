"""The shop's tables and their declared schemas.

Tables are Parquet datasets named ``<name>.parquet`` inside one folder. Every
reader declares its schema, so no job depends on inference and a column that
changes type fails loudly at the scan instead of deep inside a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINE_COLUMNS = [
    "order_id", "user_id", "product_id", "quantity", "price", "timestamp", "category",
]

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
])

LANDING_DATA_COLUMNS = ORDER_LINE_COLUMNS

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
] + [T.StructField(c, T.StringType()) for c in LANDING_DATA_COLUMNS])

CATALOG_PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("launched_on", T.DateType()),
    T.StructField("discontinued", T.BooleanType()),
])

SHOP_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("signup_ts", T.TimestampNTZType()),
    T.StructField("marketing_opt_in", T.BooleanType()),
])

SITE_VISITS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("device", T.StringType()),
    T.StructField("page_url", T.StringType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "catalog_products": CATALOG_PRODUCTS_SCHEMA,
    "shop_users": SHOP_USERS_SCHEMA,
    "site_visits": SITE_VISITS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the shop's tables from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def catalog_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_products")


def shop_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_users")


def site_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_visits")


STREAM_BATCH_BYTES = 32 << 30


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
    """Read a table as a stream of its files; a micro-batch takes about ``batch_bytes``, at least one file.

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from its parent folder, filtered to its name.
    """
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
