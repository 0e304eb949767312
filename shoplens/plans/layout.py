"""A sales table whose files serve queries for a period as well as queries for one buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.workspace import run_dir
from shoplens.sources import tables

FILES = 96
TIME_SLICES = 8


def write_two_filter_layout(order_lines: DataFrame, path: str, files: int = FILES, slices: int = TIME_SLICES) -> None:
    """Write the lines to about ``files`` files of even size, each a short period and a small range of buyers.

    Lines are cut into ``slices`` periods with equally many lines and ordered by
    buyer within them. A buyer or moment with very many lines may span files.
    A table beside the data lists each file's lines and ranges.
    """
    cuts = order_lines.agg(F.percentile_approx("timestamp", [k / slices for k in range(1, slices)], 10_000)).first()[0] or []
    period = sum([(F.col("timestamp") > F.lit(c)).cast("int") for c in cuts], F.lit(0))
    order_lines.repartitionByRange(
        files, F.coalesce(period, F.lit(-1)), "user_id", F.xxhash64(*order_lines.columns)
    ).write.mode("overwrite").parquet(f"{path}/lines")
    written = order_lines.sparkSession.read.schema(order_lines.schema).parquet(f"{path}/lines")
    written.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count("*").alias("lines"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.min("user_id").alias("min_user_id"), F.max("user_id").alias("max_user_id"),
    ).write.mode("overwrite").parquet(f"{path}/files")


def layout_files(spark: SparkSession, path: str) -> DataFrame:
    """The table's files with their lines and ranges."""
    return spark.read.parquet(f"{path}/files")


def read_layout(spark: SparkSession, path: str, user_id: int | None = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """Lines of one buyer or from ``start`` until before ``end``, or both, from the files that can hold them."""
    tests, ranges = [], []
    if user_id is not None:
        tests.append(F.col("user_id") == user_id)
        ranges.append(F.lit(user_id).between(F.col("min_user_id"), F.col("max_user_id")))
    if start is not None:
        tests.append(F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
        ranges.append(F.col("last_ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        tests.append(F.col("timestamp") < F.lit(end).cast("timestamp_ntz"))
        ranges.append(F.col("first_ts") < F.lit(end).cast("timestamp_ntz"))
    listed = layout_files(spark, path)
    for r in ranges:
        listed = listed.where(r)
    # One name per file.
    names = [f"{path}/lines/{r.file}" for r in listed.select("file").collect()]
    lines = spark.read.schema(tables.ORDER_LINES_SCHEMA).parquet(*names) if names else spark.createDataFrame([], tables.ORDER_LINES_SCHEMA)
    for t in tests:
        lines = lines.where(t)
    return lines


def two_filter_sales_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_dir(spark, "two_filter_sales_layout")
    write_two_filter_layout(tables.order_lines(spark, tables_dir), path)
    return layout_files(spark, path)
