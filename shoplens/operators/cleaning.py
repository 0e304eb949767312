"""Cleaning purchase lines: NULL profiles, row drops and the cleaning chain of raw drops."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.parsing import (
    blank_to_null,
    lenient_double,
    lenient_integer,
    parse_wallclock,
)
from shoplens.sources.tables import ORDER_LINE_COLUMNS

ID_COLUMNS = ["order_id", "user_id", "product_id"]

# Purchase lines with no NULL in any column and no NaN price (DuckDB).
COMPLETE_LINES_SQL = """
SELECT * FROM order_lines
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  AND "timestamp" IS NOT NULL AND category IS NOT NULL
"""

DROP_INCOMPLETE_ROWS_SQL = COMPLETE_LINES_SQL

DROP_ROWS_MISSING_IDS_SQL = """
SELECT * FROM order_lines
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
"""

NULL_PROFILE_SQL = """
SELECT column_name, null_count FROM (
  SELECT 1 AS pos, 'order_id' AS column_name, count(*) - count(order_id) AS null_count FROM order_lines
  UNION ALL SELECT 2, 'user_id', count(*) - count(user_id) FROM order_lines
  UNION ALL SELECT 3, 'product_id', count(*) - count(product_id) FROM order_lines
  UNION ALL SELECT 4, 'quantity', count(*) - count(quantity) FROM order_lines
  UNION ALL SELECT 5, 'price', count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM order_lines
  UNION ALL SELECT 6, 'timestamp', count(*) - count("timestamp") FROM order_lines
  UNION ALL SELECT 7, 'category', count(*) - count(category) FROM order_lines
) ORDER BY pos
"""


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def not_missing(df: DataFrame, column: str) -> Column:
    """NULL test that also treats NaN as missing for floating columns."""
    c = F.col(column)
    dtype = df.schema[column].dataType.typeName()
    if dtype in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL (and no NaN) in any column, duplicates kept."""
    return df.where(_all([not_missing(df, c) for c in df.columns]))


def complete_lines(order_lines: DataFrame) -> DataFrame:
    """The purchase lines every revenue report runs on: the seven columns all present."""
    return drop_incomplete_rows(order_lines.select(*ORDER_LINE_COLUMNS))


def drop_rows_missing_ids(df: DataFrame, keys: list[str] = ID_COLUMNS) -> DataFrame:
    """Rows that have every key column; other NULLs stay."""
    return df.where(_all([F.col(k).isNotNull() for k in keys]))


def null_profile(df: DataFrame) -> DataFrame:
    """``(column_name, null_count)`` for every column, in column order, in one pass.

    NaN counts as missing in floating columns.
    """
    counts = df.agg(*[
        F.count_if(~not_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)
    ])
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    return counts.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)")


def parse_timestamp_column(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace a text timestamp column by its wall-clock timestamp; bad text becomes NULL."""
    return df.withColumn(column, parse_wallclock(column))


def cast_sales_columns(df: DataFrame) -> DataFrame:
    """Cast raw text sales columns to their types and keep only the seven sales columns.

    Integer text with a fraction is truncated toward zero, unparseable text is
    NULL; rows are never dropped. A ``timestamp`` column that is still text is
    parsed as wall-clock time.
    """
    ts = F.col("timestamp")
    if df.schema["timestamp"].dataType.typeName() == "string":
        ts = parse_wallclock(blank_to_null("timestamp"))
    return df.select(
        lenient_integer(blank_to_null("order_id"), "bigint").alias("order_id"),
        lenient_integer(blank_to_null("user_id"), "bigint").alias("user_id"),
        lenient_integer(blank_to_null("product_id"), "bigint").alias("product_id"),
        lenient_integer(blank_to_null("quantity"), "int").alias("quantity"),
        lenient_double(blank_to_null("price")).alias("price"),
        ts.cast("timestamp_ntz").alias("timestamp"),
        blank_to_null("category").alias("category"),
    )


def clean_raw_sales(raw: DataFrame) -> DataFrame:
    """The cleaning chain for raw CSV rows, in its observable order.

    1. parse the timestamp (bad text becomes NULL);
    2. drop rows with a NULL (empty) cell in *any* column, extra columns included;
    3. cast the numeric columns leniently and keep the seven sales columns.

    A bad timestamp therefore drops its row, while bad numeric text survives the
    drop and only then becomes NULL.
    """
    text_cols = [c for c in raw.columns if raw.schema[c].dataType.typeName() == "string"]
    blanked = raw.select(*[
        blank_to_null(c).alias(c) if c in text_cols else F.col(c) for c in raw.columns
    ])
    parsed = parse_timestamp_column(blanked)
    kept = drop_incomplete_rows(parsed)
    return cast_sales_columns(kept)


DUPLICATE_LINE_REPORT_SQL = """
SELECT order_id, user_id, product_id, quantity, price, "timestamp", category, count(*) AS copies
FROM order_lines GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_line_report(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with how often.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. The map side
    of the aggregation collapses copies before the shuffle, so even a row
    repeated millions of times moves one partial count per task.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
