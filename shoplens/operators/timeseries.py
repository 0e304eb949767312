"""Monthly series: the dense forecast input and the data behind the sales charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import amount, as_double, total
from shoplens.operators.sales import MONTHLY_CATEGORY_PRICE_SQL, MONTHLY_CATEGORY_REVENUE_SQL

DENSE_MONTHLY_SERIES_SQL = f"""
WITH m AS ({MONTHLY_CATEGORY_PRICE_SQL}),
months AS (SELECT month_end, CAST(row_number() OVER (ORDER BY month_end) - 1 AS INTEGER) AS month_index
           FROM (SELECT DISTINCT month_end FROM m)),
cats AS (SELECT DISTINCT category FROM m)
SELECT c.category, mo.month_end, mo.month_index, coalesce(m.price_sum, 0.0) AS price_sum
FROM cats c CROSS JOIN months mo
LEFT JOIN m ON m.category = c.category AND m.month_end = mo.month_end
"""

CATEGORY_STACK_SQL = f"""
WITH m AS ({MONTHLY_CATEGORY_PRICE_SQL})
SELECT month_end, category, price_sum,
       CAST(coalesce(sum(CAST(price_sum AS DECIMAL(38,4))) OVER (
            PARTITION BY month_end ORDER BY category
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS stack_start,
       CAST(sum(CAST(price_sum AS DECIMAL(38,4))) OVER (
            PARTITION BY month_end ORDER BY category
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS stack_end
FROM m
"""

CATEGORY_TREND_SERIES_SQL = f"""
WITH m AS ({MONTHLY_CATEGORY_REVENUE_SQL})
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY year, month) AS INTEGER) AS point,
       year, month, total_sales
FROM m
"""


def dense_monthly_series(monthly: DataFrame) -> DataFrame:
    """Every category of ``monthly`` at every observed month, zero-filled and numbered.

    ``monthly`` is ``monthly_category_price``; a month without any sale does not
    exist. It is read once: each category becomes one row with its sums by month,
    and the un-partitioned window runs over these few rows to list all months.
    """
    by_category = monthly.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("month_end", "price_sum"))).alias("sums"))
    observed = F.flatten(F.collect_list(F.map_keys("sums")).over(Window.partitionBy()))
    months = F.array_sort(F.array_distinct(observed))
    return (
        by_category.withColumn("months", months)
        .select("category", "sums", F.posexplode("months").alias("month_index", "month_end"))
        .select("category", "month_end", "month_index",
                F.coalesce(F.col("sums")[F.col("month_end")], F.lit(0.0)).alias("price_sum"))
    )


def category_stack(monthly: DataFrame) -> DataFrame:
    """Where each category's bar segment starts and ends within its month.

    Categories stack in ascending code-point order of their text. Sums are
    exact, so every segment ends where the next one starts.
    """
    before = (Window.partitionBy("month_end").orderBy("category")
              .rowsBetween(Window.unboundedPreceding, -1))
    upto = (Window.partitionBy("month_end").orderBy("category")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "month_end", "category", "price_sum",
        F.coalesce(as_double(total(amount("price_sum"), before)), F.lit(0.0)).alias("stack_start"),
        as_double(total(amount("price_sum"), upto)).alias("stack_end"),
    )


def category_trend_series(monthly_revenue: DataFrame) -> DataFrame:
    """One chronological series per category from ``monthly_category_revenue``.

    ``point`` numbers a category's months 1, 2, 3 ... with years kept apart.
    """
    order = Window.partitionBy("category").orderBy("year", "month")
    return monthly_revenue.select(
        "category", F.row_number().over(order).alias("point"), "year", "month", "total_sales"
    )


def category_pivot(monthly: DataFrame, empty: float | None = None) -> DataFrame:
    """One row per month and one column per category, named exactly as stored.

    ``monthly`` has month_end, category and price_sum. A month without a row of a
    category has ``empty`` there. Names can differ in case alone; use
    :func:`pivot_cells` where a case-sensitive column lookup is not at hand.
    """
    names = [r.category for r in monthly.select("category").distinct().orderBy("category").collect()]
    wide = monthly.groupBy("month_end").pivot("category", names).agg(F.first("price_sum"))
    by_place = wide.toDF("month_end", *[f"c{k}" for k in range(len(names))])
    return by_place.select("month_end", *[
        F.coalesce(f"c{k}", F.lit(empty).cast("double")).alias(name) for k, name in enumerate(names)
    ])


def pivot_cells(wide: DataFrame, value: str) -> DataFrame:
    """The cells of a pivot table as rows of month_end, category and ``value``."""
    names = wide.columns[1:]
    by_place = wide.toDF("month_end", *[f"c{k}" for k in range(len(names))])
    cells = [F.struct(F.lit(name).alias("category"), F.col(f"c{k}").alias(value)) for k, name in enumerate(names)]
    empty = F.array().cast(f"array<struct<category: string, {value}: double>>")
    return by_place.select("month_end", F.inline(F.array(*cells) if cells else empty))


CATEGORY_PIVOT_SQL = f"""
WITH monthly AS ({MONTHLY_CATEGORY_PRICE_SQL})
SELECT m.month_end, c.category, price_sum, coalesce(price_sum, 0) AS price_sum_filled
FROM (SELECT DISTINCT month_end FROM monthly) m CROSS JOIN (SELECT DISTINCT category FROM monthly) c
LEFT JOIN monthly USING (month_end, category)
"""
