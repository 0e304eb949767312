"""Sales reports: revenue by month, category and buyer, and headline figures.

Revenue is ``price * quantity`` summed exactly (see ``functions.money``); the
"price sum" series used by charts and forecasts sums the unit price alone.
Every aggregate is a plain ``groupBy``, so Spark combines partial sums on the
map side and shuffles one small row per group and partition, whatever the skew
of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_end, month_of, year_of
from shoplens.functions.money import (
    amount,
    as_double,
    line_value,
    money_mean,
    money_sum,
    total,
)
from shoplens.operators.cleaning import COMPLETE_LINES_SQL, drop_rows_missing_ids

# --- expected-result SQL (DuckDB, over a view named order_lines) -----------------------------

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL})
SELECT CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
       category, CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS total_sales
FROM lines GROUP BY 1, 2, 3
ORDER BY year, month, total_sales DESC, category
"""

TOP_CATEGORIES_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL})
SELECT category, CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS total_sales,
       count(*) AS order_count
FROM lines GROUP BY category ORDER BY total_sales DESC, category
"""

USER_PURCHASE_SUMMARY_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL})
SELECT user_id, count(*) AS total_orders,
       CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS total_spent,
       CAST(sum(CAST(price AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS avg_order_value
FROM lines GROUP BY user_id
"""

MONTHLY_CATEGORY_PRICE_SQL = """
SELECT last_day("timestamp") AS month_end, category,
       coalesce(CAST(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(18,4)) END) AS DOUBLE), 0.0)
         AS price_sum
FROM order_lines
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND "timestamp" IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
"""

USER_BEHAVIOR_METRICS_SQL = """
WITH lines AS (
  SELECT *, CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(18,4)) END AS p
  FROM order_lines
  WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT user_id, count(*) AS order_count,
       CAST(sum(p) AS DOUBLE) / CAST(nullif(count(p), 0) AS DOUBLE) AS avg_order_value,
       coalesce(CAST(sum(p) AS DOUBLE), 0.0) AS total_spend,
       count(DISTINCT category) AS category_diversity
FROM lines GROUP BY user_id
"""

SALES_KPIS_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL})
SELECT CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS total_sales,
       count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE)
         / CAST(nullif(count(DISTINCT order_id), 0) AS DOUBLE) AS revenue_per_order
FROM lines
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL}),
cats AS (SELECT category, sum(CAST(price AS DECIMAL(18,4)) * quantity) AS s FROM lines GROUP BY category),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY s DESC, category) AS INTEGER) AS rank, category,
         CAST(s AS DOUBLE) AS total_sales, CAST(s AS DOUBLE) / CAST(sum(s) OVER () AS DOUBLE) AS share
  FROM cats)
SELECT * FROM ranked WHERE rank <= 3 ORDER BY rank
"""

PEAK_PURCHASE_TIMES_SQL = """
SELECT CAST(isodow("timestamp") - 1 AS INTEGER) AS weekday, CAST(hour("timestamp") AS INTEGER) AS hour,
       count(*) AS purchases, count(DISTINCT order_id) AS orders,
       isodow("timestamp") - 1 >= 4 AS is_weekend,
       hour("timestamp") BETWEEN 18 AND 21 AS is_evening
FROM order_lines WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 5, 6
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL}),
m AS (
  SELECT CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
         category, CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS total_sales
  FROM lines GROUP BY 1, 2, 3)
SELECT cur.category, cur.year, cur.month, cur.total_sales, prev.total_sales AS prev_total_sales,
       CASE WHEN prev.total_sales <> 0
            THEN (cur.total_sales - prev.total_sales) / prev.total_sales END AS growth
FROM m cur LEFT JOIN m prev
  ON prev.category = cur.category
 AND prev.year * 12 + prev.month = cur.year * 12 + cur.month - 1
"""

CATEGORY_REVENUE_ROLLUP_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL})
SELECT CAST(grouping(year("timestamp")) + grouping(month("timestamp")) + grouping(category) AS INTEGER)
         AS level,
       CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
       category,
       CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS total_sales, count(*) AS lines
FROM lines
GROUP BY ROLLUP (year("timestamp"), month("timestamp"), category)
"""

RETURNS_BY_CATEGORY_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL})
SELECT category, count(*) AS lines, count(*) FILTER (WHERE quantity < 0) AS return_lines,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       coalesce(CAST(-sum(CAST(price AS DECIMAL(18,4)) * quantity) FILTER (WHERE quantity < 0) AS DOUBLE), 0.0)
         AS refund_value,
       CAST(count(*) FILTER (WHERE quantity < 0) AS DOUBLE) / count(*) AS return_rate
FROM lines GROUP BY category
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL}),
p AS (SELECT category, product_id, sum(CAST(price AS DECIMAL(18,4)) * quantity) AS r, count(*) AS lines
      FROM lines GROUP BY 1, 2),
ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY r DESC, product_id) AS INTEGER)
           AS rank, product_id, CAST(r AS DOUBLE) AS revenue, lines FROM p)
SELECT * FROM ranked WHERE rank <= 10
"""

BASKET_SIZE_PROFILE_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL}),
o AS (SELECT order_id, count(*) AS lines, sum(CAST(price AS DECIMAL(18,4)) * quantity) AS r
      FROM lines GROUP BY order_id)
SELECT lines, count(*) AS orders, CAST(sum(r) AS DOUBLE) AS revenue,
       CAST(sum(r) AS DOUBLE) / count(*) AS avg_revenue
FROM o GROUP BY lines ORDER BY lines
"""

# --- operators --------------------------------------------------------------------------


def monthly_category_revenue(lines: DataFrame, ordered: bool = True) -> DataFrame:
    """Revenue per (year, month, category), ordered by month, then revenue descending.

    ``lines`` are complete purchase lines. Category text is taken as stored.
    Pass ``ordered=False`` when the result feeds another operator, to skip the
    global sort.
    """
    out = lines.groupBy(
        year_of("timestamp").alias("year"),
        month_of("timestamp").alias("month"),
        "category",
    ).agg(money_sum(line_value()).alias("total_sales"))
    if ordered:
        out = out.orderBy("year", "month", F.desc("total_sales"), "category")
    return out


def _category_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("category").agg(
        money_sum(line_value()).alias("total_sales"),
        F.count(F.lit(1)).alias("order_count"),
    )


def top_categories(lines: DataFrame) -> DataFrame:
    """Revenue and line count per category, largest revenue first; every category."""
    return _category_totals(lines).orderBy(F.desc("total_sales"), "category")


def user_purchase_summary(lines: DataFrame) -> DataFrame:
    """Per user: line count, revenue and the unweighted mean unit price."""
    return lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum(line_value()).alias("total_spent"),
        money_mean(amount("price")).alias("avg_order_value"),
    )


def monthly_category_price(order_lines: DataFrame) -> DataFrame:
    """Sum of unit prices (no quantity) per month-end and category.

    Uses lines with all three ids and a timestamp and category; NULL and NaN
    prices are ignored and a group without any usable price sums to 0.
    """
    usable = drop_rows_missing_ids(order_lines).where(
        F.col("timestamp").isNotNull() & F.col("category").isNotNull()
    )
    return usable.groupBy(month_end("timestamp").alias("month_end"), "category").agg(
        F.coalesce(money_sum(amount("price")), F.lit(0.0)).alias("price_sum")
    )


def user_behavior_metrics(order_lines: DataFrame) -> DataFrame:
    """Per user: lines, mean and total unit price, distinct categories (clustering features)."""
    usable = drop_rows_missing_ids(order_lines)
    return usable.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_mean(amount("price")).alias("avg_order_value"),
        F.coalesce(money_sum(amount("price")), F.lit(0.0)).alias("total_spend"),
        F.count_distinct("category").alias("category_diversity"),
    )


def sales_kpis(lines: DataFrame) -> DataFrame:
    """One row: total revenue, distinct orders and revenue per order."""
    return lines.agg(
        money_sum(line_value()).alias("total_sales"),
        F.count_distinct("order_id").alias("orders"),
    ).withColumn("revenue_per_order", F.try_divide("total_sales", F.col("orders").cast("double")))


def category_revenue_share(lines: DataFrame, k: int = 3) -> DataFrame:
    """The k categories with the most revenue and each one's share of all revenue.

    The window without partitioning runs over the per-category totals, one row
    per category, so its size is bounded by the number of categories.
    """
    totals = _category_totals(lines)
    everything = Window.partitionBy()
    ranking = Window.orderBy(F.desc("total_sales"), "category")
    return (
        totals.select(
            F.row_number().over(ranking).alias("rank"),
            "category",
            "total_sales",
            F.try_divide("total_sales", as_double(total(amount("total_sales"), everything))).alias("share"),
        )
        .where(F.col("rank") <= k)
        .orderBy("rank")
    )


def peak_purchase_times(order_lines: DataFrame) -> DataFrame:
    """Lines and distinct orders per weekday (0 = Monday) and hour of the wall-clock time."""
    timed = order_lines.where(F.col("timestamp").isNotNull())
    out = timed.groupBy(
        F.weekday("timestamp").cast("int").alias("weekday"),
        F.hour("timestamp").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("order_id").alias("orders"),
    )
    return out.withColumns({
        # Weekend as the shop reports it: Friday, Saturday and Sunday.
        "is_weekend": F.col("weekday") >= 4,
        # Evening: 18:00 up to, not including, 22:00.
        "is_evening": F.col("hour").between(18, 21),
    })


def monthly_revenue_growth(monthly_revenue: DataFrame) -> DataFrame:
    """Month-over-month growth per category from ``monthly_category_revenue``.

    The previous value is that of the immediately preceding calendar month (a
    range frame of exactly one month back), so a month without sales is not
    skipped over. The window is partitioned by category over monthly totals.
    """
    key = F.col("year") * 12 + F.col("month")
    prev_month = Window.partitionBy("category").orderBy(key).rangeBetween(-1, -1)
    prev = F.first("total_sales").over(prev_month)
    out = monthly_revenue.select("category", "year", "month", "total_sales",
                                 prev.alias("prev_total_sales"))
    return out.withColumn(
        "growth",
        F.try_divide(F.col("total_sales") - F.col("prev_total_sales"), F.col("prev_total_sales")),
    )


def category_revenue_rollup(lines: DataFrame) -> DataFrame:
    """Revenue and line counts with subtotals per month, per year and overall.

    ``level`` is the number of rolled-up keys: 0 (month and category) to 3 (all).
    """
    y, m = year_of("timestamp").alias("year"), month_of("timestamp").alias("month")
    return lines.rollup(y, m, "category").agg(
        # grouping_id has one bit per rolled-up key; their count is the level.
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        money_sum(line_value()).alias("total_sales"),
        F.count(F.lit(1)).alias("lines"),
    ).select("level", "year", "month", "category", "total_sales", "lines")


def returns_by_category(lines: DataFrame) -> DataFrame:
    """Returned lines (negative quantity), units and refunded value per category."""
    is_return = F.col("quantity") < 0
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_return).alias("return_lines"),
        F.coalesce(-F.sum(F.when(is_return, F.col("quantity").cast("bigint"))), F.lit(0))
        .cast("bigint").alias("returned_units"),
        (F.lit(0.0) - F.coalesce(money_sum(F.when(is_return, line_value())), F.lit(0.0))).alias("refund_value"),
    ).withColumn("return_rate", F.col("return_lines") / F.col("lines"))


def top_products_per_category(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most revenue per category; ties go to the lower product id.

    The rank filter lets Spark keep only the top k per category on each map
    task before the shuffle (a window group limit).
    """
    per_product = lines.groupBy("category", "product_id").agg(
        money_sum(line_value()).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    ranking = Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id")
    return (
        per_product.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "revenue", "lines")
    )


def basket_size_profile(lines: DataFrame) -> DataFrame:
    """Orders and revenue by number of lines per order."""
    orders = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        total(line_value()).alias("revenue"),
    )
    return (
        orders.groupBy("lines").agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum(F.col("revenue")).alias("revenue"),
        )
        .withColumn("avg_revenue", F.col("revenue") / F.col("orders"))
        .orderBy("lines")
    )
