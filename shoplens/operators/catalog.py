"""Reports that join purchase lines to the product catalog and the account table.

The catalog is bounded (one row per product, never more than the shop's
assortment), so its needed columns are broadcast. The account table grows with
the shop, so it is never broadcast by hand: lines are first reduced to one
row per user, which also removes any skew from very active buyers, and the
join strategy is left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_of, year_of
from shoplens.functions.money import line_value, money_sum, total
from shoplens.functions.text import folded, trimmed
from shoplens.operators.cleaning import COMPLETE_LINES_SQL

PRICE_ANOMALIES_SQL = """
WITH l AS (
  SELECT o.product_id, c.list_price, o.price / c.list_price AS ratio
  FROM order_lines o JOIN catalog_products c ON c.product_id = o.product_id
  WHERE o.price IS NOT NULL AND NOT isnan(o.price) AND c.list_price > 0)
SELECT product_id, list_price, count(*) AS lines,
       count(*) FILTER (WHERE ratio < 0.5 OR ratio > 1.5) AS anomalous_lines,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM l GROUP BY 1, 2 HAVING count(*) FILTER (WHERE ratio < 0.5 OR ratio > 1.5) > 0
"""

BRAND_MONTHLY_REVENUE_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL})
SELECT c.brand, CAST(year(l."timestamp") AS INTEGER) AS year, CAST(month(l."timestamp") AS INTEGER) AS month,
       CAST(sum(CAST(l.price AS DECIMAL(18,4)) * l.quantity) AS DOUBLE) AS revenue,
       count(*) AS lines, count(DISTINCT l.product_id) AS products
FROM lines l JOIN catalog_products c ON c.product_id = l.product_id
GROUP BY 1, 2, 3
"""

REVENUE_BY_CITY_SQL = f"""
WITH lines AS ({COMPLETE_LINES_SQL})
SELECT u.city, count(DISTINCT l.user_id) AS buyers,
       CAST(sum(CAST(l.price AS DECIMAL(18,4)) * l.quantity) AS DOUBLE) AS revenue,
       CAST(sum(CAST(l.price AS DECIMAL(18,4)) * l.quantity) AS DOUBLE) / count(DISTINCT l.user_id)
         AS revenue_per_buyer
FROM lines l JOIN shop_users u ON u.user_id = l.user_id
GROUP BY u.city
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'product' AS kind, product_id AS id, count(*) AS lines FROM order_lines o
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog_products c WHERE c.product_id = o.product_id)
GROUP BY 2
UNION ALL
SELECT 'user', user_id, count(*) FROM order_lines o
WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
GROUP BY 2
"""

CATALOG_CATEGORY_MISMATCH_SQL = """
SELECT o.product_id, o.category AS sale_category, c.category AS catalog_category,
       CASE WHEN o.category IS NULL THEN 'missing'
            WHEN lower(upper(regexp_replace(o.category, '^\\s+|\\s+$', '', 'g')))
               = lower(upper(regexp_replace(c.category, '^\\s+|\\s+$', '', 'g'))) THEN 'spelling'
            ELSE 'different' END AS kind,
       count(*) AS lines
FROM order_lines o JOIN catalog_products c ON c.product_id = o.product_id
WHERE o.category IS NULL OR o.category <> c.category
GROUP BY 1, 2, 3, 4
"""


def price_anomalies(order_lines: DataFrame, catalog: DataFrame,
                    low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Products with at least one line sold below ``low`` or above ``high`` times list price."""
    priced = order_lines.where(
        F.col("product_id").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
    ).select("product_id", "price")
    listed = catalog.where(F.col("list_price") > 0).select("product_id", "list_price")
    ratio = F.col("price") / F.col("list_price")
    anomalous = (ratio < low) | (ratio > high)
    return (
        priced.join(listed, "product_id")
        .groupBy("product_id", "list_price")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(anomalous).alias("anomalous_lines"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
        .where(F.col("anomalous_lines") > 0)
    )


def brand_monthly_revenue(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, lines and distinct products per (brand, year, month); NULL brand is a group."""
    return (
        lines.join(catalog.select("product_id", "brand"), "product_id")
        .groupBy("brand", year_of("timestamp").alias("year"), month_of("timestamp").alias("month"))
        .agg(
            money_sum(line_value()).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def revenue_by_city(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers and revenue per home city of the account; NULL city is a group."""
    per_user = lines.groupBy("user_id").agg(total(line_value()).alias("revenue"))
    return (
        per_user.join(users.select("user_id", "city"), "user_id")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            money_sum(F.col("revenue")).alias("revenue"),
        )
        .withColumn("revenue_per_buyer", F.col("revenue") / F.col("buyers"))
    )


def orphan_references(order_lines: DataFrame, catalog: DataFrame, users: DataFrame) -> DataFrame:
    """Product and user ids in the lines that the catalog or account table does not know.

    Lines are counted per id before the anti-joins, so each join sees one row per id.
    """
    products = (
        order_lines.where(F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("lines"))
        .join(catalog.select(F.col("product_id").alias("id")), "id", "left_anti")
        .select(F.lit("product").alias("kind"), "id", "lines")
    )
    accounts = (
        order_lines.where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("lines"))
        .join(users.select(F.col("user_id").alias("id")), "id", "left_anti")
        .select(F.lit("user").alias("kind"), "id", "lines")
    )
    return products.unionByName(accounts)


def catalog_category_mismatch(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose category differs from the catalog's: missing, a spelling variant, or different."""
    per_pair = (
        order_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id", F.col("category").alias("sale_category"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    cat = catalog.select("product_id", F.col("category").alias("catalog_category"))
    joined = per_pair.join(cat, "product_id").where(
        F.col("sale_category").isNull() | (F.col("sale_category") != F.col("catalog_category"))
    )
    kind = (
        F.when(F.col("sale_category").isNull(), "missing")
        .when(folded(trimmed("sale_category")) == folded(trimmed("catalog_category")), "spelling")
        .otherwise("different")
    )
    return joined.select("product_id", "sale_category", "catalog_category",
                         kind.alias("kind"), "lines")


# Text is lower-cased here, which folds the case of the categories' letters.
CATEGORY_CANONICAL_REVENUE_SQL = f"""
WITH lines AS (SELECT *, lower(trim(category)) AS k FROM ({COMPLETE_LINES_SQL})),
names AS (SELECT lower(trim(category)) AS k, min(category) AS name FROM catalog_products GROUP BY 1)
SELECT coalesce(name, min(trim(category))) AS category, name IS NOT NULL AS in_catalog,
       CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS total_sales, count(*) AS order_count
FROM lines LEFT JOIN names USING (k) GROUP BY k, name
"""


def category_canonical_revenue(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue per category with case and outer spaces of the sales' text folded onto the catalog's names.

    Text that matches no catalog category keeps a group of its own, named by its
    first trimmed spelling. Lines are summed per spelling before the match.
    """
    spellings = lines.groupBy("category").agg(
        total(line_value()).alias("sales"), F.count(F.lit(1)).alias("lines"))
    names = (
        catalog.select("category").distinct()
        .groupBy(folded(trimmed("category")).alias("key")).agg(F.min("category").alias("name"))
    )
    return (
        spellings.withColumn("key", folded(trimmed("category"))).join(names, "key", "left")
        .groupBy("key", "name")
        .agg(F.min(trimmed("category")).alias("spelling"), money_sum(F.col("sales")).alias("total_sales"),
             F.sum("lines").cast("bigint").alias("order_count"))
        .select(F.coalesce("name", "spelling").alias("category"), F.col("name").isNotNull().alias("in_catalog"),
                "total_sales", "order_count")
    )
