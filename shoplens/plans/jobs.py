"""End-to-end batch jobs that write their outputs.

Each job takes the table folder and an output folder. The ``*_query``
functions run a job into a fresh folder under the session's shared
checkpoint directory and return its main result read back from there, so
every derived report sees exactly the rows the job wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cleaning, copurchase, customer_groups, customers, sales, segments, visits
from shoplens.operators import landing as landing_ops
from shoplens.plans.workspace import run_dir
from shoplens.sources import files, tables

# --- segmentation -----------------------------------------------------------------------


def run_user_cluster_job(spark: SparkSession, tables_dir: str, out_dir: str,
                         features: list[str] = segments.CLUSTER_METRICS, k: int = 4, seed: int = 42,
                         n_init: int = 10) -> dict[str, str]:
    """Cluster buyers by k-means on standardized purchase metrics and write the reports.

    Writes ``null_profile`` (missing values per input column, before the id
    drop), ``clusters`` (one row per user) and ``cluster_profile`` (mean
    unscaled metrics per cluster) as Parquet under ``out_dir``.
    """
    lines = tables.order_lines(spark, tables_dir)
    paths = {name: f"{out_dir}/{name}" for name in ["null_profile", "clusters", "cluster_profile"]}
    files.write_parquet(cleaning.null_profile(lines).coalesce(1), paths["null_profile"])
    metrics = sales.user_behavior_metrics(lines)
    clusters = segments.kmeans_segments(metrics, features, k, seed, n_init)
    files.write_parquet(clusters, paths["clusters"])
    written = spark.read.parquet(paths["clusters"])
    files.write_parquet(segments.cluster_profile(written).coalesce(1), paths["cluster_profile"])
    return paths


def user_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = run_user_cluster_job(spark, tables_dir, run_dir(spark, "user_cluster_job"))
    return spark.read.parquet(paths["clusters"])


def user_cluster_three_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = run_user_cluster_job(spark, tables_dir, run_dir(spark, "user_cluster_three_features"),
                                 features=segments.THREE_METRICS)
    return spark.read.parquet(paths["clusters"])


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = run_user_cluster_job(spark, tables_dir, run_dir(spark, "cluster_profile"))
    return spark.read.parquet(paths["cluster_profile"])


def segment_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = run_user_cluster_job(spark, tables_dir, run_dir(spark, "segment_scatter"))
    return segments.segment_scatter(spark.read.parquet(paths["clusters"]), spend_bin=500.0)


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics = sales.user_behavior_metrics(tables.order_lines(spark, tables_dir))
    rows = segments.kmeans_cost_by_k(metrics, list(range(2, 9)))
    return spark.createDataFrame(rows, "k int, cost double, users bigint")


def standardize_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics = sales.user_behavior_metrics(tables.order_lines(spark, tables_dir))
    return segments.standardize_features(metrics)


# --- value tiers ------------------------------------------------------------------------


def _tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = cleaning.complete_lines(tables.order_lines(spark, tables_dir))
    return segments.user_value_tiers(sales.user_purchase_summary(lines))


def run_user_value_tiers(spark: SparkSession, tables_dir: str, out_file: str) -> str:
    """Label every buyer with a value tier and save the list as one CSV file with a header."""
    return files.write_single_csv(_tiers(spark, tables_dir), out_file)


def user_value_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_user_value_tiers(spark, tables_dir, f"{run_dir(spark, 'user_value_tiers')}/user_segmentation.csv")
    return spark.read.option("header", True).schema(
        "user_id bigint, total_orders bigint, total_spent double, avg_order_value double, user_segment string"
    ).csv(out)


def tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = cleaning.complete_lines(tables.order_lines(spark, tables_dir))
    return segments.tier_summary(_tiers(spark, tables_dir), lines)


def category_mix_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = cleaning.complete_lines(tables.order_lines(spark, tables_dir))
    return segments.category_mix_by_tier(lines, _tiers(spark, tables_dir))


def anonymized_customer_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.anonymized_release(tables.shop_users(spark, tables_dir), _tiers(spark, tables_dir))


# --- accounts of one person -------------------------------------------------------------


def run_merge_accounts(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the person of every account, and the purchase lines credited to persons."""
    paths = {"accounts": f"{out_dir}/accounts", "order_lines": f"{out_dir}/order_lines"}
    files.write_parquet(customers.merged_accounts(tables.shop_users(spark, tables_dir)), paths["accounts"])
    accounts = spark.read.parquet(paths["accounts"])
    files.write_parquet(customers.credit_persons(tables.order_lines(spark, tables_dir), accounts), paths["order_lines"])
    return paths


def merge_duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(run_merge_accounts(spark, tables_dir, run_dir(spark, "merge_accounts"))["accounts"])


# --- the batch sales report -------------------------------------------------------------

# Revenue per month and category over the cleaned raw drop (DuckDB, over landing_lines).
SALES_REPORT_SQL = f"""
WITH c AS ({landing_ops.CLEAN_LANDING_ROWS_SQL})
SELECT CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month, category,
       CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS total_sales
FROM c GROUP BY 1, 2, 3
ORDER BY year, month, total_sales DESC NULLS LAST, category
"""


def sales_report(cleaned: DataFrame) -> DataFrame:
    """Revenue per (year, month, category) over cleaned raw rows.

    Rows whose price or quantity did not survive the casts stay in their
    group but add nothing; a group with no such value has a NULL total.
    """
    from shoplens.functions.calendar import month_of, year_of
    from shoplens.functions.money import line_value, money_sum

    return (
        cleaned.groupBy(year_of("timestamp").alias("year"), month_of("timestamp").alias("month"), "category")
        .agg(money_sum(line_value()).alias("total_sales"))
        .orderBy("year", "month", F.desc_nulls_last("total_sales"), "category")
    )


def run_sales_report_job(spark: SparkSession, landing_path: str, out_dir: str) -> dict[str, str]:
    """The batch sales report: clean the raw drop, aggregate and write every report file.

    ``landing_path`` holds the drop's lines as text (read with the declared
    landing schema, never inferred). The cleaned rows are written once and
    all reports are computed from that written table.
    """
    raw = spark.read.schema(tables.LANDING_LINES_SCHEMA).parquet(landing_path)
    cleaned_path = f"{out_dir}/cleaned_sales"
    # The cleaned rows are written once; every report reads that table.
    files.write_parquet(landing_ops.clean_landing_rows(raw), cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)
    complete = cleaning.complete_lines(cleaned)
    paths = {
        "monthly_category_sales": f"{out_dir}/monthly_category_sales.csv",
        "top_categories": f"{out_dir}/top_categories.csv",
        "user_purchase_summary": f"{out_dir}/user_purchase_summary.csv",
        "user_segmentation": f"{out_dir}/user_segmentation.csv",
        "user_product_pairs": f"{out_dir}/user_product_pairs",
    }
    files.write_csv_folder(sales_report(cleaned), paths["monthly_category_sales"])
    files.write_csv_folder(sales.top_categories(complete), paths["top_categories"])
    summary = sales.user_purchase_summary(complete)
    files.write_csv_folder(summary, paths["user_purchase_summary"])
    files.write_single_csv(segments.user_value_tiers(summary), paths["user_segmentation"])
    files.write_parquet(copurchase.user_product_pairs(complete), paths["user_product_pairs"])
    return paths


def sales_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "sales_report_job")
    run_sales_report_job(spark, tables.table_path(tables_dir, "landing_lines"), out)
    return sales_report(spark.read.parquet(f"{out}/cleaned_sales"))


# --- the insights report ----------------------------------------------------------------


def insights(lines: DataFrame, order_lines: DataFrame, site_visits: DataFrame) -> DataFrame:
    """The shop's headline figures as ``(section, item, metric, value)``.

    lines: complete purchase lines; order_lines: all of them. A share whose
    total is 0 is NULL.
    """
    def figures(df: DataFrame, section: str, item: str | None, **metrics) -> DataFrame:
        cells = [F.struct(F.lit(name).alias("metric"), F.col(column).cast("double").alias("value"))
                 for name, column in metrics.items()]
        place = F.col(item) if item else F.lit("all")
        return df.select(F.lit(section).alias("section"), place.alias("item"), F.inline(F.array(*cells)))

    kpis = sales.sales_kpis(lines)
    tiers = segments.tier_summary(segments.user_value_tiers(sales.user_purchase_summary(lines)), lines)
    conversion = visits.session_conversion(site_visits).agg(
        F.try_divide(F.sum("converted"), F.sum("sessions")).alias("rate"))
    bought = F.col("purchases")
    times = sales.peak_purchase_times(order_lines).agg(*[
        F.try_divide(F.coalesce(F.sum(F.when(F.col(when), bought)), F.lit(0)), F.sum(bought)).alias(when)
        for when in ("is_weekend", "is_evening")])
    parts = [
        figures(kpis, "sales", None, total_sales="total_sales"),
        figures(sales.category_revenue_share(lines), "sales", "category", revenue_share="share"),
        figures(tiers, "segments", "user_segment", user_share="user_share", avg_spent="avg_spent",
                orders_per_year="orders_per_year"),
        figures(kpis, "behaviour", None, revenue_per_order="revenue_per_order"),
        figures(conversion, "behaviour", None, conversion_rate="rate"),
        figures(times, "behaviour", None, weekend_share="is_weekend", evening_share="is_evening"),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_insights_report(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the figures as a table and as one CSV file for readers."""
    order_lines = tables.order_lines(spark, tables_dir)
    paths = {"figures": f"{out_dir}/figures", "report": f"{out_dir}/insights.csv"}
    files.write_parquet(insights(cleaning.complete_lines(order_lines), order_lines,
                                 tables.site_visits(spark, tables_dir)), paths["figures"])
    report = spark.read.parquet(paths["figures"]).orderBy("section", "metric", "item")
    files.write_single_csv(report, paths["report"])
    return paths


def insights_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(run_insights_report(spark, tables_dir, run_dir(spark, "insights_report"))["figures"])


# --- exchange with other systems --------------------------------------------------------


def run_sales_csv_exchange(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the sales table as header CSV files, and the column types that a reader would infer from them."""
    paths = {"lines": f"{out_dir}/order_lines.csv", "inferred": f"{out_dir}/inferred_types"}
    files.write_exact_csv(tables.order_lines(spark, tables_dir), paths["lines"])
    inferred = files.read_csv_inferred(spark, paths["lines"], multiLine=True, escape='"', lineSep="\n")
    files.write_parquet(spark.createDataFrame(inferred.dtypes, "column_name string, inferred_type string"), paths["inferred"])
    return paths


def sales_csv_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = run_sales_csv_exchange(spark, tables_dir, run_dir(spark, "sales_csv_exchange"))
    return files.read_exact_csv(spark, paths["lines"], tables.ORDER_LINES_SCHEMA)


def customer_group_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = sales.user_purchase_summary(cleaning.complete_lines(tables.order_lines(spark, tables_dir)))
    return customer_groups.customer_groups(tables.shop_users(spark, tables_dir), summary)
