"""Batch reports over the shop's tables.

Every function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (
    approx, catalog, cleaning, copurchase, customers, forecast, repurchase, sales, segments, sequences, timeseries,
    visits,
)
from shoplens.operators import landing as landing_ops
from shoplens.sources import tables


def _complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.complete_lines(tables.order_lines(spark, tables_dir))


# --- sales reports ----------------------------------------------------------------------

def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_category_revenue(_complete(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_categories(_complete(spark, tables_dir))


def user_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.user_purchase_summary(_complete(spark, tables_dir))


def monthly_category_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_category_price(tables.order_lines(spark, tables_dir))


def user_behavior_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.user_behavior_metrics(tables.order_lines(spark, tables_dir))


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_kpis(_complete(spark, tables_dir))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.category_revenue_share(_complete(spark, tables_dir), k=3)


def peak_purchase_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.peak_purchase_times(tables.order_lines(spark, tables_dir))


def monthly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = sales.monthly_category_revenue(_complete(spark, tables_dir), ordered=False)
    return sales.monthly_revenue_growth(monthly)


def category_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.category_revenue_rollup(_complete(spark, tables_dir))


def returns_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.returns_by_category(_complete(spark, tables_dir))


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_products_per_category(_complete(spark, tables_dir), k=10)


def basket_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.basket_size_profile(_complete(spark, tables_dir))


# --- monthly series and chart data ------------------------------------------------------

def dense_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.dense_monthly_series(monthly_category_price(spark, tables_dir))


def category_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.category_stack(monthly_category_price(spark, tables_dir))


def category_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells of the monthly pivot table, empty ones as NULL and as 0."""
    monthly = monthly_category_price(spark, tables_dir)
    chart = timeseries.pivot_cells(timeseries.category_pivot(monthly), "price_sum")
    filled = timeseries.pivot_cells(timeseries.category_pivot(monthly, empty=0.0), "price_sum_filled")
    return chart.join(filled, ["month_end", "category"])


def category_trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = sales.monthly_category_revenue(_complete(spark, tables_dir), ordered=False)
    return timeseries.category_trend_series(monthly)


# --- data quality -----------------------------------------------------------------------

def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.null_profile(tables.order_lines(spark, tables_dir))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(tables.order_lines(spark, tables_dir))


def drop_rows_missing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_rows_missing_ids(tables.order_lines(spark, tables_dir))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_line_report(tables.order_lines(spark, tables_dir))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.orphan_references(
        tables.order_lines(spark, tables_dir),
        tables.catalog_products(spark, tables_dir),
        tables.shop_users(spark, tables_dir),
    )


def catalog_category_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_category_mismatch(
        tables.order_lines(spark, tables_dir), tables.catalog_products(spark, tables_dir)
    )


# --- catalog and account joins ----------------------------------------------------------

def price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.price_anomalies(
        tables.order_lines(spark, tables_dir), tables.catalog_products(spark, tables_dir)
    )


def brand_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.brand_monthly_revenue(
        _complete(spark, tables_dir), tables.catalog_products(spark, tables_dir)
    )


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.revenue_by_city(_complete(spark, tables_dir), tables.shop_users(spark, tables_dir))


# --- co-purchase ------------------------------------------------------------------------

def user_product_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copurchase.user_product_lists(_complete(spark, tables_dir))


def user_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copurchase.user_product_pairs(_complete(spark, tables_dir))


def cooccurrence_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copurchase.cooccurrence_matrix(user_product_pairs(spark, tables_dir))


def product_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copurchase.product_associations(_complete(spark, tables_dir), min_users=2)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = copurchase.user_product_pairs(_complete(spark, tables_dir), best=5)
    return copurchase.product_recommendations(copurchase.cooccurrence_matrix(pairs), k=5)


def user_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copurchase.user_recommendations(
        _complete(spark, tables_dir), product_recommendations(spark, tables_dir), k=5
    )


# --- customers --------------------------------------------------------------------------

def user_first_last_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.user_first_last_purchase(tables.order_lines(spark, tables_dir))


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(tables.order_lines(spark, tables_dir))


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.signup_cohort_retention(
        tables.shop_users(spark, tables_dir), tables.order_lines(spark, tables_dir)
    )


# --- site visits ------------------------------------------------------------------------

def daily_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.daily_conversion_rate(tables.site_visits(spark, tables_dir))


def visit_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visit_funnel(tables.site_visits(spark, tables_dir))


# --- approximate views ------------------------------------------------------------------

def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers(tables.order_lines(spark, tables_dir))


def approx_line_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_line_value_quantiles(_complete(spark, tables_dir))


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_products(tables.order_lines(spark, tables_dir), share=0.01)


def stratified_line_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.stratified_line_sample(tables.order_lines(spark, tables_dir), fraction=0.01, seed=7)


# --- raw drops --------------------------------------------------------------------------

def parse_landing_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.parse_landing_timestamps(tables.landing_lines(spark, tables_dir))


def cast_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.cast_landing_rows(tables.landing_lines(spark, tables_dir))


def clean_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.clean_landing_rows(tables.landing_lines(spark, tables_dir))


def typed_landing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.typed_landing_load(tables.landing_lines(spark, tables_dir))


def infer_landing_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.infer_landing_schema(tables.landing_lines(spark, tables_dir))


def landing_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.landing_quality_gate(tables.landing_lines(spark, tables_dir), 0.05)


def landing_backdated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = landing_ops.earliest_deliveries(tables.landing_lines(spark, tables_dir))
    accepted = landing_ops.accepted_lines(landing_ops.validate_landing_lines(first))
    return landing_ops.landing_backdated_sales(accepted)


def category_canonical_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_canonical_revenue(_complete(spark, tables_dir), tables.catalog_products(spark, tables_dir))


def session_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.session_conversion(tables.site_visits(spark, tables_dir))


def campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.campaign_attribution(tables.site_visits(spark, tables_dir))


def recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copurchase.recommendation_backtest(_complete(spark, tables_dir))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.purchase_sequences(_complete(spark, tables_dir))


def value_tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.value_tier_history(_complete(spark, tables_dir))


# --- forecasting ------------------------------------------------------------------------

def forecast_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_curve(dense_monthly_series(spark, tables_dir))


def next_month_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.next_month_forecast(forecast_curve(spark, tables_dir))


def seasonal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.seasonal_forecast(dense_monthly_series(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_backtest(dense_monthly_series(spark, tables_dir))


def repurchase_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repurchase.repurchase_scores(_complete(spark, tables_dir))


# --- privacy ----------------------------------------------------------------------------

SALT = "shop-salt-1"


def pseudonymize_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.operators import privacy
    from shoplens.plans.workspace import run_dir

    out = run_dir(spark, "pseudonymize_users")
    # The purchase lines are shared with the same digest, so both tables still join.
    privacy.pseudonymize_lines(tables.order_lines(spark, tables_dir), SALT).write.parquet(f"{out}/order_lines")
    return privacy.pseudonymize_users(tables.shop_users(spark, tables_dir), SALT)


def encrypt_user_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.operators import privacy

    return privacy.encrypt_user_contacts(tables.shop_users(spark, tables_dir), contact_key(spark))


def contact_key(spark: SparkSession) -> bytes:
    """The 32-byte key from ``spark.shoplens.contactSecretKey`` (hex); a random one when unset."""
    import os

    configured = spark.conf.get("spark.shoplens.contactSecretKey", None)
    if configured:
        return bytes.fromhex(configured)
    key = os.urandom(32)
    spark.conf.set("spark.shoplens.contactSecretKey", key.hex())
    return key


# --- frequent product sets --------------------------------------------------------------

def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.operators import itemsets

    baskets = itemsets.order_baskets(tables.order_lines(spark, tables_dir))
    return itemsets.frequent_itemsets(baskets, itemsets.MIN_SUPPORT)


def order_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shoplens.operators import itemsets

    baskets = itemsets.order_baskets(tables.order_lines(spark, tables_dir))
    return itemsets.order_association_rules(baskets, itemsets.MIN_SUPPORT, itemsets.MIN_CONFIDENCE)
