"""Keeping buyer segments current between clusterings.

Buyers are clustered once. Later deliveries change their metrics, and each buyer
goes to the segment whose centre is then nearest. Metrics are kept per buyer and
category, so lines can be added and taken back in any order and distinct categories
still count right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.money import amount, as_double, total
from shoplens.operators import cleaning, kmeans, sales, segments
from shoplens.plans.ingest import merge_summary
from shoplens.plans.workspace import run_dir
from shoplens.sources import files, tables


def fit_segments(order_lines: DataFrame, path: str) -> None:
    """Cluster the buyers and save their segments with what is needed to place others: scales and centres."""
    metrics = segments.CLUSTER_METRICS
    files.write_parquet(segments.kmeans_segments(sales.user_behavior_metrics(order_lines)), f"{path}/buyers")
    buyers = order_lines.sparkSession.read.parquet(f"{path}/buyers")
    scales = buyers.agg(*[F.struct(F.avg(m).alias("mean"), F.stddev_pop(m).alias("deviation")).alias(m) for m in metrics])
    files.write_parquet(scales, f"{path}/scales")
    z = segments.standardize_features(buyers).where("cluster IS NOT NULL")
    files.write_parquet(z.groupBy("cluster").agg(*[F.avg(f"z_{m}").alias(m) for m in metrics]), f"{path}/centres")


def current_metrics(spark: SparkSession, path: str, order_lines: DataFrame, landing: DataFrame) -> DataFrame:
    """Merge new deliveries into the stored metrics and return them, one row per buyer."""
    usable = F.when(F.col("price").isNotNull() & ~F.isnan("price"), 1.0)
    state = merge_summary(
        spark, path, cleaning.drop_rows_missing_ids(order_lines), landing, [F.col("user_id"), F.col("category")],
        {"prices": amount("price", F.col("times")), "priced": amount(usable, F.col("times"))})
    spend, priced = as_double(total("prices")), as_double(total("priced"))
    return state.groupBy("user_id").agg(
        F.sum("lines").alias("order_count"), F.when(priced > 0, spend / priced).alias("avg_order_value"),
        F.when(priced > 0, spend).otherwise(0.0).alias("total_spend"), F.count("category").alias("category_diversity"))


def refresh_segments(spark: SparkSession, path: str, order_lines: DataFrame, landing: DataFrame) -> DataFrame:
    """Every buyer's current metrics, their segment at the last clustering and the one they belong to now.

    The first call clusters the buyers of ``order_lines``; later ones use the saved segments.
    """
    if not files.markers(spark, f"{path}/fitted"):
        fit_segments(order_lines, f"{path}/segments")
        files.add_marker(spark, f"{path}/fitted", "segments")
    read = lambda name: spark.read.parquet(f"{path}/segments/{name}")
    # One row of scales and one row per segment.
    scales, centres = read("scales").first(), read("centres").orderBy("cluster").collect()
    names = segments.CLUSTER_METRICS
    z = lambda m: F.lit(0.0) if scales[m].deviation == 0 else (F.col(m) - scales[m].mean) / scales[m].deviation
    placed = current_metrics(spark, f"{path}/metrics", order_lines, landing).select("*", *[z(m).alias(f"z_{m}") for m in names])
    numbers = F.array(*[F.lit(c.cluster) for c in centres]).cast("array<int>")
    nearest = kmeans.nearest_center([f"z_{m}" for m in names], [[c[m] for m in names] for c in centres]) if centres else F.lit(0)
    before = read("buyers").select("user_id", F.col("cluster").alias("segment_before"))
    return placed.join(before, "user_id", "left").select(
        "user_id", *names, "segment_before",
        F.when(F.col("avg_order_value").isNotNull(), F.get(numbers, nearest)).alias("segment_after"))


def segment_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_segments(spark, run_dir(spark, "segment_refresh"), tables.order_lines(spark, tables_dir),
                            tables.landing_lines(spark, tables_dir))
