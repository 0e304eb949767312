"""Approximate and sampled views of the sales lines for fast dashboards.

All of them are single aggregations with bounded per-group state
(HyperLogLog++ registers, quantile summaries) or a per-row coin flip, so
they run in one pass with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_buyers(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per product (HyperLogLog++ with relative error ``rsd``)."""
    return (
        order_lines.where(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("product_id")
        .agg(F.approx_count_distinct("user_id", rsd).alias("buyers"))
    )


def approx_line_value_quantiles(lines: DataFrame, quantiles: list[float] = QUANTILES,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``price * quantity`` per category; each value is a real line value."""
    value = F.col("price") * F.col("quantity")
    per_category = lines.groupBy("category").agg(
        F.percentile_approx(value, quantiles, accuracy).alias("values")
    )
    q_array = F.array(*[F.lit(float(q)) for q in quantiles])
    return per_category.select(
        "category", F.explode(F.arrays_zip(q_array.alias("q"), F.col("values").alias("value"))).alias("z")
    ).select("category", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def heavy_products(order_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all lines, with their line counts.

    Counting lines per product is one aggregation whose map side combines
    repeats of a product, so even a product holding a third of all lines sends
    one row per task; the total is a scalar subquery.
    """
    with_product = order_lines.where(F.col("product_id").isNotNull())
    counts = with_product.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = with_product.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_lines") >= F.lit(share) * total)


def stratified_line_sample(order_lines: DataFrame, fraction: float = 0.01, seed: int = 7,
                           stratum: str = "category") -> DataFrame:
    """Keep each line independently with probability ``fraction`` within its stratum.

    With one fraction for every stratum, an independent coin per row is
    exactly a per-stratum Bernoulli sample: each stratum, NULL included, keeps
    about ``fraction`` of its rows. The coin is a hash of the seed and the row's
    place in its file, so the same files and seed give the same sample however
    they are split into tasks. ``order_lines`` is read from files.
    """
    coin = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(10**9))
    return order_lines.where(coin < int(fraction * 10**9)).select(*order_lines.columns)
