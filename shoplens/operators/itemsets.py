"""Frequent product sets within orders and the association rules they imply.

Baskets are the distinct products of each order. Spark MLlib's FP-growth
(parallel FP-growth) mines them: frequent single items are counted with one
aggregation, transactions are split into item-conditional groups across
partitions, and each partition grows its own FP-trees, so no basket list or
tree is gathered on one machine.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.1


def order_baskets(order_lines: DataFrame) -> DataFrame:
    """``(order_id, items)``: the distinct non-NULL products of each order (possibly none)."""
    return (
        order_lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )


def _model(baskets: DataFrame, min_support: float, min_confidence: float):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)


def frequent_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Product sets contained in at least ``ceil(min_support * baskets)`` baskets, with counts."""
    sets = _model(baskets, min_support, MIN_CONFIDENCE).freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))


def order_association_rules(baskets: DataFrame, min_support: float = MIN_SUPPORT,
                            min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``antecedent -> consequent`` from frequent sets, with support, confidence and lift.

    For a frequent set X and y in X: support = freq(X) / baskets, confidence =
    freq(X) / freq(X without y), lift = confidence / (freq({y}) / baskets).
    """
    rules = _model(baskets, min_support, min_confidence).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support", "confidence", "lift",
    )
