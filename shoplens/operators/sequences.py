"""Products bought one after another: "first A, later B"."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.workspace import saved


def purchase_sequences(lines: DataFrame, least_users: int = 10, one_in: int = 500) -> DataFrame:
    """Ordered lists of different products that enough buyers follow.

    A buyer follows a list if they bought its products in this order, each at a
    later time than the one before, whatever they bought in between. At least
    ``least_users`` and one buyer in ``one_in`` must do so.

    For each list and buyer only the earliest time at which the list can end is
    kept. A product continues it if the buyer's last purchase of that product is
    later. A list is counted only if it is known without its first product and
    without its last one. Lists meet the buyer's own products before they meet
    the products that may follow, so no buyer is tried with products they never
    bought. Rows without a user, product or time take no part. Returns items,
    users, support (share of all buyers) and confidence (share of those who
    follow all but the last product).
    """
    times = lines.select("user_id", "product_id", "timestamp").dropna()
    buyers = times.select(F.count_distinct("user_id")).first()[0]
    enough = F.col("users") >= max(least_users, math.ceil(buyers / one_in))
    spans = saved(times.groupBy("user_id", "product_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")), "sequences")
    single = saved(spans.groupBy("product_id").agg(F.count("*").alias("users")).where(enough), "sequences")
    spans = saved(spans.join(single, "product_id", "left_semi"), "sequences")
    times = saved(times.join(single, "product_id", "left_semi").distinct(), "sequences")

    # A list goes by a number; a list of one product by that product.
    known = single.select(F.col("product_id").alias("list"), F.array("product_id").alias("items"), "users")
    ends = spans.select(F.col("product_id").alias("list"), "user_id", F.col("first").alias("end"))
    last = spans.select("user_id", "product_id", "last")
    longer = ends.join(last, "user_id").where((F.col("last") > F.col("end")) & (F.col("product_id") != F.col("list")))
    levels = []
    while True:
        counted = saved(longer.groupBy("list", "product_id").agg(F.count("*").alias("users")).where(enough), "sequences")
        found = saved(counted.join(known.withColumnRenamed("users", "before"), "list").select(
            "list", "product_id", F.monotonically_increasing_id().alias("next"),
            F.concat("items", F.array("product_id")).alias("items"), "users",
            (F.col("users") / F.lit(buyers or 1)).alias("support"), (F.col("users") / F.col("before")).alias("confidence")), "sequences")
        levels.append(found.select("items", "users", "support", "confidence"))
        if found.isEmpty():
            return reduce(DataFrame.union, levels)
        ends = saved(
            longer.join(found.select("list", "product_id", "next"), ["list", "product_id"])
            .join(times, ["user_id", "product_id"]).where("timestamp > end")
            .groupBy(F.col("next").alias("list"), "user_id").agg(F.min("timestamp").alias("end")), "sequences")
        known = found.select(F.col("next").alias("list"), "items", "users")
        next_items = known.select(
            F.slice("items", 1, F.size("items") - 1).alias("middle"), F.element_at("items", -1).alias("product_id"))
        candidates = saved(
            known.withColumn("middle", F.slice("items", 2, F.size("items") - 1)).join(next_items, "middle")
            .where(~F.array_contains("items", F.col("product_id"))).select("list", "product_id"), "sequences")
        longer = ends.join(last, "user_id").where("last > end").join(candidates, ["list", "product_id"], "left_semi")
