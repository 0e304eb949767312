"""Customers in groups of similar ones, so that figures can be released without anyone standing out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import amount, money_sum, total
from shoplens.plans.workspace import saved

TRAITS = ["city", "birth_year", "signup_year"]


def _best_cuts(cells: DataFrame, k: int) -> DataFrame:
    """The most even cut of each group that leaves ``k`` customers or more on both sides."""
    values = cells.select("group", "customers", F.inline(F.array(*[
        F.struct(F.lit(k).alias("trait"), F.col(f"{t}_place").alias("place")) for k, t in enumerate(TRAITS)
    ]))).groupBy("group", "trait", "place").agg(F.sum("customers").alias("n"))
    by_trait = Window.partitionBy("group", "trait")
    below = F.sum("n").over(by_trait.orderBy("place"))
    sides = values.select("group", "trait", "place", F.least(below, F.sum("n").over(by_trait) - below).alias("smaller"))
    return sides.where(F.col("smaller") >= k).groupBy("group").agg(
        F.max(F.struct("smaller", (-F.col("trait")).alias("trait"), (-F.col("place")).alias("place"))).alias("cut")
    ).select("group", (-F.col("cut.trait")).alias("trait"), (-F.col("cut.place")).alias("at"))


def customer_groups(users: DataFrame, summary: DataFrame, k: int = 10) -> DataFrame:
    """Groups of at least ``k`` customers with the ranges of their traits and their mean orders and spending.

    All customers start in one group. As long as a group can be cut at a value of a
    trait with ``k`` customers on both sides, it is, where the sides are most even.
    Ranges of groups never overlap in all traits, so they tell exactly who is in
    which group. NULL counts as the lowest value. Customers of equal traits are
    counted once and move together. With fewer than ``k`` customers nothing is
    released.
    """
    customers = users.select("user_id", "city", "birth_year", F.year("signup_ts").alias("signup_year")).join(summary, "user_id")
    cells = saved(customers.groupBy(TRAITS).agg(
        F.count("*").alias("customers"), F.sum("total_orders").alias("orders"), total(amount("total_spent")).alias("spent")), "customer-groups")
    for t in TRAITS:
        # One row per value of a trait.
        places = cells.select(t).distinct().select(F.col(t).alias("value"), F.row_number().over(Window.orderBy(F.asc_nulls_first(t))).alias(f"{t}_place"))
        cells = cells.join(places, cells[t].eqNullSafe(places["value"])).drop("value")
    open_cells, done = saved(cells.withColumn("group", F.lit("")), "customer-groups"), []
    while not open_cells.isEmpty():
        cuts = saved(_best_cuts(open_cells, k), "customer-groups")
        done.append(open_cells.join(cuts, "group", "left_anti"))
        place = F.element_at(F.array(*[f"{t}_place" for t in TRAITS]), F.col("trait") + 1)
        side = F.when(place <= F.col("at"), "l").otherwise("r")
        open_cells = saved(open_cells.join(cuts, "group").withColumn("group", F.concat("group", side)).drop("trait", "at"), "customer-groups")

    def lowest(t: str) -> Column:
        return F.when(F.count(t) == F.count("*"), F.min(t))

    ranges = [c for t in TRAITS for c in (lowest(t).alias(f"{t}_from"), F.max(t).alias(f"{t}_to"))]
    groups = reduce(DataFrame.union, done or [open_cells]).groupBy("group").agg(
        *ranges, F.sum("customers").alias("customers"), F.sum("orders").alias("orders"), money_sum(F.col("spent")).alias("spent"))
    return groups.where(F.col("customers") >= k).select(
        *[f"{t}_{end}" for t in TRAITS for end in ("from", "to")], "customers",
        (F.col("orders") / F.col("customers")).alias("avg_orders"), (F.col("spent") / F.col("customers")).alias("avg_spent"))
