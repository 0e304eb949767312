"""Random-forest forecast of monthly price sums per category, as a relational plan.

The forest's only feature is the month index and its trees are grown fully on
a bootstrap sample of the n observed months. Such a tree splits midway between
drawn months, so it predicts the value of the drawn month nearest to x (the
earlier one on a tie); for the next month, x = n, that is the latest drawn
month. The forest's prediction is the mean over its trees.

Because the draws depend only on the seed, the tree and the number of months,
the whole forest collapses to a weight table ``(n_fit, x, j, trees)``: how many
trees predict x with month j. The table has at most
``n_trees * (n + 1)`` rows, a bound set by the calendar span and not by the
data volume, so it is broadcast onto the per-category series and every
prediction is an exact weighted sum. Categories share the draws, as the
per-category forests in a loop with one seed do.

Two ways to fill the weight table are offered:

* ``method="trees"`` (default) grows ``n_trees`` seeded bootstrap trees. A
  Mersenne Twister with the forest's seed gives the trees' seeds, and one with a
  tree's seed gives its months, so the forest can be reproduced tree by tree.
* ``method="expected"`` averages over *all* bootstrap samples: month j is the
  nearest drawn month to x with probability ``((n - b)/n)^n - ((n - b - 1)/n)^n``,
  where b counts the months that beat j (closer to x, or as close and earlier).
  This is the forest's value in the limit of many trees.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import currency_label
from shoplens.plans.workspace import saved

N_TREES = 100
SEED = 42
BACKTEST_ORIGINS = 6
LEVEL_PENALTY = 0.02
SEASON_PENALTY = 0.001


def tree_months(n: int, n_trees: int = N_TREES, seed: int = SEED) -> list[list[int]]:
    """The distinct months that each tree of a forest over ``n`` months has drawn."""
    seeds = np.random.RandomState(seed).randint(np.iinfo(np.int32).max, size=n_trees)
    return [sorted(set(np.random.RandomState(s).randint(0, n, n).tolist())) for s in seeds]


def bootstrap_draws(fit_sizes: DataFrame, n_trees: int = N_TREES, seed: int = SEED) -> DataFrame:
    """``(n_fit, tree, drawn)`` for each fit size; there are no more sizes than months."""
    sizes = [r.n_fit for r in fit_sizes.where("n_fit > 0").collect()]
    rows = [(n, tree, drawn) for n in sizes for tree, drawn in enumerate(tree_months(n, n_trees, seed))]
    return fit_sizes.sparkSession.createDataFrame(rows, "n_fit int, tree int, drawn array<int>")


def _nearest(drawn: Column, x: Column) -> Column:
    """The drawn month nearest to x, the earlier one on a tie."""
    candidates = F.transform(drawn, lambda j: F.struct(F.abs(x - j).alias("d"), j.alias("j")))
    return F.array_min(candidates)["j"]


def forest_weights(targets: DataFrame, n_trees: int = N_TREES, seed: int = SEED) -> DataFrame:
    """``(n_fit, x, j, trees)`` for the requested ``(n_fit, x)`` targets."""
    return (
        bootstrap_draws(targets.select("n_fit").distinct(), n_trees, seed).join(targets, "n_fit")
        .select("n_fit", "x", _nearest(F.col("drawn"), F.col("x")).alias("j"))
        .groupBy("n_fit", "x", "j")
        .agg(F.count(F.lit(1)).alias("trees"))
    )


def expected_weights(targets: DataFrame) -> DataFrame:
    """``(n_fit, x, j, weight)``: probability that month j is the nearest drawn month to x."""
    rows = targets.select("n_fit", "x", F.explode(F.sequence(F.lit(0), F.col("n_fit") - 1)).alias("j"))
    n, x, j = F.col("n_fit"), F.col("x"), F.col("j")
    d = F.abs(x - j)
    # Months strictly closer to x than j, inside 0..n-1.
    closer = F.greatest(F.least(x + d - 1, n - 1) - F.greatest(x - d + 1, F.lit(0)) + 1, F.lit(0))
    # A month as close as j but earlier wins the tie; that exists when j is after x.
    tie = F.when((j > x) & (x - d >= 0), 1).otherwise(0)
    beats = closer + tie
    nd = n.cast("double")
    weight = F.pow((nd - beats) / nd, nd) - F.pow((nd - beats - 1) / nd, nd)
    return rows.select("n_fit", "x", "j", weight.alias("weight")).where(F.col("weight") > 0)


def _weights(targets: DataFrame, method: str, n_trees: int, seed: int) -> DataFrame:
    if method == "expected":
        return expected_weights(targets)
    if method == "trees":
        return forest_weights(targets, n_trees, seed).select(
            "n_fit", "x", "j", (F.col("trees") / F.lit(float(n_trees))).alias("weight"))
    raise ValueError(f"unknown forest method {method!r}")


def _series_size(series: DataFrame) -> DataFrame:
    return series.agg((F.max("month_index") + 1).alias("n_fit"))


def _weighted_predictions(series: DataFrame, weights: DataFrame) -> DataFrame:
    """``(category, n_fit, x, prediction)`` as weighted sums of the series."""
    y = series.select("category", F.col("month_index").alias("j"), F.col("price_sum").alias("y"))
    # The weight table is bounded by months x months (see module notes).
    return (
        y.join(F.broadcast(weights), "j")
        .groupBy("category", "n_fit", "x")
        .agg(F.sum(F.col("y") * F.col("weight")).alias("prediction"))
    )


def forecast_curve(series: DataFrame, method: str = "trees", n_trees: int = N_TREES,
                   seed: int = SEED) -> DataFrame:
    """Forest predictions per category at every month index 0..n; ``is_future`` marks x = n.

    ``series`` is the dense monthly series ``(category, month_end, month_index, price_sum)``.
    """
    size = _series_size(series)
    targets = size.select("n_fit", F.explode(F.sequence(F.lit(0), F.col("n_fit"))).alias("x"))
    preds = _weighted_predictions(series, _weights(targets, method, n_trees, seed))
    return preds.select(
        "category", F.col("x").cast("int").alias("month_index"), "prediction",
        (F.col("x") == F.col("n_fit")).alias("is_future"),
    )


def next_month_forecast(curve: DataFrame) -> DataFrame:
    """The next-month forecast per category and its report line, e.g. ``Books: $1,234.50``."""
    future = curve.where(F.col("is_future"))
    return future.select(
        "category",
        F.col("prediction").alias("forecast"),
        F.concat(F.col("category"), F.lit(": "), currency_label(F.col("prediction"))).alias("label"),
    )


def forecast_backtest(series: DataFrame, origins: int = BACKTEST_ORIGINS, method: str = "trees",
                      n_trees: int = N_TREES, seed: int = SEED) -> DataFrame:
    """One-month-ahead backtest on each category's last ``origins`` months.

    For origin t (at least 2) the forest is fit on months 0..t-1 only and
    predicts month t; ``error = prediction - actual``.
    """
    size = _series_size(series)
    targets = (
        size.select(F.explode(F.sequence(F.greatest(F.col("n_fit") - origins, F.lit(2)),
                                         F.col("n_fit") - 1)).alias("n_fit"))
        .where(F.col("n_fit") >= 2)
        .withColumn("x", F.col("n_fit"))
    )
    preds = _weighted_predictions(series, _weights(targets, method, n_trees, seed))
    actual = series.select("category", F.col("month_index").alias("x"), "month_end",
                           F.col("price_sum").alias("actual"))
    return (
        preds.join(actual, ["category", "x"])
        .select("category", F.col("x").cast("int").alias("month_index"), "month_end", "actual",
                "prediction", (F.col("prediction") - F.col("actual")).alias("error"))
    )


def _trend_and_season(times: np.ndarray, at: int) -> np.ndarray:
    """Weights of past values in a forecast by a straight line and an amount for each calendar month, fitted by least squares.

    ``times`` and ``at`` count months. Slight penalties keep the line level and the
    amounts at zero as long as there is too little past to tell.
    """
    def terms(t: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(t)), (t - at) / 12, t[:, None] % 12 == np.arange(12)]).astype(float)

    past = terms(times)
    penalty = np.diag([0.0, LEVEL_PENALTY, *[SEASON_PENALTY] * 12])
    return (terms(np.array([at])) @ np.linalg.solve(past.T @ past + penalty, past.T))[0]


def seasonal_forecast(series: DataFrame, origins: int = BACKTEST_ORIGINS, n_trees: int = N_TREES, seed: int = SEED) -> DataFrame:
    """Forecasts that follow trend and season, beside the forest's, for each category's last months and the next one.

    Each month is predicted from the months before it. A month that nobody sold in
    is missing from the series but keeps its place in the calendar. Both models are
    weighted sums of past values with the same weights for every category, so one
    pass over the monthly series gives all predictions.
    """
    series = saved(series, "forecast")
    # One row per calendar month.
    ends = [r.month_end for r in series.select("month_end").distinct().orderBy("month_end").collect()]
    times = np.array([m.year * 12 + m.month - 1 for m in ends])
    sizes = [n for n in range(max(len(ends) - origins, 2), len(ends) + 1) if len(ends)]
    rows = [(n, j, float(w)) for n in sizes
            for j, w in enumerate(_trend_and_season(times[:n], times[n] if n < len(ends) else times[-1] + 1))]
    spark = series.sparkSession
    forest = forest_weights(spark.createDataFrame([(n, n) for n in sizes], "n_fit int, x int"), n_trees, seed)
    weights = spark.createDataFrame(rows, "n_fit int, j int, weight double").join(forest, ["n_fit", "j"], "left")
    past = series.select("category", F.col("month_index").alias("j"), F.col("price_sum").alias("y"))
    # The weight table is bounded by months x months (see module notes).
    predicted = past.join(F.broadcast(weights), "j").groupBy("category", "n_fit").agg(
        F.sum(F.col("y") * F.col("weight")).alias("prediction"),
        (F.coalesce(F.sum(F.col("y") * F.col("trees")), F.lit(0.0)) / n_trees).alias("forest_prediction"))
    actual = series.select("category", F.col("month_index").alias("n_fit"), "month_end", F.col("price_sum").alias("actual"))
    following = F.last_day(F.add_months(F.lit(ends[-1] if ends else None).cast("date"), 1))
    return predicted.join(actual, ["category", "n_fit"], "left").select(
        "category", F.coalesce("month_end", following).alias("month_end"), "actual", "prediction", "forest_prediction")
