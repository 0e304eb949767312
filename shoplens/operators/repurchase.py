"""Each buyer's chance of buying again in the next quarter.

The model is a logistic regression on what a buyer did before a date, trained on
quarters that have already ended: what buyers did before a quarter began, and
whether they then bought in it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_number
from shoplens.plans.workspace import saved

FEATURES = ["log_lines", "log_orders", "months", "recency", "tenure", "log_recent"]
TRAINING_QUARTERS = 4


def quarterly_activity(lines: DataFrame) -> DataFrame:
    """``(user_id, quarter, lines, orders, months, first_month, last_month)``; quarters count from year 0."""
    month = month_number("timestamp")
    return lines.groupBy("user_id", F.floor(month / 3).alias("quarter")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("timestamp").alias("orders"),
        F.count_distinct(month).alias("months"), F.min(month).alias("first_month"), F.max(month).alias("last_month"))


def buyer_history(activity: DataFrame, quarter: int) -> DataFrame:
    """Features of every buyer from the quarters before ``quarter``, and whether they bought in it."""
    before = F.col("quarter") < quarter
    start = 3 * quarter
    return activity.where(F.col("quarter") <= quarter).groupBy("user_id").agg(
        F.log1p(F.sum(F.when(before, F.col("lines")))).alias("log_lines"),
        F.log1p(F.sum(F.when(before, F.col("orders")))).alias("log_orders"),
        F.sum(F.when(before, F.col("months"))).cast("double").alias("months"),
        (start - F.max(F.when(before, F.col("last_month")))).cast("double").alias("recency"),
        (start - F.min(F.when(before, F.col("first_month")))).cast("double").alias("tenure"),
        F.log1p(F.coalesce(F.sum(F.when(F.col("quarter") == quarter - 1, F.col("lines"))), F.lit(0))).alias("log_recent"),
        F.max((F.col("quarter") == quarter).cast("double")).alias("returned"),
    ).where("log_lines IS NOT NULL")


def repurchase_scores(lines: DataFrame, year: int = 2024, quarter_of_year: int = 4,
                      training_quarters: int = TRAINING_QUARTERS) -> DataFrame:
    """``(user_id, score, returned)`` for everyone who bought before the quarter.

    score: the estimated chance of buying in the quarter, from earlier lines
    alone; returned: whether they did. If the earlier quarters show only one
    outcome, or there are none, there is nothing to learn from, and everyone gets
    the share of buyers who returned in them, or 0.5.
    """
    quarter = 4 * year + quarter_of_year - 1
    activity = saved(quarterly_activity(lines), "repurchase")
    past = [buyer_history(activity, quarter - back) for back in range(1, training_quarters + 1)]
    examples = past[0]
    for more in past[1:]:
        examples = examples.unionByName(more)
    examples = examples.persist()
    share = examples.agg(F.avg("returned")).first()[0]
    now = buyer_history(activity, quarter)
    if share is None or share in (0.0, 1.0):
        scored = now.withColumn("score", F.lit(0.5 if share is None else share))
    else:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(labelCol="returned", regParam=1e-4),
        ]).fit(examples)
        scored = model.transform(now).withColumn("score", vector_to_array("probability")[1])
    examples.unpersist()
    return scored.select("user_id", "score", (F.col("returned") == 1).alias("returned"))
