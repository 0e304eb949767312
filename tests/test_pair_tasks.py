"""Pairs of products are made by as many tasks as they need."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoplens.operators import copurchase


def test_tasks_follow_the_number_of_pairs(spark):
    counts = spark.range(6000).select((F.col("id") % 60).alias("user_id"), F.col("id").alias("product_id"), F.lit(1).alias("n"))
    made = copurchase._same_buyer_pairs(counts, pairs_per_task=5000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in made) == 60 * 100 * 101 // 2
    # 303,000 pairs; a task gets whole buyers of 5,050 pairs.
    assert len(made) > 25 and max(r["count"] for r in made) <= 8 * 5050


def test_only_the_best_partners_are_sorted():
    """Rows in any order and any number of batches leave each product's best, ties to the lower partner."""
    rng = np.random.default_rng(1)
    pairs = rng.permutation(200 * 300)
    rows = np.stack([pairs // 300, pairs % 300, rng.geometric(0.7, len(pairs))])
    names = ["product_id", "recommended_id", "pair_count"]
    batches = [pa.RecordBatch.from_arrays(list(map(pa.array, part)), names) for part in np.array_split(rows, 40, axis=1)]
    want = [sorted((-c, partner) for p, partner, c in rows.T.tolist() if p == product)[:5] for product in range(3)]
    for at_once in (1, 5000, 10**6):
        best, = copurchase._best_partners(iter(batches), 5, at_once)
        assert len(best) == 200 * 5
        for product in range(3):
            assert [(-r["pair_count"], r["recommended_id"]) for r in best.to_pylist() if r["product_id"] == product] == want[product]
    assert [len(b) for b in copurchase._best_partners(iter([]), 5)] == [0]


def test_weak_partners_do_not_reach_the_ranking(spark):
    """One product has 2,000 partners over many tasks; the ranking gets the five best of each product."""
    matrix = spark.range(1, 2001, numPartitions=40).select(
        F.lit(0).cast("long").alias("product_a"), F.col("id").alias("product_b"), (F.col("id") % 7).alias("pair_count"))
    ranked = copurchase.product_recommendations(matrix)
    assert [tuple(r) for r in ranked.where("product_id = 0").orderBy("rank").collect()] == [
        (0, 6 + 7 * at, 6, at + 1) for at in range(5)]
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("MapInArrow") < plan.index("RepartitionByExpression")


def _lines(spark, seed, buyers, products, rows):
    """Made-up purchases; low product ids sell best, and many buyers buy a product more than once."""
    rng = np.random.default_rng(seed)
    bought = np.minimum(rng.geometric(4 / products, rows), products)
    return spark.createDataFrame(list(zip(rng.integers(0, buyers, rows).tolist(), bought.tolist())), "user_id long, product_id long")


def test_pairs_behind_a_buyers_first_products_are_not_sent_to_the_ranking(spark):
    """The best partners stay the same, but far fewer pairs meet to be ranked."""
    for seed, buyers, products, rows in ((1, 30, 400, 900), (2, 200, 60, 900), (3, 3, 50, 300)):
        lines = _lines(spark, seed, buyers, products, rows)
        every = copurchase.cooccurrence_matrix(copurchase.user_product_pairs(lines))
        led = copurchase.cooccurrence_matrix(copurchase.user_product_pairs(lines, best=5))
        want = sorted(map(tuple, copurchase.product_recommendations(every).collect()))
        assert sorted(map(tuple, copurchase.product_recommendations(led).collect())) == want
        sent = [copurchase._both_ways(m.where("product_a <> product_b"), "one", "other", "pair_count").count() for m in (every, led)]
        assert sent[1] < sent[0]
        if seed == 1:
            assert sent[1] < 0.6 * sent[0]


def test_best_sellers_are_numbered_by_many_tasks(spark):
    lines = _lines(spark, 4, 50, 3000, 4000).repartition(8)
    sold = Counter(r["product_id"] for r in lines.collect())
    order = sorted(sold, key=lambda product: (-sold[product], product))
    ranking = copurchase._sales_ranking(lines)
    assert [tuple(r) for r in ranking.orderBy("place").collect()] == [(product, at + 1) for at, product in enumerate(order)]
    # The only window left runs over one row per task.
    plan = ranking._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") == 1 and plan.index("Window") < plan.index("Aggregate [range")


def test_best_sellers_go_to_the_buyers_asked_for(spark):
    """Buyer 100 has all of the ten best sellers, buyer 101 only a product that sold once."""
    lines = _lines(spark, 5, 50, 300, 2000)
    sold = Counter(r["product_id"] for r in lines.collect())
    top = sorted(sold, key=lambda product: (-sold[product], product))[:10]
    lines = lines.unionByName(spark.createDataFrame([(100, p) for p in top] + [(101, 9999)], lines.schema)).localCheckpoint()
    sold, own = Counter(r["product_id"] for r in lines.collect()), {}
    for r in lines.collect():
        own.setdefault(r["user_id"], set()).add(r["product_id"])
    order = sorted(sold, key=lambda product: (-sold[product], product))
    buyers = [3, 7, 100, 101]
    got = copurchase.popular_suggestions(lines, 5, spark.createDataFrame([(b,) for b in buyers], "user_id long"))
    want = [(b, at + 1, p) for b in buyers for at, p in enumerate([p for p in order if p not in own[b]][:5])]
    assert sorted(map(tuple, got.collect())) == want
    assert len({r["user_id"] for r in copurchase.popular_suggestions(lines).collect()}) == len(own)
