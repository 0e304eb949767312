"""Money sums are those of the written prices, for any price and any order of the rows."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from shoplens.functions.money import amount, as_double, line_value, money_mean, money_sum, total
from shoplens.operators import sales


def lines_of(spark, prices_and_counts, pieces=1):
    rows = spark.createDataFrame(prices_and_counts, "price double, quantity int")
    return rows.repartition(pieces) if pieces > 1 else rows


def test_sums_of_any_price(spark):
    cases = [
        ([(1e30, 1), (12.5, 1), (1e30, -1), (0.25, 3)], 13.25),
        ([(0.00004, 1)], 0.00004),
        ([(1e-9, 2)], 2e-9),
        ([(math.inf, 1), (5.0, 1)], math.inf),
        ([(0.1, 3)], 0.3),
        ([(1e300, 1), (1.0, 1)], 1e300),
        ([(1e20, 2), (3.0, 0)], 2e20),
        ([(0.1, 1)] * 10, 1.0),
        ([(math.nan, 1), (None, 2), (4.0, None)], None),
        ([], None),
    ]
    for rows, want in cases:
        assert lines_of(spark, rows).agg(money_sum(line_value())).first()[0] == want, rows


def test_sums_in_any_order(spark):
    rng = random.Random(4)
    rows = [(round(10 ** rng.uniform(-4, 14), 4), rng.randrange(-3, 9)) for _ in range(2000)]
    rows += [(float(10 ** rng.randrange(17, 30)), 1) for _ in range(50)]
    want = float(sum(Fraction(repr(p)) * q for p, q in rows))
    for pieces in (1, 3, 7):
        rng.shuffle(rows)
        lines = lines_of(spark, rows, pieces)
        at_once = lines.agg(money_sum(line_value())).first()[0]
        in_steps = lines.groupBy("quantity").agg(total(line_value()).alias("part")).agg(as_double(total("part"))).first()[0]
        assert at_once == in_steps and math.isclose(at_once, want, rel_tol=1e-15)


def test_means_and_reports(spark):
    prices = lines_of(spark, [(1.0, 1), (2.0, 5), (None, 1), (math.nan, 1)])
    assert prices.agg(money_mean(amount("price"))).first()[0] == 1.5
    lines = lines_of(spark, [(1e30, 1), (0.00004, 1)]).select(
        F.lit(1).alias("order_id"), F.col("price").cast("string").alias("category"), "price", "quantity")
    assert [r.total_sales for r in sales.top_categories(lines).collect()] == [1e30, 0.00004]
    shares = sales.category_revenue_share(lines).collect()
    assert [r.share for r in shares] == [1.0, 0.00004 / 1e30]
