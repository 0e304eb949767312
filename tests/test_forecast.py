"""The relational forest equals a tree-by-tree forest and stays near its exact expectation."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import forecast
from shoplens.plans import reports


def _twister(seed):
    """Integers of a Mersenne Twister: the lowest bits of its outputs, too large ones left out."""
    bits = np.random.MT19937()
    bits._legacy_seeding(seed)

    def below(m):
        while (value := bits.random_raw() & ((1 << (m - 1).bit_length()) - 1)) >= m:
            pass
        return value

    return below


def _tree_draws(n, n_trees=100, seed=42):
    seeds = _twister(seed)
    each = [_twister(seeds(2**31 - 1)) for _ in range(n_trees)]
    return [sorted({below(n) for _ in range(n)}) for below in each]


def _nearest(drawn, x):
    return min(drawn, key=lambda j: (abs(x - j), j))


def _exact_probs(n, x):
    """P(month j is the nearest drawn month to x) for n draws from 0..n-1."""
    p = np.zeros(n)
    for j in range(n):
        beats = sum(1 for m in range(n) if (abs(x - m), m) < (abs(x - j), j))
        p[j] = ((n - beats) / n) ** n - ((n - beats - 1) / n) ** n
    return p


@pytest.fixture(scope="module")
def series_and_curve(spark, sf001):
    series = reports.dense_monthly_series(spark, sf001).toPandas()
    curve = forecast.forecast_curve(reports.dense_monthly_series(spark, sf001), method="expected").toPandas()
    return series, curve


def test_seeded_trees_equal_tree_by_tree_forest(spark, series_and_curve):
    series, _ = series_and_curve
    sdf = spark.createDataFrame(series)
    curve = forecast.forecast_curve(sdf, method="trees", n_trees=100, seed=42).toPandas()
    n = int(series.month_index.max()) + 1
    draws = _tree_draws(n)
    for cat, grp in list(series.groupby("category"))[:8]:
        y = grp.sort_values("month_index").price_sum.to_numpy()
        got = curve[curve.category == cat].set_index("month_index").prediction
        for x in range(n + 1):
            want = np.mean([y[_nearest(d, x)] for d in draws])
            assert math.isclose(got[x], want, rel_tol=1e-9, abs_tol=1e-6)


def test_forest_stays_near_its_expectation(spark, sf001, series_and_curve):
    series, expected = series_and_curve
    curve = reports.forecast_curve(spark, sf001).toPandas()
    both = curve.merge(expected, on=["category", "month_index"])
    y = series.groupby("category").price_sum
    reach = both.category.map(y.max() - y.min())
    assert len(both) == len(expected) and ((both.prediction_x - both.prediction_y).abs() <= 0.4 * reach).all()
    assert forecast.tree_months(1) == [[0]] * 100 and _twister(42)(2**31 - 1) == 1608637542


def test_curve_within_four_standard_errors_and_range(series_and_curve):
    series, curve = series_and_curve
    n = int(series.month_index.max()) + 1
    probs = {x: _exact_probs(n, x) for x in range(n + 1)}
    assert len(curve) == series.category.nunique() * (n + 1)
    for cat, grp in series.groupby("category"):
        y = grp.sort_values("month_index").price_sum.to_numpy()
        preds = curve[curve.category == cat].set_index("month_index").prediction
        for x in range(n + 1):
            e = float(probs[x] @ y)
            v = max(float(probs[x] @ (y * y)) - e * e, 0.0)
            assert abs(preds[x] - e) <= 0.4 * math.sqrt(v) + 1e-6 * max(1.0, abs(e))
            assert y.min() - 1e-9 <= preds[x] <= y.max() + 1e-9
        assert bool(curve[(curve.category == cat)].set_index("month_index").is_future[n])


def test_backtest_uses_only_past_months(spark, sf001, series_and_curve):
    series, _ = series_and_curve
    bt = reports.forecast_backtest(spark, sf001).toPandas()
    n = int(series.month_index.max()) + 1
    assert sorted(bt.month_index.unique()) == list(range(n - 6, n))
    for (cat, t), row in bt.set_index(["category", "month_index"]).iterrows():
        y = series[series.category == cat].sort_values("month_index").price_sum.to_numpy()
        w = np.array([((j + 1) / t) ** t - (j / t) ** t for j in range(t)])
        e = float(w @ y[:t])
        v = max(float(w @ (y[:t] ** 2)) - e * e, 0.0)
        assert abs(row.prediction - e) <= 0.4 * math.sqrt(v) + 1e-6 * max(1.0, abs(e))
        assert math.isclose(row.actual, y[t]) and math.isclose(row.error, row.prediction - row.actual)


def test_label_and_constant_series(spark):
    import datetime as dt

    rows = [("Books", dt.date(2024, m, 28), m - 1, 1234.505) for m in range(1, 6)]
    rows += [("Toys", dt.date(2024, m, 28), m - 1, float(m)) for m in range(1, 6)]
    series = spark.createDataFrame(rows, "category string, month_end date, month_index int, price_sum double")
    out = {r.category: r for r in forecast.next_month_forecast(forecast.forecast_curve(series)).collect()}
    # A constant series forecasts itself exactly; cents round half up.
    assert out["Books"].forecast == 1234.505
    assert out["Books"].label == "Books: $1,234.51"
    assert 1.0 <= out["Toys"].forecast <= 5.0


def monthly(spark, values, start=2021 * 12):
    """A dense series of one category; None is a month that nobody sold in."""
    ends = [dt.date((start + k + 1) // 12, (start + k + 1) % 12 + 1, 1) - dt.timedelta(days=1) for k in range(len(values))]
    rows = [(end, value) for end, value in zip(ends, values) if value is not None]
    return spark.createDataFrame([("a", end, k, float(v)) for k, (end, v) in enumerate(rows)],
                                 "category string, month_end date, month_index int, price_sum double")


def test_seasonal_forecast_continues_line_and_season(spark):
    values = [1000 + 7 * k + 400 * (k % 12 == 11) - 90 * (k % 12 == 2) for k in range(33)]
    gap = [None if k == 19 else v for k, v in enumerate(values[:-1])]
    got = {r.month_end: r for r in forecast.seasonal_forecast(monthly(spark, gap)).collect()}
    assert len(got) == 7 and sum(r.actual is None for r in got.values()) == 1
    future = max(got)
    assert got[future].actual is None and abs(got[future].prediction - values[-1]) < 0.01 * max(values)
    assert all(abs(r.prediction - r.actual) < 0.01 * max(values) for end, r in got.items() if end != future)


def test_seasonal_forecast_ignores_later_months_and_beats_the_forest(spark, sf001):
    series = reports.dense_monthly_series(spark, sf001)
    got = {(r.category, r.month_end): r for r in forecast.seasonal_forecast(series).collect()}
    last = max(end for _, end in got)
    earlier = series.where(F.col("month_end") < F.add_months(F.lit(last), -3))
    for r in forecast.seasonal_forecast(earlier).collect():
        if (r.category, r.month_end) in got:
            assert math.isclose(r.prediction, got[r.category, r.month_end].prediction, rel_tol=1e-9, abs_tol=1e-6)
    backtest = {(r.category, r.month_end): r.prediction for r in forecast.forecast_backtest(series).collect()}
    known = [r for r in got.values() if r.actual is not None]
    assert all(math.isclose(r.forest_prediction, backtest[r.category, r.month_end], abs_tol=1e-6) for r in known) and len(known) == len(backtest)
    error = lambda name: sum(abs(r[name] - r.actual) for r in known)
    assert error("prediction") < error("forest_prediction")
    assert forecast.seasonal_forecast(series.limit(0)).collect() == []
