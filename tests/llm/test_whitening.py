"""Components equal those of a dense eigendecomposition of the covariance."""

import math

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.whitening import whiten


def brute(rows, k=4):
    """{(vec_id, component): (n, deviation, whitened up to sign, explained)} and the gap to the next eigenvalue."""
    whole = [(i, [math.floor(256 * c) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in whole}), dtype=float)
    n, sums = len(fit), [sum(int(v) for v in column) for column in fit.T]
    centred = fit - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    out = {}
    for vec_id, x in whole:
        deviation = sum((n * a - s) ** 2 for a, s in zip(x, sums))
        for c in range(1, min(k, len(sums)) + 1):
            if values[-c] > 1e-9 * values.sum():
                out[vec_id, c] = n, deviation, (np.array(x) - np.array(sums) / n) @ vectors[:, -c] / math.sqrt(values[-c]), values[-c] / values.sum()
    return out


def assert_components(got, want):
    found = {(r.vec_id, r.component): r for r in got}
    assert len(got) == len(found) and found.keys() == want.keys()
    sign = {}
    for key, r in found.items():
        n, deviation, whitened, explained = want[key]
        assert (r.n, r.deviation) == (n, deviation) and math.isclose(r.explained, explained, rel_tol=1e-9) and r.identity_error < 1e-9
        if abs(whitened) > 0.1:
            sign.setdefault(r.component, math.copysign(1, whitened * r.whitened))
    assert all(abs(sign[r.component] * r.whitened - want[key][2]) < 1e-8 for key, r in found.items())


def test_whole_small_tables(spark, odd, sf001):
    for folder in (odd, sf001):
        rows = spark.read.parquet(f"{folder}/embeddings.parquet")
        assert_components(whiten(rows).collect(), brute([(r.vec_id, r.embedding) for r in rows.collect()]))


def test_few_vectors_and_dependent_entries(spark):
    rng = np.random.default_rng(2)
    points = [[float(a), float(b), float(a - b), 0.5, float(a) / 8] for a, b in rng.standard_normal((40, 2))]
    rows = [(k, p) for k, p in enumerate(points)] + [(100 + k, points[3]) for k in range(60)]
    assert_components(whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect(), brute(rows))


def test_equal_variances_are_all_found(spark):
    corners = [[3.0 * a, 3.0 * b, 3.0 * c, float(d)] for a in (1, -1) for b in (1, -1) for c in (1, -1) for d in (1, -1)]
    got = whiten(spark.createDataFrame(list(enumerate(corners)), "vec_id long, embedding array<double>")).collect()
    assert len(got) == 64 and max(r.identity_error for r in got) < 1e-9
    assert np.allclose(sorted({round(r.explained, 9) for r in got}), [1 / 28, 9 / 28])


def test_odd_rows(spark):
    rows = [
        (1, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [0.25, 2.0]), (3, None), (4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]),
        (None, [1.0, 1.0]), (7, []), (8, [2.0]), (9, [4.0]), (10, [1.0, 2.0, 3.0]), (11, [1e12, -1e300]),
    ]
    table = spark.createDataFrame([(a, b, 1) for a, b in rows], "vec_id long, embedding array<double>, x int")
    got = whiten(table.where("vec_id is null or vec_id < 11")).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in got) == [(0, 1, 3), (0, 2, 3), (1, 1, 3), (1, 1, 3), (1, 2, 3), (1, 2, 3), (2, 1, 3), (2, 2, 3), (8, 1, 2), (9, 1, 2)]
    assert all(r.deviation is None for r in whiten(table).collect() if r.vec_id == 11)
    assert whiten(table.limit(0)).collect() == [] == whiten(table.where(F.col("vec_id") == 1)).collect()
