"""Top lists equal those of scoring every row."""

import math

import numpy as np
import pandas as pd

from shoplens.llm import nearest
from shoplens.llm.nearest import digits, top_products


def brute(rows, every=50, k=5):
    whole = {}
    for vec_id, v in rows:
        if vec_id is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[vec_id] = [math.floor(256 * x) for x in v]
    out = set()
    for q, v in whole.items():
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), x) for x, w in whole.items() if x != q and len(w) == len(v))
            out |= {(q, rank, x, -s) for rank, (s, x) in enumerate(scores[:k], 1)}
    return out


def test_whole_small_tables(spark, odd, sf001):
    for folder in (odd, sf001):
        table = spark.read.parquet(f"{folder}/embeddings.parquet")
        got = [tuple(r) for r in top_products(table).collect()]
        assert len(got) == len(set(got)) and set(got) == brute([(r.vec_id, r.embedding) for r in table.collect()])


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, None), (4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]),
        (7, [-1.0, -1.0]), (None, [1.0, 1.0]), (1, [1.0, 0.5]), (50, [2.0]), (8, [3e6, 3e6]), (100, [1e6, -1e6]),
    ]
    table = spark.createDataFrame([(a, b, 1) for a, b in rows], "vec_id long, embedding array<double>, vector int")
    assert {tuple(r) for r in top_products(table).collect()} == brute(rows)
    assert top_products(table.limit(0)).collect() == []


def test_large_values(spark):
    rows = [(k, [float(k % 7) - 3, 0.5 * k]) for k in range(60)]
    rows += [(100, [1e10, -1e10]), (101, [1e10, 1e10]), (102, [-1e10, 3e10]), (150, [1e200, 1.0]), (151, [-1e200, 2.0]), (152, [1e306, 0.0])]
    got = {tuple(r) for r in top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    kept = [r for r in rows if r[0] != 152]
    assert got == {(q, rank, x, s if -(1 << 63) <= s < 1 << 63 else None) for q, rank, x, s in brute(kept)}
    assert any(score is None for *_, score in got)


def test_digits_sort_like_numbers():
    numbers = sorted(sign * ((1 << bits) + more) for bits in (0, 1, 61, 62, 63, 124, 500) for more in (-1, 0, 1) for sign in (1, -1))
    assert sorted(numbers, key=digits) == numbers and all(abs(d) < 1 << 63 for n in numbers for d in digits(n))


def test_pivots_rule_candidates_out(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(-200, 200, (40, 16))
    vectors = (np.repeat(centres, 100, 0) + rng.integers(-9, 9, (4000, 16))).astype(float)
    pivots = nearest.far_apart(vectors[::4], nearest.PIVOTS)
    away = np.sqrt(((vectors[:, None] - pivots[None]) ** 2).sum(2))
    rows = pd.DataFrame({"vec_id": range(4000), "vector": list(vectors), "away": list(away)})
    scored, plain = [], nearest.products
    monkeypatch.setattr(nearest, "products", lambda some, *more: scored.append(len(some)) or plain(some, *more))
    found = nearest.best_of_block(rows[::50], rows, 5)
    assert sum(scored) < 0.5 * 80 * 4000
    scores = vectors[::50] @ vectors.T
    scores[np.arange(80), np.arange(0, 4000, 50)] = -np.inf
    assert found["score"].tolist() == np.sort(scores, 1)[:, :-6:-1].ravel().tolist()
