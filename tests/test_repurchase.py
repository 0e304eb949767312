"""Repurchase scores: as good as ranking by activity, calibrated, and blind to the future."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators.repurchase import repurchase_scores
from shoplens.plans import reports
from shoplens.sources import tables

CUTOFF = "timestamp < timestamp_ntz'2024-10-01'"


def _auc(score, returned):
    values, places = np.unique(score, return_inverse=True)
    yes = np.bincount(places[returned], minlength=len(values))
    no = np.bincount(places[~returned], minlength=len(values))
    return ((np.cumsum(no) - no / 2) * yes).sum() / (yes.sum() * no.sum())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_scores_rank_and_are_calibrated(spark, data_root, folder):
    lines = reports._complete(spark, f"{data_root}/{folder}")
    scores = repurchase_scores(lines).toPandas()
    counts = lines.where(CUTOFF).groupBy("user_id").agg(F.count("*").alias("n")).toPandas()
    later = {r[0] for r in lines.where(f"NOT {CUTOFF} AND timestamp < timestamp_ntz'2025-01-01'").select("user_id").distinct().collect()}
    both = scores.merge(counts, on="user_id")
    assert len(both) == len(scores) == len(counts)
    returned = both["returned"].to_numpy(bool)
    assert (returned == both["user_id"].isin(later)).all()
    assert _auc(both["score"].to_numpy(), returned) >= _auc(both["n"].to_numpy(), returned) - 0.02
    share = returned.mean()
    assert ((both["score"] - returned) ** 2).mean() <= share * (1 - share) + 0.01


def test_later_lines_change_no_score(spark, data_root):
    lines = reports._complete(spark, f"{data_root}/odd")
    first = {r.user_id: r.score for r in repurchase_scores(lines).collect()}
    assert {r.user_id: r.score for r in repurchase_scores(lines.where(CUTOFF)).collect()} == pytest.approx(first)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], tables.ORDER_LINES_SCHEMA)
    assert repurchase_scores(empty).count() == 0
