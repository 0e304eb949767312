"""Exact top-k search by inner product with a pivot table.

Distances of every vector to a few pivots are computed once. By the triangle
inequality they bound the distance of any two vectors from below, and with the
vectors' lengths their inner product from above. A query meets the candidates of
a block in the order of these bounds and stops when the next bound is below its
k-th best score, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplens.llm.corpus import table
from shoplens.plans.workspace import saved

SCALE = 256
TOP = 5
QUERY_EVERY = 50
PIVOTS = 24
PIVOT_SAMPLE = 1000
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
FIRST_LOOK = 64
EXACT_DOUBLE = 2.0**53
DIGIT = (1 << 62) - 1


def far_apart(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` rows of a sample, each the farthest from those before it."""
    chosen = sample[:1]
    far = np.full(len(sample), np.inf)
    while len(chosen) < min(n, len(sample)):
        with np.errstate(over="ignore"):
            far = np.minimum(far, ((sample - chosen[-1]) ** 2).sum(1))
        if far.max() == 0:
            break
        chosen = np.vstack([chosen, sample[far.argmax()]])
    return chosen


def _distance_task(batches: Iterator[pd.DataFrame], pivots: dict[int, np.ndarray]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for size, own in rows.groupby("size"):
            vectors = np.stack(own["vector"].to_numpy())
            at = pivots[size]
            away = np.sqrt(np.maximum(((vectors[:, None, :] - at[None, :, :]) ** 2).sum(2), 0)) if len(own) < 64 else np.stack(
                [np.sqrt(((vectors - p) ** 2).sum(1)) for p in at], 1)
            yield own.assign(away=list(away))


def products(vectors: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of whole-number vectors, none of whose entries is beyond ``largest``."""
    if largest * np.abs(query).max(initial=0) * len(query) < EXACT_DOUBLE:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([sum(int(a) * b for a, b in zip(v, whole)) for v in vectors], object)


def digits(score: int) -> list[int]:
    """A list of 64-bit numbers that sorts like the score, however large it is."""
    sign, rest, out = -1 if score < 0 else 1, abs(score), []
    while rest:
        out.append(sign * (rest & DIGIT))
        rest >>= DIGIT.bit_length()
    return [sign * len(out), *reversed(out)]


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of one block for each query of another."""
    out = []
    if len(queries) and len(rows):
        vectors, away, ids = np.stack(rows["vector"].to_numpy()), np.stack(rows["away"].to_numpy()).T.copy(), rows["vec_id"].to_numpy()
        with np.errstate(over="ignore", invalid="ignore"):
            lengths, largest = (vectors**2).sum(1), np.abs(vectors).max(1, initial=0)
            for query_id, query, own_away in zip(queries["vec_id"], queries["vector"], queries["away"]):
                nearest = np.zeros(len(rows))
                for to_rows, to_query in zip(away, own_away):
                    np.maximum(nearest, np.abs(to_rows - to_query), out=nearest)
                most = (lengths + (query**2).sum() - (nearest * (1 - 1e-9)) ** 2) / 2 * (1 + 1e-9) + 1
                # Beyond the range of doubles nothing is known.
                most[~np.isfinite(most)] = np.inf
                most[ids == query_id] = -np.inf
                order = np.argsort(-most)
                at, size, best = 0, FIRST_LOOK, []
                while at < len(order) and most[order[at]] > -np.inf and (len(best) < k or float(most[order[at]]) >= -best[k - 1][0]):
                    look = order[at : at + size]
                    look = look[most[look] > -np.inf]
                    scores = products(vectors[look], query, largest[look].max(initial=0))
                    high = scores >= np.sort(scores)[-k:][0]
                    best = sorted([*best, *zip((-score for score in scores[high].tolist()), ids[look[high]].tolist())])[:k]
                    at, size = at + size, size * 2
                out += [(query_id, other, -score if -(1 << 63) < score <= 1 << 63 else None, digits(-score)) for score, other in best]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score", "digits"], dtype=object)


def top_products(vectors: DataFrame, k: int = TOP, query_every: int = QUERY_EVERY, scale: int = SCALE) -> DataFrame:
    """The k rows with the highest inner product for every ``query_every``-th row.

    vectors: ``vec_id`` and ``embedding``; other columns are left out. Components
    become the whole numbers floor(scale * x). Queries are the rows whose id is
    divisible by ``query_every``; a row is no candidate of its own id. Ties go to
    the smaller id; rows that repeat an id and vector count once. Vectors that are
    NULL or hold a NULL or non-finite component take no part, nor do rows without
    an id; vectors of different lengths don't meet. Fewer candidates than k give
    fewer rows. Scores beyond 64 bits rank as they should and are returned as NULL;
    components that leave the range of doubles when scaled count as not finite.

    Queries and candidates meet block by block: the rows sent are the table times
    the blocks of queries, and no task holds more than one block of either.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < float("inf")))
    # Doubles of this size are whole already, and may not fit the result of floor.
    floored = lambda x: F.when(F.abs(x) < EXACT_DOUBLE, F.floor(x).cast("double")).otherwise(x)
    whole = saved(vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: floored(x * scale)).alias("vector"), F.size("embedding").alias("size")
    ).distinct(), "nearest")
    pivots, counts = {}, {r["size"]: r["n"] for r in whole.groupBy("size").agg(F.count("*").alias("n")).collect()}
    for size in counts:
        sample = whole.where(F.col("size") == size).orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).collect()
        pivots[size] = far_apart(np.array([r.vector for r in sample], float).reshape(len(sample), size), PIVOTS)
    rows = saved(whole.mapInPandas(
        lambda batches: _distance_task(batches, pivots), "vec_id bigint, vector array<double>, size int, away array<double>"
    ), "nearest")

    total = sum(counts.values())
    query_blocks = math.ceil(total / query_every / QUERY_BLOCK) or 1
    row_blocks = math.ceil(total / CANDIDATE_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where(F.col("vec_id") % query_every == 0).withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
    met = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    keys = ["size", "query_block", "row_block"]
    found = asked.groupBy(keys).cogroup(met.groupBy(keys)).applyInPandas(
        lambda queries, candidates: best_of_block(queries, candidates, k), "query_id bigint, vec_id bigint, score bigint, digits array<bigint>"
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("digits"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings most like each query embedding."""
    return top_products(table(spark, tables_dir, "embeddings"))
