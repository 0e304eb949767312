"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors form a tall matrix X that stays distributed. Each step sends
one direction v to the rows, which return Xv and the transposed product of X with
it, summed. All steps together turn X into a small matrix with two diagonals whose
singular values and vectors are those of X. Both bases are kept orthogonal to all
earlier vectors; the long ones are never stored, since each is X times a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import table
from shoplens.plans.workspace import saved

SCALE = 256
COMPONENTS = 4
BLOCK_VALUES = 1 << 19
NEGLIGIBLE = 1e-12
RESULT = "vec_id bigint, n bigint, deviation bigint, whitened array<double>"


def _matrices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Cut a batch of equally long vectors into pieces of bounded size."""
    rows = max(1, BLOCK_VALUES // size)
    for at in range(0, len(batch), rows):
        piece = batch.slice(at, rows)
        yield piece, piece.column(column).flatten().to_numpy().reshape(-1, size)


def _pack_task(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [x.astype(float).tobytes() for _, x in _matrices(batch, 0, size)]
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["block"])


def _product_task(batches: Iterator[pa.RecordBatch], mean: np.ndarray, directions: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(directions.shape[1] + len(mean) + 1)
    for batch in batches:
        for block in batch.column(0):
            x = np.frombuffer(block.as_buffer()).reshape(-1, len(mean)) - mean
            along = x @ directions
            total += np.concatenate([along.T @ along[:, -1], x.T @ along[:, -1], [(x * x).sum()]])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])


def products(blocks: DataFrame, mean: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """For w = X times the last direction: its products with X times each direction and with X, and the squared size of X."""
    sums = blocks.mapInArrow(lambda batches: _product_task(batches, mean, directions), "at bigint, value double").groupBy("at").agg(F.sum("value"))
    values = np.array([value for _, value in sorted(map(tuple, sums.collect()))])
    return values[: directions.shape[1]], values[directions.shape[1] : -1], values[-1]


def bidiagonalised(blocks: DataFrame, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Singular values of the centred rows, falling, with their directions as rows, and the squared size of all rows.

    One pass over the rows for each dimension. A direction that ends the sequence
    early, as equal singular values do, is followed by a new one orthogonal to all before.
    """
    size = len(mean)
    rng = np.random.default_rng(size)
    shorts, images, basis = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    two_diagonals = np.zeros((size, size))

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - basis @ (basis.T @ v)
        return v

    off = 0.0
    v = rng.standard_normal(size)
    for step in range(size):
        v = v / np.linalg.norm(v)
        basis = np.column_stack([basis, v])
        short = v - off * shorts[:, -1] if step else v
        along, image, everything = products(blocks, mean, np.column_stack([shorts, short]))
        overlap, length = along[:-1], np.sqrt(max(along[-1] - along[:-1] @ along[:-1], 0))
        tiny = np.sqrt(everything) * NEGLIGIBLE
        if length > tiny:
            shorts = np.column_stack([shorts, (short - shorts @ overlap) / length])
            images = np.column_stack([images, (image - images @ overlap) / length])
        else:
            length = 0.0
            shorts, images = (np.column_stack([m, np.zeros(size)]) for m in (shorts, images))
        two_diagonals[step, step] = length
        if step + 1 < size:
            v = orthogonal(images[:, -1] - length * v)
            off = np.linalg.norm(v)
            if off <= tiny:
                v, off = orthogonal(rng.standard_normal(size)), 0.0
            two_diagonals[step, step + 1] = off
    _, values, right = np.linalg.svd(two_diagonals)
    return values, right @ basis.T, everything


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sums of (n * x - sum)^2 over the dimensions; None beyond 64 bits."""
    most = n * max(int(x.max()), -int(x.min())) + max(map(abs, sums))
    if most * most * len(sums) < 1 << 63:
        return ((n * x - np.array(sums)) ** 2).sum(1).tolist()
    exact = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist()]
    return [e if e < 1 << 63 else None for e in exact]


def _project_task(batches: Iterator[pa.RecordBatch], n: int, sums: list[int], directions: np.ndarray) -> Iterator[pa.RecordBatch]:
    mean = np.array([s / n for s in sums])
    for batch in batches:
        for piece, x in _matrices(batch, 1, len(sums)):
            yield pa.RecordBatch.from_arrays([
                piece.column(0), pa.array([n] * len(piece), pa.int64()), pa.array(deviations(x, n, sums), pa.int64()),
                pa.array(list((x - mean) @ directions), pa.list_(pa.float64())),
            ], names=["vec_id", "n", "deviation", "whitened"])


def _whitened_size(rows: DataFrame, size: int, components: int) -> DataFrame | None:
    """Whiten the vectors of one length; None where they don't spread."""
    vectors = saved(rows.select("x").distinct(), "whitening")
    exact = vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.count("*"), F.sum(F.col("x").cast("decimal(20,0)")))
    counted = sorted(map(tuple, exact.collect()))
    n, sums = counted[0][1], [int(s) for _, _, s in counted]
    blocks = saved(vectors.mapInArrow(lambda batches: _pack_task(batches, size), "block binary"), "whitening")
    values, directions, everything = bidiagonalised(blocks, np.array([s / n for s in sums]))
    kept = [k for k in range(min(components, size)) if values[k] ** 2 > NEGLIGIBLE * everything]
    if not kept:
        return None
    scaled = (directions[kept] / (values[kept, None] / np.sqrt(n))).T
    project = lambda df: df.mapInArrow(lambda batches: _project_task(batches, n, sums, scaled), RESULT)

    one = lambda k: F.col("whitened")[k]
    pairs = [(a, b) for a in kept for b in kept if a <= b]
    found = project(vectors.select(F.lit(0).cast("bigint").alias("vec_id"), "x")).agg(*[F.covar_pop(one(a), one(b)) for a, b in pairs]).first()
    error = max(abs(c - (a == b)) for c, (a, b) in zip(found, pairs))
    explained = F.array(*[F.lit(float(values[k] ** 2 / everything)) for k in kept])
    return project(rows.select("vec_id", "x")).select("vec_id", "n", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Principal components of embeddings, scaled to unit variance and free of correlation.

    vectors: ``vec_id`` and ``embedding``; other columns are left out. Entries
    become the whole numbers floor(scale * entry). Means and components are those of
    the distinct vectors, so copies have no weight; every row is projected.

    Returns for each row and component, numbered from 1 by falling variance: vec_id,
    component, n (distinct vectors), deviation (squared distance of n times the
    vector from the sum of all; NULL beyond 64 bits), whitened, explained (share of
    the total variance) and identity_error (how far the components' covariance is
    from the identity). Rows whose vector is NULL, empty or holds a NULL or
    non-finite entry take no part. Vectors of different lengths are fitted apart.
    Components without variance are left out, so equal vectors alone give no rows.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        finite & (F.size("embedding") > 0)
    ).select("vec_id", F.transform("embedding", lambda c: F.floor(c * scale)).alias("x"))
    sizes = [size for size, in rows.select(F.size("x")).distinct().collect()]
    parts = [_whitened_size(rows.where(F.size("x") == size), size, components) for size in sizes]
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return reduce(DataFrame.union, [p for p in parts if p is not None] or [vectors.sparkSession.createDataFrame([], schema)])


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened components of every embedding."""
    return whiten(table(spark, tables_dir, "embeddings"))
