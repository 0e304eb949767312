"""Readers and small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_BYTES = 1 << 22
SALTS = 64

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: one row per document with its text, declared language and source."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1, most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``most`` bytes of text, or a single row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
            yield batch.slice(at, end - at)
            at = end


def salted(rows: DataFrame, *by: str) -> DataFrame:
    """Add a ``salt`` that deals the rows of any key evenly over ``SALTS`` shares."""
    return rows.withColumn("salt", F.pmod(F.xxhash64(*by), F.lit(SALTS)).cast("int"))


def salts_present() -> Column:
    """Aggregate for :func:`spread_join`: which salts a key's rows have."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def spread_join(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``facts``, one row per key, to salted rows of which one key may hold a large part.

    Rows of a key are dealt over tasks by their salt; a fact is copied only to the
    salts that its key's rows have, as :func:`salts_present` listed them. Either side
    may have many more rows than the file it was made from, which Spark goes by when
    it picks a side to copy to all tasks. So both are always shuffled.
    """
    own = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit("salts", s) == 1)
    return rows.join(facts.withColumn("salt", F.explode(own)).drop("salts").hint("merge"), [*keys, "salt"]).drop("salt")
