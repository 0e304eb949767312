"""Exactly-once outputs for ``foreachBatch`` streams.

Spark replays a micro-batch after a failure with the same batch id, so a
batch's writes must become visible all at once or not at all. Every write of
a batch goes to ``<output>/batch=<id>/attempt=<uuid>`` and the batch is
committed by one marker written last. Readers see committed attempts only:
a replayed batch whose marker exists is skipped, and the files of an attempt
that died before its marker are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.files import add_marker, markers


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def _commits(self) -> list[tuple[int, str]]:
        """Committed batches with their attempts, one marker file each."""
        names = [name.split(".") for name in markers(self.spark, f"{self.root}/_commits")]
        return [(int(batch), attempt) for batch, attempt in names]

    def is_committed(self, batch_id: int) -> bool:
        return any(batch == batch_id for batch, _ in self._commits())

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def write(self, name: str, df: DataFrame, batch_id: int, attempt: str) -> None:
        df.write.mode("append").parquet(f"{self.root}/{name}/batch={batch_id}/attempt={attempt}")

    def commit(self, batch_id: int, attempt: str) -> None:
        add_marker(self.spark, f"{self.root}/_commits", f"{batch_id}.{attempt}")

    def commits(self) -> DataFrame | None:
        done = self._commits()
        return self.spark.createDataFrame(done, "batch long, attempt string") if done else None

    def appended(self, name: str, schema: str) -> DataFrame:
        """Every committed row of an append-only output."""
        path = f"{self.root}/{name}"
        commits = self.commits()
        if commits is None or not self.exists(path):
            return self.spark.createDataFrame([], schema)
        data = self.spark.read.schema(f"{schema}, batch bigint, attempt string").parquet(path)
        # One row per committed batch: a small table.
        return data.join(F.broadcast(commits), ["batch", "attempt"], "left_semi").select(
            T.StructType.fromDDL(schema).names)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run a ``foreachBatch`` stream until its input is exhausted, then stop it."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
