"""Shards of near-equal size through fixed virtual slots.

A document's slot follows from a hash of its id and never changes. A small
versioned table maps slots to shards; rebalancing edits that table and moves only
the documents of the slots it names.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplens.llm.corpus import documents
from shoplens.plans.workspace import run_dir, saved

SLOTS = 4096
SHARDS = 24
ROW_OVERHEAD = 8


def slot_of(column: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(slots)).cast("int")


def rebalanced(shard_of: list[int], loads: list[int], shards: int) -> list[int]:
    """Edit a slot-to-shard map until no move or exchange of slots evens out the fullest and emptiest shard.

    shard_of and loads have an entry for every slot; only that many numbers are
    handled here, however large the data.
    """
    shard_of = list(shard_of)
    held: list[set[int]] = [set() for _ in range(shards)]
    totals = [0] * shards
    for slot, shard in enumerate(shard_of):
        if loads[slot]:
            held[shard].add(slot)
            totals[shard] += loads[slot]
    while True:
        full, empty = totals.index(max(totals)), totals.index(min(totals))
        gap = totals[full] - totals[empty]
        given = sorted((loads[s], s) for s in held[full])
        taken = sorted([(0, -1), *((loads[s], s) for s in held[empty])])
        best, k = None, 0
        for size, slot in given:
            while k + 1 < len(taken) and size - taken[k][0] > gap / 2:
                k += 1
            for back, other in taken[max(k - 1, 0) : k + 1]:
                if 0 < size - back < gap:
                    best = min(best or (gap,), (abs(gap - 2 * (size - back)), size - back, slot, other))
        if best is None:
            return shard_of
        _, moved, slot, other = best
        held[full].remove(slot)
        held[empty].add(slot)
        shard_of[slot] = empty
        if other >= 0:
            held[empty].remove(other)
            held[full].add(other)
            shard_of[other] = full
        totals[full] -= moved
        totals[empty] += moved


def _looked_up(values: list[int], kind: str, slot: Column) -> Column:
    return F.get(F.from_json(F.lit(json.dumps(values)), f"array<{kind}>"), slot)


def save_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Append a version of the slot-to-shard map to the table at ``path``."""
    spark.range(len(shard_of)).select(
        F.lit(version).alias("version"), F.col("id").cast("int").alias("slot"),
        _looked_up(shard_of, "int", F.col("id").cast("int")).alias("shard"),
    ).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> list[int]:
    """A version of the map, the latest by default."""
    table = spark.read.parquet(path)
    chosen = version if version is not None else table.agg(F.max("version")).first()[0]
    return [r.shard for r in table.where(F.col("version") == chosen).orderBy("slot").collect()]


def assign_shards(docs: DataFrame, shards: int = SHARDS, map_path: str | None = None) -> DataFrame:
    """Place every document in one of ``shards`` shards that hold near-equal numbers of bytes.

    docs: ``doc_id`` and ``text``; other columns are left out. A document counts
    with its text's UTF-8 bytes (a NULL text has none) and a fixed overhead.
    Returns its size, checksum, virtual slot, shard and its place in the shard,
    counted from 0 without gaps. Rows that repeat an id share a slot. The map's
    versions are kept at ``map_path`` (a new folder of the shared checkpoint
    folder by default): the first deals slots out in turn, each later one edits
    the one before.
    """
    spark = docs.sparkSession
    path = map_path or run_dir(spark, "slot-map")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = saved(docs.select(
        F.col("doc_id").cast("bigint"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of("doc_id").alias("virtual_slot"),
    ), "shards")
    loads, counts = [0] * SLOTS, [0] * SLOTS
    for r in sized.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        loads[r.virtual_slot], counts[r.virtual_slot] = r.size, r.n
    save_map(spark, path, 1, [slot % shards for slot in range(SLOTS)])
    shard_of = rebalanced(load_map(spark, path), loads, shards)
    save_map(spark, path, 2, shard_of)

    before, filled = [0] * SLOTS, [0] * shards
    for slot, shard in enumerate(shard_of):
        before[slot] = filled[shard]
        filled[shard] += counts[slot]
    slot = F.col("virtual_slot")
    inside = F.row_number().over(W.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return sized.select(
        "doc_id", "size", "text_crc32", _looked_up(shard_of, "int", slot).alias("shard"),
        (_looked_up(before, "bigint", slot) + inside).alias("place"), "virtual_slot",
    )


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of the whole corpus by bytes."""
    return assign_shards(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
