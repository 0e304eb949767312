"""Near-duplicate groups of documents by MinHash with tensored tables.

Two small collections of half keys, each made of a few minhashes, give a table
for every pair of one key from either: m + m half keys stand for m * m tables, so
the minhashes to compute grow with the square root of the tables.

Documents with equal shingle sets form one class first. Classes that meet in a
table are compared on their full sets: first each with one other of the table,
which joins most of a group without listing its pairs; then only classes that are
still in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import documents
from shoplens.llm.shingles import MIX, scrambled, shingle_sets
from shoplens.operators.components import components
from shoplens.plans.workspace import saved

HALF_KEYS = 16
HASHES_EACH = 2
STAR_ROUNDS = 2
LIKENESS = 75
TEXTS_AT_ONCE = 256
KEY_BLOCK = 2048

SEEDS = scrambled(np.arange(1, 2 * HALF_KEYS * HASHES_EACH + 1, dtype=np.uint64) * MIX)


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The half keys of a set: the first HALF_KEYS of one collection, then those of the other.

    At a similarity of 0.75 a pair misses every table about 4 times in a million.
    """
    least = np.array([((shingles ^ seed) * MIX).min() for seed in SEEDS])
    keys = np.zeros(2 * HALF_KEYS, np.uint64)
    for part in least.reshape(-1, HASHES_EACH).T:
        keys = scrambled(keys * MIX + part)
    return scrambled(keys + np.arange(2 * HALF_KEYS, dtype=np.uint64))


def _sketch_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            sets = shingle_sets(batch.column(1).to_pylist())
            signed = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
            keys = [half_keys(s).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                signed([s.sum() for s in sets]),
                signed([scrambled(s).sum() for s in sets]),
                pa.array([k if k is None else k[:HALF_KEYS] for k in keys], pa.list_(pa.int64())),
                pa.array([k if k is None else k[HALF_KEYS:] for k in keys], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "sum_a", "sum_b", "a", "b"])


def _set_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])


def _meeting(classes: DataFrame) -> DataFrame:
    """Classes that share a half key of each collection with another class; only those keys are kept."""
    halves = classes.select("id", F.lit(True).alias("is_a"), F.explode("a").alias("key")).union(
        classes.select("id", F.lit(False), F.explode("b"))
    )
    shared = halves.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return halves.join(shared, "key").groupBy("id").agg(
        F.collect_list(F.when(F.col("is_a"), F.col("key"))).alias("a"),
        F.collect_list(F.when(~F.col("is_a"), F.col("key"))).alias("b"),
    ).where((F.size("a") > 0) & (F.size("b") > 0))


def _labelled(meeting: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add each class's group so far; a class without links is its own."""
    if groups is None:
        return meeting.withColumn("part", F.col("id"))
    return meeting.join(groups, meeting.id == groups.node, "left").select(
        "id", "a", "b", F.coalesce("component", "id").alias("part")
    )


def _star_pairs(labelled: DataFrame, turn: int) -> DataFrame:
    """In every table, pair one class with those of other groups."""
    rows = labelled.select("id", "part", "b", F.explode("a").alias("a")).select("id", "part", "a", F.explode("b").alias("b"))
    hubs = rows.groupBy("a", "b").agg(
        F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id", "part")).alias("hub"), F.min("part").alias("low"), F.max("part").alias("high")
    ).where("low != high").select("a", "b", "hub.id", "hub.part").toDF("a", "b", "hub", "hub_part")
    return rows.join(hubs, ["a", "b"]).where("part != hub_part").select(
        F.least("id", "hub").alias("x"), F.greatest("id", "hub").alias("y")
    ).distinct()


def spanning_links(strays: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Links between classes that share a key and are in different groups, as many as it takes to join the groups.

    Shared shingles are counted through the sorted shingles of a key's members.
    """
    joined: dict[int, int] = {}

    def group(part: int) -> int:
        while part in joined:
            part = joined[part]
        return part

    found = []
    of_key = dict(list(members.groupby("key")))
    for key, own in strays.groupby("key"):
        if key not in of_key:
            continue
        ids, parts, sets = (of_key[key][c].to_numpy() for c in ("id", "part", "shingles"))
        sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        shingles, rows = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
        for one, part, mine in zip(own["id"], own["part"], own["shingles"]):
            first, last = np.searchsorted(shingles, mine), np.searchsorted(shingles, mine, "right")
            counts = last - first
            ends = np.cumsum(counts)
            shared = np.bincount(rows[np.repeat(last - ends, counts) + np.arange(ends[-1])], minlength=len(sets))
            for k in np.flatnonzero(100 * shared >= LIKENESS * (len(mine) + sizes - shared)).tolist():
                a, b = group(part), group(parts[k])
                if a != b:
                    joined[a] = b
                    found.append((min(one, ids[k]), max(one, ids[k])))
    return pd.DataFrame(found, columns=["x", "y"])


def _remaining_links(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among the classes that share a half key and are still in different groups.

    At most one side of such a link is in the largest group of its key, so only
    the other classes, the strays, look for links. Keys are worked off in batches,
    and a key with many classes in blocks; no pairs are listed, only links.
    """
    rows = labelled.select("id", "part", F.explode("a").alias("key"))
    largest = rows.groupBy("key", "part").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "part")).alias("top"), F.count("*").alias("parts"), F.sum("n").alias("n")
    ).where("parts > 1").select("key", "n", F.col("top.part").alias("main"))
    mixed = saved(rows.join(largest, "key"), "near-duplicates")
    blocks = F.ceil(F.col("n") / KEY_BLOCK).cast("int")
    batches = mixed.count() // KEY_BLOCK + 1
    mixed = mixed.join(sets, "id").withColumn("batch", F.when(F.col("n") > KEY_BLOCK, F.col("key")).otherwise(F.pmod("key", F.lit(batches))))
    own, every = F.pmod(F.xxhash64("id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    strays = mixed.where("part != main").withColumn("of_strays", own).withColumn("of_members", every)
    members = mixed.withColumn("of_members", own).withColumn("of_strays", every)
    members = members.toDF(*members.columns)
    keys = ["batch", "of_strays", "of_members"]
    return strays.groupBy(keys).cogroup(members.groupBy(keys)).applyInPandas(spanning_links, "x bigint, y bigint")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are alike enough."""
    x, y = sets.toDF("x", "of_x"), sets.toDF("y", "of_y")
    shared = F.size(F.array_intersect("of_x", "of_y"))
    return pairs.join(y, "y").join(x, "x").where(
        100 * shared >= LIKENESS * (F.size("of_x") + F.size("of_y") - shared)
    ).select("x", "y")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose word shingles overlap by 75 % or more, directly or through others.

    docs: ``doc_id`` and ``text``. Returns for every row doc_id, n_shingles,
    component_id (the smallest doc_id of its group) and kept (whether it is that
    document). Texts without words, NULL ones too, are alone in their group.
    Rows that repeat an id and its text get equal results; a row without an id
    belongs to the group of its text. Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sketches = saved(docs.mapInArrow(
        _sketch_task, "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, a array<bigint>, b array<bigint>"
    ), "near-duplicates")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = saved(sketches.where("n_shingles > 0").groupBy(same).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("a").alias("a"), F.first("b").alias("b")
    ), "near-duplicates")
    meeting = saved(_meeting(classes.where("id is not null")), "near-duplicates")
    sets = saved(
        docs.join(meeting.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").mapInArrow(_set_task, "id bigint, shingles array<bigint>")
        .dropDuplicates(["id"]), "near-duplicates")

    links = groups = None
    for turn in range(STAR_ROUNDS + 1):
        labelled = _labelled(meeting, groups)
        last = turn == STAR_ROUNDS
        found = saved(_remaining_links(labelled, sets) if last else _linked(_star_pairs(labelled, turn), sets), "near-duplicates")
        links = found if links is None else links.union(found)
        groups = components(links)

    copied = classes.where("copies > 1").select(*same, "id")
    known = sketches.select("doc_id", *same).join(copied, same, "left").withColumn("id", F.coalesce("id", "doc_id"))
    return known.join(groups, known.id == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_duplicates(documents(spark, tables_dir))
