"""Near-duplicate groups by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits. Every table looks at the bits under one mask, and the
masks are built so that whichever few bits two fingerprints differ in, some mask
avoids them all. No pair within the radius is missed.

Fingerprints that also agree under the next mask are linked first, each with the
least of them; that joins most of a group in one pass. In the tables themselves,
only fingerprints that are still in different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from shoplens.llm.corpus import documents, salted, salts_present, spread_join, text_slices
from shoplens.operators.components import components
from shoplens.plans.workspace import saved

WORDS = 4
SEED = 42
BITS = 64
RADIUS = 4
HASHES_AT_ONCE = 1 << 16
BLOCK = 4096


def fingerprint(text: bytes) -> int:
    """Bit by bit the majority of the text's shingle hashes, as a signed number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = [e - 1 for e in ends[WORDS - 1 :]] or [len(joined)]
    ones, starts = np.zeros(BITS, np.int64), [0, *ends]
    for at in range(0, len(last), HASHES_AT_ONCE):
        some = last[at : at + HASHES_AT_ONCE]
        hashes = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in zip(starts[at:], some)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big", signed=True)


def _fingerprint_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        prints = [fingerprint(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "print"])


def covering_masks(radius: int) -> list[int]:
    """Masks of which one avoids any ``radius`` bits.

    Every bit has a nonzero vector of radius + 1 binary digits, every mask another,
    and a mask holds the bits whose vector has an odd product with its own. Any
    ``radius`` vectors leave one that is orthogonal to them all.
    """
    masks = range(1, 2 << radius)
    return [sum(1 << bit for bit in range(BITS) if (mask & (bit % len(masks) + 1)).bit_count() % 2) for mask in masks]


def in_tables(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint once for every mask, with its bits under the mask as key."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.col("print").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])
    return prints.select("*", F.posexplode(keys).alias("table", "key"))


def near(one: Column, other: Column, radius: int) -> Column:
    return F.bit_count(one.bitwiseXOR(other)) <= radius


def _regrouped(parts: DataFrame, links: DataFrame) -> DataFrame:
    """Put fingerprints of linked parts into one part."""
    groups = components(links)
    return saved(parts.join(groups, parts.part == groups.node, "left").select("print", F.coalesce("component", "part").alias("part")), "simhash")


def fingerprint_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Group distinct fingerprints that differ in at most ``radius`` bits, directly or through others.

    prints: one column ``print``. Returns print and part, equal for a whole group.
    """
    masks, keys = covering_masks(radius), ["table", "key"]
    # Two masks together leave few bits free, which bounds the fingerprints of a key whatever the data.
    finer = [one | other for one, other in zip(masks, masks[1:] + masks[:1])]
    least = F.first("print").over(W.partitionBy(*keys).orderBy("print"))
    stars = in_tables(prints, finer).withColumn("hub", least).where(
        (F.col("print") != F.col("hub")) & near(F.col("print"), F.col("hub"), radius)
    ).select("print", "hub").distinct()
    parts = _regrouped(prints.select("print", F.col("print").alias("part")), stars)

    rows = salted(in_tables(parts, masks), "print")
    sizes = rows.groupBy(*keys, "part").agg(F.count("*").alias("n"), salts_present()).groupBy(keys).agg(
        F.max_by("part", "n").alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts"), F.bit_or("salts").alias("salts")
    ).where("parts > 1")
    mixed = saved(spread_join(rows, sizes, keys), "simhash")
    # Of two parts that meet, one at most is the largest of its key, so only the others look for links.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own, every = F.pmod(F.xxhash64("print"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    strays = mixed.where("part != main").select(*keys, "print", "part", own.alias("of_strays"), every.alias("of_members"))
    members = mixed.select(*keys, F.col("print").alias("other"), F.col("part").alias("other_part"), own.alias("of_members"), every.alias("of_strays"))
    # Members are repeated for every block of strays: far too many rows to copy to all tasks, however small the file.
    links = strays.join(members.hint("merge"), [*keys, "of_strays", "of_members"]).where(
        (F.col("part") != F.col("other_part")) & near(F.col("print"), F.col("other"), radius)
    ).select("part", "other_part").distinct()
    return _regrouped(parts, links)


def simhash_groups(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or through others.

    docs: ``doc_id`` and ``text``; other columns are left out. A fingerprint is made
    of all the text's shingles of four words, repeats included, without regard to
    the case of A to Z. Returns for every row doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id of its group. Texts without words,
    NULL ones too, have the fingerprint zero and are grouped like any other. Rows
    that repeat give equal results; a row without an id joins the group of its text.
    """
    rows = saved(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _fingerprint_task, "doc_id bigint, print bigint"), "simhash")
    rows = salted(rows, "doc_id")
    classes = saved(rows.groupBy("print").agg(F.min("doc_id").alias("least"), salts_present()), "simhash")
    grouped = salted(classes.join(fingerprint_groups(classes.select("print")), "print"), "print")
    least = grouped.groupBy("part").agg(F.min("least").alias("component_id"), F.expr("bit_or(shiftleft(1L, salt))").alias("own_salts"))
    named = spread_join(grouped.withColumnRenamed("salts", "row_salts"), least.withColumnRenamed("own_salts", "salts"), ["part"])
    labels = named.select("print", "component_id", F.col("row_salts").alias("salts"))
    return spread_join(rows, labels, ["print"]).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), BITS // 4, "0").alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(documents(spark, tables_dir))
