"""Fingerprints and groups equal those of comparing every pair."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from shoplens.llm.corpus import salted, salts_present, spread_join
from shoplens.llm.simhash import covering_masks, fingerprint_groups, simhash_groups


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    prints = np.array(sorted(set(prints)), np.uint64)
    label = np.arange(len(prints))
    for k in range(len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[k]) <= radius)
        found = np.unique(label[near])
        label[np.isin(label, found)] = found[0]
    return dict(zip(prints.tolist(), label.tolist()))


def brute(rows):
    prints = [fingerprint(t) for _, t in rows]
    group = components(prints, 4)
    least = {}
    for (doc_id, _), p in zip(rows, prints):
        least[group[p]] = min(doc_id, least.get(group[p], doc_id))
    return {(d, f"{p:016x}", least[group[p]]) for (d, _), p in zip(rows, prints)}


def test_masks_avoid_any_few_bits():
    for radius in (0, 1, 2, 3):
        masks = covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        assert all(any(not m & sum(1 << b for b in bits) for m in masks) for bits in combinations(range(64), radius))
    rng, masks = random.Random(1), covering_masks(4)
    assert all(any(not m & bits for m in masks) for bits in (sum(1 << b for b in rng.sample(range(64), 4)) for _ in range(20_000)))


def test_whole_small_corpora(spark, odd, sf001):
    for folder in (odd, sf001):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        got = [tuple(r) for r in simhash_groups(docs).collect()]
        assert len(got) == len(rows) and set(got) == brute(rows)


def test_crowded_and_chained_fingerprints(spark):
    rng = random.Random(7)
    prints = {0, 1, 2**64 - 1}
    for steps, bits in ((3000, 9), (300, 64)):
        here = rng.getrandbits(64)
        places = rng.sample(range(64), bits)
        for _ in range(steps):
            for b in rng.sample(places, rng.choice([1, 4, 5, 6])):
                here ^= 1 << b
            prints.add(here)
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    for radius in (1, 4):
        got = fingerprint_groups(spark.createDataFrame(signed, "print long"), radius).collect()
        want = components(prints, radius)
        pairs = {(r.part, want[r.print % 2**64]) for r in got}
        assert len(got) == len(prints) and len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(set(want.values()))


def test_odd_rows(spark):
    rows = [(None, "a b c"), (5, "A b\tc "), (5, "a b c"), (None, None), (9, ""), (7, " \n"), (3, "x"), (8, "y " * 300_000), (2, "y " * 299_999)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit(1)).withColumn("part", F.lit("x"))
    got = sorted(((r.doc_id or -1, r.component_id, r.fingerprint) for r in simhash_groups(docs).collect()))
    assert [r[:2] for r in got] == [(-1, 5), (-1, 7), (2, 2), (3, 3), (5, 5), (5, 5), (7, 7), (8, 2), (9, 7)]
    assert [r[2] for r in got if r[1] == 7] == ["0" * 16] * 3
    assert simhash_groups(docs.limit(0)).collect() == []


def test_repeated_rows_are_not_copied_to_all_tasks(spark):
    rows = salted(spark.range(200).select("id", (F.col("id") % 3).alias("key")), "id")
    facts = rows.groupBy("key").agg(F.count("*").alias("n"), salts_present())
    joined = spread_join(rows, facts, ["key"])
    assert sorted((r.id, r.n) for r in joined.collect()) == [(i, 67 if i % 3 < 2 else 66) for i in range(200)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
