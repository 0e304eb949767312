"""Shards hold all rows, near-equal bytes and gapless places."""

import random
import zlib
from collections import defaultdict

from shoplens.llm.sharding import SHARDS, assign_shards, load_map, rebalanced


def test_whole_small_corpus(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    path = f"{scratch}/map"
    rows = assign_shards(docs, map_path=path).collect()
    raw = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert len(rows) == len(raw)
    sizes, places = defaultdict(int), defaultdict(list)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(raw[r.doc_id]) + 8, zlib.crc32(raw[r.doc_id]))
        sizes[r.shard] += r.size
        places[r.shard].append(r.place)
    assert set(sizes) == set(range(SHARDS))
    assert max(sizes.values()) - min(sizes.values()) < 100
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    latest = load_map(spark, path)
    assert all(latest[r.virtual_slot] == r.shard for r in rows)
    assert load_map(spark, path, 1) == [s % SHARDS for s in range(4096)]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "é"), (1, "é")], "doc_id long, text string")
    assert sorted(r.size for r in assign_shards(docs, 3).collect()) == [8, 8, 10, 10]
    assert assign_shards(docs.limit(0), 3).collect() == []


def test_rebalancing_moves_little():
    rng = random.Random(2)
    loads = [rng.randrange(900, 1100) for _ in range(4096)]
    even = rebalanced([s % 24 for s in range(4096)], loads, 24)
    loads[7] += 5000
    again = rebalanced(even, loads, 24)
    totals = [sum(x for x, s in zip(loads, again) if s == k) for k in range(24)]
    assert max(totals) - min(totals) < 10
    assert sum(a != b for a, b in zip(even, again)) < 400
