"""Packed sequences hold every id of every document once, beside related documents."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.packing import Corpus, LexicalIndex, corpus_statistics, filling_order, pack, packed_corpus
from shoplens.llm.tokens import encoder


def check_pieces(spark, docs, window):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = [r.asDict() for r in pack(docs, window=window).collect()]
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    rows = docs.collect()
    for r in rows:
        own = sorted(by_doc[r.doc_id], key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert [p["start"] for p in own] == np.cumsum([0, *[p["length"] for p in own]])[:-1].tolist()
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    short = 0
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in own])
        assert [p["offset"] for p in own] == [0, *ends[:-1].tolist()]
        assert ends[-1] <= window
        short += ends[-1] < window
    assert len(by_doc) == len({r.doc_id for r in rows})
    assert short <= shards


def test_whole_small_corpus(spark, odd):
    check_pieces(spark, spark.read.parquet(f"{odd}/documents.parquet"), 2048)


def test_written_rows(spark):
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "one two three"), (4, "one two three"), (5, "x" * 5000), (6, "four " * 300), (7, "a<|endoftext|>b")],
        "doc_id long, text string").withColumn("ids", F.lit(0))
    check_pieces(spark, docs, 64)
    assert pack(docs.limit(0)).collect() == []


def statistics(ids):
    found = np.bincount(np.concatenate([np.unique(x) for x in ids]), minlength=1 << 16)
    worth = np.log((len(ids) - found + 0.5) / (found + 0.5))
    return Corpus(np.where(found > 1, worth, 0), float(np.mean([len(x) for x in ids])))


def test_statistics_cover_all_documents(spark):
    rng = np.random.default_rng(2)
    ids = [rng.integers(0, 300, rng.integers(1, 50)).astype(np.uint16) for _ in range(200)]
    got = corpus_statistics(spark.createDataFrame([(x.tobytes(),) for x in ids], "ids binary").repartition(7))
    assert np.allclose(got.worth, statistics(ids).worth) and np.isclose(got.mean_size, statistics(ids).mean_size)


def brute_scores(ids):
    """BM25 of every document for the terms of every other, straight from its formula."""
    n, sizes = len(ids), [len(x) for x in ids]
    bags = [dict(zip(*np.unique(x, return_counts=True))) for x in ids]
    found = {}
    for bag in bags:
        for t in bag:
            found[t] = found.get(t, 0) + 1
    worth = {t: max(np.log((n - f + 0.5) / (f + 0.5)), 0) if f > 1 else 0 for t, f in found.items()}
    mean = sum(sizes) / n
    score = lambda query, bag, size: sum(worth[t] * bag[t] * 2.2 / (bag[t] + 1.2 * (0.25 + 0.75 * size / mean)) for t in query if t in bag)
    return np.array([[score(q, bag, size) if q is not bag else 0 for bag, size in zip(bags, sizes)] for q in bags])


def test_index_scores_equal_the_formula():
    rng = np.random.default_rng(5)
    ids = [np.minimum(rng.integers(0, 90, rng.integers(1, 60)), rng.integers(0, 90)).astype(np.uint16) for _ in range(40)]
    index, want = LexicalIndex(ids, statistics(ids)), brute_scores(ids)
    for k in range(40):
        assert np.allclose(np.delete(index.scores(k), k), np.delete(want[k], k))


def test_neighbours_from_anywhere_share_windows(spark):
    """Documents of a topic lie in different files; most sequences hold one topic, and neighbours are near the best there are."""
    rng = np.random.default_rng(6)
    word = lambda topic: f"{'bcdfghjklmnpqrst'[topic % 16]}{'aeiou'[rng.integers(5)]}{'bcdfghjklmnpqrst'[topic // 16]}{'aeiou'[rng.integers(5)]}"
    rows = [(k, " ".join(word(k % 150) if rng.random() < 0.6 else "the" for _ in range(60))) for k in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(10, "doc_id")
    pieces = pack(docs, window=600).orderBy("sequence_id", "offset").collect()
    order = list(dict.fromkeys(p.doc_id for p in pieces))
    encode = encoder(os.environ["TOKENIZER_DIR"]).encode
    ids = [encode(text) for _, text in rows]
    some = [k for k in range(len(order) - 1) if k % 10 == 0]
    index = LexicalIndex(ids, statistics(ids))
    scores = {k: index.scores(order[k]) for k in some}
    for k in some:
        scores[k][order[k]] = 0
    assert np.mean([order[k] % 150 == order[k + 1] % 150 for k in some]) > 0.5
    assert np.mean([scores[k][order[k + 1]] / scores[k].max() for k in some]) > 0.7


def test_neighbours_follow_their_seed():
    rng = np.random.default_rng(1)
    topics = [np.arange(k * 100 + 10, k * 100 + 60, dtype=np.uint16) for k in range(8)]
    ids = [rng.choice(topics[k % 8], 40).astype(np.uint16) for k in range(64)]
    order = filling_order(ids, statistics(ids), 320, 320)
    assert sorted(order) == list(range(64))
    assert sum(a % 8 == b % 8 for a, b in zip(order, order[1:])) >= 50


def test_checksums(spark, sf001):
    row = packed_corpus(spark, sf001).orderBy("doc_id", "start").first()
    piece = pack(spark.read.parquet(f"{sf001}/documents.parquet")).orderBy("doc_id", "start").first()
    assert row.ids_crc32 == zlib.crc32(piece.ids)
