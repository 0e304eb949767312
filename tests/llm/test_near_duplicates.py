"""Groups equal those of comparing every pair of texts."""

import random
import re

from pyspark.sql import functions as F

from shoplens.operators.components import components
from shoplens.llm.near_duplicates import near_duplicates


def brute(rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    where = {}
    for k, own in enumerate(sets):
        for s in own:
            where.setdefault(s, []).append(k)
    for k, own in enumerate(sets):
        for j in {j for s in own for j in where[s] if j < k}:
            shared = len(own & sets[j])
            if label[j] != label[k] and 100 * shared >= 75 * (len(own) + len(sets[j]) - shared):
                old, new = label[k], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label):
        least[x] = min(doc_id, least.get(x, doc_id))
    return {(d, len(s), least[x], d == least[x]) for (d, _), s, x in zip(rows, sets, label)}


def test_whole_small_corpora(spark, odd, sf001):
    for folder in (odd, sf001):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        got = [tuple(r) for r in near_duplicates(docs).collect()]
        assert len(got) == len(rows) and set(got) == brute(rows)


def test_groups_of_varied_copies(spark):
    rng = random.Random(5)
    rows = []
    for group in range(12):
        base = [f"w{rng.randrange(9999)}" for _ in range(rng.choice([3, 40, 200]))]
        for _ in range(40):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 12)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
            rows.append((len(rows) * 7 % 1000, rng.choice([" ", "\n"]).join(words).upper()))
    rows += [(2000, None), (2001, ""), (2002, " \t"), (2003, "É one"), (2004, "é one"), (2005, "one two"), (2006, "ONE\x0btwo ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit(1))
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute(rows)


def test_odd_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 1, 5, False), (5, 1, 5, True), (5, 1, 5, True), (None, 0, None, True)], key=str)
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_chain(spark):
    edges = spark.range(60).selectExpr("id as one", "id + 1 as two").union(spark.createDataFrame([(100, 200), (200, 100)], "one long, two long"))
    labels = dict(map(tuple, components(edges).collect()))
    assert labels == {k: 0 for k in range(61)} | {100: 100, 200: 100}
