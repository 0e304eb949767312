"""Outputs equal those of cutting each text by a regular expression, and give the text back."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.fill_in_middle import WaveletMatrix, fill_in_middle, restored

WORDS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def brute(doc_id, text, pieces):
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(pieces)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text or ""
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(p) for p in (pieces[:a], pieces[a:b], pieces[b:]))
    if h[3] % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    texts = [
        None, "", " ", "\n\t ", "one", " one", "one ", "a\x0bb\x0cc\r\n", "é ü ß  x", "<P> kept", "a <S b", "a<", "M> b <",
        "P>x<S", "one. Two!\nthree? four", "no end here", "end.  ", "\x00 \x1f a", "😀 😀😀  ", "x " * 70_000, "y" * 200_000,
    ]
    return [(k, t) for k, t in enumerate(texts * 12)]


def test_ranks_count_symbols():
    symbols = np.random.default_rng(3).integers(0, 8, 1000).astype(np.uint8)
    ends = np.arange(1001)
    for size in (0, 1, 63, 64, 65, 1000):
        index = WaveletMatrix(symbols[:size], 3)
        for s in range(8):
            assert index.rank(s, ends[: size + 1]).tolist() == [0, *np.cumsum(symbols[:size] == s).tolist()]


def test_outputs_of_words(spark, odd, sf001):
    rows = odd_texts()
    made = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1)).withColumn("output", F.lit("x"))
    for docs in (made, spark.read.parquet(f"{odd}/documents.parquet"), spark.read.parquet(f"{sf001}/documents.parquet")):
        want = {brute(r.doc_id, r.text, re.findall(WORDS, r.text or "")) for r in docs.select("doc_id", "text").collect()}
        got = fill_in_middle(docs).withColumn("back", restored(F.col("form"), F.col("output")))
        assert {tuple(r)[:6] for r in got.collect()} == want
        assert got.join(docs.select("doc_id", "text"), "doc_id").where(F.col("back") != F.coalesce("text", F.lit(""))).count() == 0


def sentences(text):
    ends = [m.end() for m in re.finditer(r"[.!?](?=[\x20\x09-\x0D]|\Z)", text or "")]
    cuts = sorted({0, *ends, len(text or "")})
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def test_outputs_of_sentences(spark):
    rows = odd_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in fill_in_middle(docs, unit="sentence").collect()} == {brute(i, t, sentences(t)) for i, t in rows}


def test_no_rows_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert fill_in_middle(docs.limit(0)).collect() == []
    one, other = fill_in_middle(docs).collect()
    assert one == other and one.n == 3
