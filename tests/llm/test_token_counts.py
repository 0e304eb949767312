"""Counts kept through edits equal counts of the edited texts."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.llm import token_counts
from shoplens.llm.token_counts import apply_edits, count_tokens
from shoplens.llm.tokens import encoder

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = st.text(st.sampled_from("ab's  \n1.é"), max_size=60)


def whole_count(text):
    return len(encoder(FOLDER).any_text.encode(text, add_special_tokens=False).ids)


@settings(max_examples=200, deadline=None)
@given(WORDS, st.lists(st.tuples(st.integers(0, 70), st.integers(0, 9), st.text(st.sampled_from("a '\n1"), max_size=5)), max_size=4))
def test_leaves_add_up(text, edits):
    parts = token_counts.leaves(text, 4)
    assert "".join(parts) == text
    assert sum(map(whole_count, parts)) == whole_count(text)
    edits = token_counts.tidy([dict(zip(("start", "length", "replacement"), e)) for e in edits], len(text))
    chars = token_counts.tree_of(np.array([len(p) for p in parts]))
    done, new = 0, []
    for first, last, start, end, inside in token_counts.touched(chars, edits):
        new += [text[done:start], token_counts.replaced(text, start, end, inside)]
        done = end
    new.append(text[done:])
    assert "".join(new) == token_counts.replaced(text, 0, len(text), edits)
    assert sum(map(whole_count, new)) == whole_count("".join(new))


def test_edited_corpus(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    edits = F.array(*[
        F.struct(F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(900)).cast("int"), F.lit(5 * k), F.lit(" new\n" * k)) for k in range(3)
    ])
    once = apply_edits(count_tokens(docs).withColumn("edits", edits))
    twice = apply_edits(once.withColumn("edits", edits)).collect()
    assert len(twice) == docs.count()
    for r in twice:
        assert r.tokens == whole_count(r.text)
    assert sum(r.encoded_chars for r in twice) < sum(len(r.text) for r in twice)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, None), (2, "", [(0, None, "new text")]), (3, "abc", [(None, 1, "x"), (9, 5, "!"), None]), (3, "a b", [(0, 9, None)]),
         (4, "x" * 3000, [(1500, 1, " ")])],
        "doc_id long, text string, edits array<struct<start: int, length: int, replacement: string>>").withColumn("tree", F.lit(1))
    rows = apply_edits(count_tokens(docs)).collect()
    assert [r.text for r in rows][:4] == ["", "new text", "abc!", ""]
    assert [r.tokens for r in rows] == [whole_count(r.text) for r in rows]
    assert apply_edits(count_tokens(docs.limit(0))).collect() == []
