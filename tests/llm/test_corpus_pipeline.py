"""The stages drop what they should, and clean documents reach the sequences unchanged."""

from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm.corpus import documents


def test_small_corpus(spark, odd):
    docs = documents(spark, odd)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, odd), "test")
        assert docs.columns == documents(spark, odd).columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    raw = {r.doc_id: r for r in documents(spark, odd).collect()}
    sizes = [len(raw), *map(len, kept.values())]
    assert sizes == sorted(sizes, reverse=True) and sizes[1] >= 0.99 * sizes[0] and sizes[-1] > 0.8 * sizes[0] and sizes[-1] == sizes[-2]
    changed = [d for d, r in kept["secrets"].items() if r.text != raw[d].text]
    assert changed and all("[secret]" in kept["secrets"][d].text for d in changed)
    pieces = corpus_pipeline.pack_sequences(spark, docs, odd).collect()
    assert {p.doc_id for p in pieces} == set(kept["secrets"])
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())


def test_documents_without_languages_stay(spark, odd):
    docs = documents(spark, odd).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, odd).count() == docs.count() > 0
