"""Held-out accuracy of language identification, and its use of each piece of evidence."""

from pyspark.sql import functions as F

from shoplens.llm.languages import document_languages, identify, page_languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    nothing = {k: F.lit(None) for k in ("declared", "suffix", "host")}
    held_out = identify(docs.where("doc_id % 2 = 1"), "doc_id", nothing, docs.where("doc_id % 2 = 0"))
    rows = held_out.join(docs.select("doc_id", "lang"), "doc_id").where("letters > 60").collect()
    assert sum(r.language == r.lang for r in rows) > 0.97 * len(rows) > 300


def test_whole_small_corpora(spark, odd, sf001):
    for folder in (odd, sf001):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        rows = document_languages(docs).join(docs, "doc_id").collect()
        assert len(rows) == docs.count()
        assert sum(r.language == "und" for r in rows) <= 0.005 * len(rows), [(r.text[:80]) for r in rows if r.language == "und"]
    pages = page_languages(spark, sf001)
    assert pages.count() == 250 and pages.select("language").distinct().count() == 4


def test_evidence_decides_where_text_does_not(spark):
    rows = [(k, "the cat sat on the mat and the dog", "en", "com", "a.com") for k in range(30)]
    rows += [(k, "le chat est sur la table avec le chien", "fr", "fr", "b.fr") for k in range(30, 60)]
    rows += [(60, None, None, "fr", "b.fr"), (61, "", "en", None, None), (62, "12", None, "fr", "new.fr"), (63, "xqzjk" * 30, "en", "com", "a.com")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, suffix string, host string").withColumn("fit", F.lit(1))
    evidence = {"declared": F.col("lang"), "suffix": F.col("suffix"), "host": F.col("host")}
    got = {r.doc_id: r.language for r in identify(docs, "doc_id", evidence, docs.where("doc_id < 60")).collect()}
    assert [got[k] for k in (0, 30, 60, 61, 62, 63)] == ["en", "fr", "fr", "en", "fr", "und"]
    assert identify(docs.limit(0), "doc_id", evidence, docs).collect() == []
    assert {r.language for r in identify(docs, "doc_id", evidence, docs.limit(0)).collect()} == {"und"}


def test_declarations_count_by_how_often_each_language_makes_them(spark):
    rows = [(k, "the cat sat on the mat and the dog", "en") for k in range(400)]
    rows += [(k, "le chat est sur la table avec le chien", "fr") for k in range(400, 404)] + [(404, "", "fr"), (405, "", "en"), (406, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit(None).cast("string"))
    found = {r.doc_id: r for r in document_languages(docs).where("doc_id >= 400").collect()}
    assert [found[k].language for k in range(400, 407)] == ["fr"] * 5 + ["en"] * 2
    # By Bayes' rule: 404 texts, 4 of them French and all French ones declared; each count leans on all texts by 5.
    prior = {"en": (400 + 2.5) / 409, "fr": (4 + 2.5) / 409}
    prior = {k: ((400 if k == "en" else 4) + 5 * p) / 409 for k, p in prior.items()}
    says = {"en": (0 + 5 * 4 / 404) / 405, "fr": (4 + 5 * 4 / 404) / 9}
    weight = {k: prior[k] * says[k] for k in prior}
    assert abs(found[404].probability - weight["fr"] / sum(weight.values())) < 0.01


def test_one_very_long_text(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat " * 100_000, "en"), (2, "le chat est sur la table " * 50, "fr")], "doc_id long, text string, lang string")
    got = document_languages(docs.withColumn("source", F.lit("a"))).collect()
    assert {r.doc_id: r.language for r in got} == {1: "en", 2: "fr"}


def test_rare_language_at_the_end_of_a_sorted_table(spark):
    text = F.when(F.col("id") < 9000, "the cat sat on the mat and the dog ran after it").otherwise("le chat est sur la table avec le chien de la maison")
    docs = spark.range(0, 9020, 1, 1).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", text, "id").alias("text"), F.when(F.col("id") < 9000, "en").otherwise("fr").alias("lang"), F.lit("a").alias("source"))
    found = document_languages(docs).where("doc_id >= 9000").collect()
    assert [r.language for r in found] == ["fr"] * 20
