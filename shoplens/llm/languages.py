"""Languages of texts from several pieces of evidence.

The letters of a text give a likelihood for each language. The language that its
markup declares adds how often texts in each language declare it. Its host and the
suffix of its address tell which languages to expect: those that texts from there
turned out to be in, counted over the whole corpus. Rare hosts lean on their suffix, and rare suffixes
on the corpus (hierarchical smoothing), so one document does not decide for a host.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import documents, table, text_slices
from shoplens.plans.workspace import saved

ROWS_PER_LANGUAGE = 2000
GRAM_BITS = 16
BATCH_BYTES = 500_000
PRIOR_WEIGHT = 5.0
# Letters that neighbour each other say much the same, so each counts for a part of its evidence.
TEXT_WEIGHT = 0.2
MOST_TEXT_EVIDENCE = 60.0
UNKNOWN = "und"
# Mean log likelihood of a letter sequence below which a text is in none of the languages, and its least length.
LEAST_FIT = -11.0
LEAST_LETTERS = 40

LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
LETTER = np.array([chr(c).isalpha() if c < 128 else True for c in range(256)])


def gram_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte sequences of lower-case text, and whether each holds two letters at least."""
    small = LOWER[data].astype(np.uint32)
    letter = LETTER[data].astype(np.uint8)
    small[letter == 0] = 32
    codes = (small[:-2] | (small[1:-1] << np.uint32(8)) | (small[2:] << np.uint32(16))) * np.uint32(2654435761)
    return codes >> np.uint32(32 - GRAM_BITS), letter[:-2] + letter[1:-1] + letter[2:] >= 2


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            codes, useful = gram_codes(np.frombuffer(f"{text}   ".encode(), np.uint8))
            counts[language] = counts.get(language, 0) + np.bincount(codes[useful], minlength=1 << GRAM_BITS)
    for language, own in counts.items():
        found = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(found), pa.string()), "code": found, "n": own[found]})


def letter_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log likelihood of every letter sequence in each, from texts with a known language.

    Every language has its own sample of about ROWS_PER_LANGUAGE texts, chosen by a hash, or all of its
    texts where there are fewer. So a rare language has a model too, however the table is sorted.
    """
    known = labelled.where("lang is not null and text is not null and text != ''").withColumn("lang", F.col("lang").cast("string"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((1 << GRAM_BITS, 0), np.float32)
    size = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("doc_id", "text"), size) < ROWS_PER_LANGUAGE)
    counted = sample.select("lang", "text").mapInArrow(
        _count_task, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), 1 << GRAM_BITS), 0.05)
    places = {language: k for k, language in enumerate(languages)}
    rows = np.array([places[x] for x in counted.column("lang").to_pylist()], np.int64)
    counts[rows, counted.column("code").to_numpy()] += counted.column("n").to_numpy()
    return languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32).T.copy()


def _score_task(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    weights = model.value
    for batch in text_slices(batches, 1, BATCH_BYTES):
        raw = [(t or "").encode() + b"   " for t in batch.column("text").to_pylist()]
        codes, useful = gram_codes(np.frombuffer(b"".join(raw), np.uint8))
        rows = np.repeat(np.arange(len(raw)), [len(r) for r in raw])[: len(codes)][useful]
        codes, fit = codes[useful], np.zeros((weights.shape[1], len(raw)))
        for at in range(0, len(codes), BATCH_BYTES):
            part = slice(at, at + BATCH_BYTES)
            for own, of_language in zip(fit, weights[codes[part]].T):
                own += np.bincount(rows[part], of_language, len(raw))
        yield pa.RecordBatch.from_arrays([
            *batch.columns, pa.array(list(fit.T), pa.list_(pa.float64())), pa.array(np.bincount(rows, minlength=len(raw)), pa.int64()),
        ], names=[*batch.schema.names, "fit", "letters"])


def _shares(rows: DataFrame, keys: list[str], languages: list[str], above: DataFrame | None) -> DataFrame:
    """For each key, the smoothed share of its documents in every language; ``above`` has the shares it leans on."""
    counts = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).groupBy(keys).agg(
        *[F.sum(F.when(F.col("guess") == k, 1.0).otherwise(0.0)).alias(f"n{k}") for k in range(len(languages))]
    )
    total = reduce(lambda a, b: a + b, [F.col(f"n{k}") for k in range(len(languages))])
    if above is not None:
        counts = counts.join(above, keys[:-1], "left")
        lean = lambda k: F.coalesce(F.get("above", k), F.lit(1 / len(languages)))
    else:
        lean = lambda k: F.lit(1 / len(languages))
    return counts.select(*keys, F.array(*[
        (F.col(f"n{k}") + PRIOR_WEIGHT * lean(k)) / (total + PRIOR_WEIGHT) for k in range(len(languages))
    ]).alias("shares"))


def _likelihoods(rows: DataFrame, key: str, languages: list[str]) -> DataFrame:
    """For each value of ``key``, how often texts in every language have it; rare languages lean on all texts."""
    number = lambda k: F.sum(F.when(F.col("guess") == k, 1.0).otherwise(0.0))
    told = rows.where(F.col(key).isNotNull() & F.col("guess").isNotNull())
    whole = told.agg(F.array(*[number(k) for k in range(len(languages))]).alias("all_texts"))
    counts = told.groupBy(key).agg(F.array(*[number(k) for k in range(len(languages))]).alias("texts"))
    everything = lambda column: F.aggregate(column, F.lit(0.0), lambda total, n: total + n)
    # One row with a number for each language.
    return counts.crossJoin(F.broadcast(whole)).select(key, F.zip_with("texts", "all_texts", lambda n, of: (
        (n + PRIOR_WEIGHT * everything("texts") / everything("all_texts")) / (of + PRIOR_WEIGHT))).alias("likelihoods"))


def identify(docs: DataFrame, key: str, evidence: dict[str, Column], labelled: DataFrame) -> DataFrame:
    """The most likely language of every text.

    docs: ``text``, the column named by ``key``, and what ``evidence`` refers to:
    ``declared`` (language of the markup), ``suffix`` (of the address) and
    ``host``. Returns key, language, probability and letters. Texts of some length
    that fit none of the languages are ``und``. Texts without letters, NULL ones
    too, go by the other evidence; a NULL there says nothing. Every row stays.

    labelled: ``doc_id``, ``text`` and ``lang`` to learn the letters of each language from;
    see :func:`letter_model`. Without labelled rows nothing can be told: every text is
    ``und`` with probability 0.
    """
    spark = docs.sparkSession
    languages, weights = letter_model(labelled)
    base = docs.select(F.col(key), F.col("text").cast("string"), *[evidence[k].cast("string").alias(k) for k in ("declared", "suffix", "host")])
    if not languages:
        return base.select(key, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"), F.lit(0).cast("bigint").alias("letters"))
    model = spark.sparkContext.broadcast(weights)
    key_type = docs.schema[key].dataType.simpleString()
    scored = saved(base.mapInArrow(
        lambda batches: _score_task(batches, model),
        f"`{key}` {key_type}, text string, declared string, suffix string, host string, fit array<double>, letters bigint",
    ).drop("text").withColumn("guess", F.when(F.col("letters") > 0, F.array_position("fit", F.array_max("fit")) - 1)), "languages")

    whole = _shares(scored.where("guess is not null").withColumn("all", F.lit(1)), ["all"], languages, None)
    by_suffix = _shares(scored.withColumns({"all": F.lit(1), "suffix": F.coalesce("suffix", F.lit(""))}), ["all", "suffix"], languages, whole.withColumnRenamed("shares", "above"))
    hosts = _shares(scored.withColumn("suffix", F.coalesce("suffix", F.lit(""))), ["suffix", "host"], languages, by_suffix.select("suffix", F.col("shares").alias("above")))
    declared = _likelihoods(scored, "declared", languages)

    rows = scored.withColumn("suffix", F.coalesce("suffix", F.lit(""))).join(
        hosts.withColumnRenamed("shares", "of_host"), ["suffix", "host"], "left").join(
        by_suffix.select("suffix", F.col("shares").alias("of_suffix")), "suffix", "left").join(
        declared.withColumnRenamed("likelihoods", "of_declared"), "declared", "left")
    prior = F.coalesce("of_host", "of_suffix", F.array(*[F.lit(1 / len(languages))] * len(languages)))
    told = F.coalesce("of_declared", F.array(*[F.lit(1.0)] * len(languages)))
    # Text evidence is capped so that it stays comparable with the rest; the order of the languages is kept.
    log_odds = F.array(*[
        F.greatest(TEXT_WEIGHT * (F.get("fit", k) - F.array_max("fit")), F.lit(-MOST_TEXT_EVIDENCE))
        + F.log(F.get(prior, k)) + F.log(F.get(told, k)) for k in range(len(languages))
    ])
    fused = rows.withColumn("odds", log_odds)
    best = F.array_max("odds")
    name = F.get(F.from_json(F.lit(json.dumps(languages)), "array<string>"), (F.array_position("odds", best) - 1).cast("int"))
    strange = (F.col("letters") >= LEAST_LETTERS) & (F.array_max("fit") / F.col("letters") < LEAST_FIT)
    return fused.select(
        key, F.when(strange, UNKNOWN).otherwise(name).alias("language"),
        (1 / F.aggregate("odds", F.lit(0.0), lambda total, x: total + F.exp(x - best))).alias("probability"), "letters",
    )


def document_languages(docs: DataFrame) -> DataFrame:
    """Languages of corpus documents: ``lang`` is what they declare and ``source`` their host."""
    evidence = {"declared": F.col("lang"), "suffix": F.lit(None), "host": F.col("source")}
    return identify(docs, "doc_id", evidence, docs)


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document of the corpus."""
    return document_languages(documents(spark, tables_dir))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page from its text, its markup's declaration, its address suffix and its host."""
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    evidence = {
        "declared": F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang=["']?([a-z]+)""", 1)),
        "suffix": F.regexp_extract(host, r"([^.]+)$", 1),
        "host": host,
    }
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " "), r"<[^>]*>|&[a-z]+;", " ")
    evidence = {name: F.nullif(value, F.lit("")) for name, value in evidence.items()}
    return identify(table(spark, tables_dir, "pages").withColumn("text", text), "page_id", evidence, documents(spark, tables_dir))
