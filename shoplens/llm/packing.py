"""Packing documents into training sequences beside their lexical neighbours.

A BM25 index over the token ids of the whole corpus finds the neighbours. Document
frequencies and the mean length are those of all documents. The index is sharded by
terms: a document goes to the shard of its rarest terms that others have too, so
documents about the same things meet wherever they were stored.

Within a shard a seed document opens a window; the index returns the unused
documents most like it, which fill the window greedily. The document that crosses
the window's end is cut there, and its rest opens the next window as its seed. So
windows hold related text and have no gaps; only the last window of a shard is
padded. A shard is read in blocks that bound the memory of a task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import documents, text_slices
from shoplens.llm.tokens import encoder
from shoplens.plans.workspace import saved

WINDOW = 2048
END_ID = 1
BLOCK_DOCUMENTS = 512
BLOCK_TOKENS = 2_000_000
TERMS = 1 << 16
SHARD_TERMS = 3
SHARD = [f"term_{k}" for k in range(SHARD_TERMS)]
K1, B = 1.2, 0.75

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


class Corpus(NamedTuple):
    """What BM25 needs to know of all documents."""

    worth: np.ndarray
    mean_size: float


def term_weights(ids: list[np.ndarray], corpus: Corpus) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, weight) of each document's different terms, by row and term.

    A term that stands in over half of all documents, or in one alone, has no weight.
    """
    sizes = np.array([len(x) for x in ids], np.int64)
    rows = np.repeat(np.arange(len(ids), dtype=np.uint32), sizes)
    keys, counts = np.unique((rows << np.uint32(16)) | np.concatenate(ids), return_counts=True)
    rows, terms = (keys >> np.uint32(16)).astype(np.int64), (keys & np.uint32(TERMS - 1)).astype(np.int64)
    useful = corpus.worth[terms] > 0
    rows, terms, counts = rows[useful], terms[useful], counts[useful]
    long = K1 * (1 - B + B * sizes / max(corpus.mean_size, 1))
    return rows, terms, corpus.worth[terms] * counts * (K1 + 1) / (counts + long[rows])


class LexicalIndex:
    """BM25 postings of a block of documents."""

    def __init__(self, ids: list[np.ndarray], corpus: Corpus):
        self.n = len(ids)
        rows, self.terms, weight = term_weights(ids, corpus)
        self.row_ends = np.searchsorted(rows, np.arange(self.n), "right")
        by_term = np.argsort(self.terms, kind="stable")
        self.posted, self.weight = rows[by_term], weight[by_term]
        self.term_ends = np.cumsum(np.bincount(self.terms, minlength=TERMS))

    def scores(self, row: int) -> np.ndarray:
        """How well every document of the block answers the terms of one of them."""
        own = self.terms[self.row_ends[row - 1] if row else 0 : self.row_ends[row]]
        ends = self.term_ends[own]
        sizes = ends - np.where(own > 0, self.term_ends[own - 1], 0)
        total = np.cumsum(sizes)
        if not len(own):
            return np.zeros(self.n)
        at = np.repeat(ends - total, sizes) + np.arange(total[-1])
        return np.bincount(self.posted[at], self.weight[at], minlength=self.n)


def filling_order(ids: list[np.ndarray], corpus: Corpus, room: int, window: int) -> list[int]:
    """The order in which a block's documents fill windows, the first of which has ``room`` ids left."""
    index = LexicalIndex(ids, corpus)
    free = np.ones(len(ids), bool)
    order: list[int] = []
    scores = None
    following = 0
    for _ in range(len(ids)):
        best = int(np.argmax(np.where(free, scores, 0))) if scores is not None else 0
        if scores is None or scores[best] <= 0 or not free[best]:
            while not free[following]:
                following += 1
            best, scores = following, None
        free[best] = False
        order.append(best)
        room -= len(ids[best])
        if room < 0 or scores is None:
            scores = index.scores(best)
        if room <= 0:
            room = room % window or window
    return order


def _encode_task(batches: Iterator[pa.RecordBatch], tokenizer_dir: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_dir).encode
    for batch in text_slices(batches):
        ids = [np.append(encode(t or "", specials=True), np.uint16(end_id)).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16) for x in batch.column(batch.schema.get_field_index("ids")).to_pylist()]


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, documents_read, tokens = np.zeros(TERMS, np.int64), 0, 0
    for batch in batches:
        for ids in _ids(batch):
            found[np.unique(ids)] += 1
            documents_read, tokens = documents_read + 1, tokens + len(ids)
    terms = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([
        pa.array([-2, -1, *terms], pa.int64()), pa.array([documents_read, tokens, *found[terms]], pa.int64())], names=["term", "n"])


def corpus_statistics(encoded: DataFrame) -> Corpus:
    """Inverse document frequency of every term and mean length, over all documents."""
    # One row per id of the vocabulary.
    found = dict(map(tuple, encoded.select("ids").mapInArrow(_count_task, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect()))
    n, tokens = found.pop(-2, 0), found.pop(-1, 0)
    counts = np.zeros(TERMS)
    counts[list(found)] = list(found.values())
    worth = np.log((n - counts + 0.5) / (counts + 0.5))
    return Corpus(np.where(counts > 1, worth, 0.0), tokens / n if n else 0.0)


def _shard_task(batches: Iterator[pa.RecordBatch], corpus: Corpus) -> Iterator[pa.RecordBatch]:
    for whole in text_slices(batches):
        for at in range(0, len(whole), BLOCK_DOCUMENTS):
            batch = whole.slice(at, BLOCK_DOCUMENTS)
            rows, terms, _ = term_weights(_ids(batch), corpus)
            order = np.lexsort((terms, -corpus.worth[terms], rows))
            rows, terms = rows[order], terms[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            shard = np.full((len(batch), SHARD_TERMS), -1, np.int32)
            top = place < SHARD_TERMS
            shard[rows[top], place[top]] = terms[top]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, shard.T)], names=["doc_id", "ids", *SHARD])


def _pack_task(batches: Iterator[pa.RecordBatch], corpus: Corpus, window: int) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 33
    at = 0

    def packed(rows: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        nonlocal at
        out: dict[str, list] = {name: [] for name in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
        for k in filling_order(ids, corpus, window - at % window, window):
            raw, start, total = ids[k].astype("<u4").tobytes(), 0, len(ids[k])
            while start < total:
                size = min(total - start, window - at % window)
                for name, value in zip(out, (rows[k], start, size, raw[4 * start : 4 * (start + size)], total, first + at // window, at % window)):
                    out[name].append(value)
                start += size
                at += size
        return pa.RecordBatch.from_pydict({
            name: pa.array(values, pa.binary() if name == "ids" else pa.int64()) for name, values in out.items()
        })

    rows: list = []
    texts: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for row, ids in zip(batch.column(0).to_pylist(), _ids(batch)):
            rows.append(row)
            texts.append(ids)
            size += len(ids)
            if len(rows) >= BLOCK_DOCUMENTS or size >= BLOCK_TOKENS:
                yield packed(rows, texts)
                rows, texts, size = [], [], 0
    if rows:
        yield packed(rows, texts)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of ``window`` ids.

    docs: ``doc_id`` and ``text``; other columns are left out. Returns one row
    per piece of a document: its place in the document and in its sequence, and
    its ids as little-endian 32-bit integers. Every document ends with
    ``end_id``, so an empty or NULL text gives a piece of that one id. Rows that
    repeat an id or a text are packed like any other. No rows give no pieces.

    tokenizer_dir defaults to the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = saved(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _encode_task(batches, folder, end_id), "doc_id bigint, ids binary"), "packing")
    corpus = corpus_statistics(encoded)
    # A term may lead in a third of all documents, so shards are ranges that also cut such a term's documents.
    place = [*SHARD, F.xxhash64("ids"), "doc_id"]
    sharded = encoded.mapInArrow(
        lambda batches: _shard_task(batches, corpus), f"doc_id bigint, ids binary, {', '.join(f'{t} int' for t in SHARD)}"
    ).repartitionByRange(*place).sortWithinPartitions(*place)
    return sharded.select("doc_id", "ids").mapInArrow(lambda batches: _pack_task(batches, corpus, window), PIECES)


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus packed into sequences, with a checksum of each piece's ids."""
    return pack(documents(spark, tables_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
