"""Fill-in-the-middle training texts, cut at the ends of words or sentences.

Each character of a batch of texts has a class: blank, inside a word, end of a
word, or end of a word that closes a sentence. A wavelet matrix over the classes
tells how often a class occurs before any position. Such ranks add up to the
number of units in a text, and bisection on them finds where the n-th unit ends,
for all texts of the batch at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import documents, text_slices

LEVELS = 2
SPACE, INSIDE, WORD_END, SENTENCE_END = range(1 << LEVELS)
UNITS = {"word": (WORD_END, SENTENCE_END), "sentence": (SENTENCE_END,)}
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
CLOSES_SENTENCE = np.isin(np.arange(256), list(b".!?"))
MARKS = (b"<P>", b"<S>", b"<M>")


class WaveletMatrix:
    """Ranks of small symbols in a long sequence: one packed row of bits for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        for shift in reversed(range(levels)):
            ones = (symbols >> shift & 1).astype(bool)
            words = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((shift, words, before, len(ones) - before[-1]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often a symbol occurs before each of the positions."""
        at = np.append(ends, 0)
        for shift, words, before, zeros in self.levels:
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & below)
            at = zeros + ones if symbol >> shift & 1 else at - ones
        return at[:-1] - at[-1]


def classes(text: np.ndarray) -> np.ndarray:
    """The class of each byte of UTF-8 text that ends in a blank."""
    space = IS_SPACE[text]
    ends = ~space & np.append(space[1:], True)
    kinds = np.where(space, SPACE, INSIDE).astype(np.uint8)
    kinds[ends] = np.where(CLOSES_SENTENCE[text[ends]], SENTENCE_END, WORD_END)
    return kinds


class Boundaries:
    """The unit boundaries of several texts."""

    def __init__(self, texts: list[bytes], unit: str):
        sizes = np.array([len(t) for t in texts], np.int64)
        kinds = classes(np.frombuffer(b" ".join([*texts, b""]), np.uint8))
        self.unit, self.index = UNITS[unit], WaveletMatrix(kinds, LEVELS)
        self.last = np.cumsum(sizes + 1) - 1
        self.first = self.last - sizes
        open_end = (sizes > 0) & ~np.isin(kinds[self.last - 1], self.unit)
        self.units = self.ended(self.last) - self.ended(self.first) + open_end

    def ended(self, positions: np.ndarray) -> np.ndarray:
        """How many units end before each position."""
        return sum(self.index.rank(kind, positions) for kind in self.unit)

    def after(self, wanted: np.ndarray) -> np.ndarray:
        """Where, within each text, its first ``wanted`` units end."""
        low, high, goal = self.first, self.last, self.ended(self.first) + wanted
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.ended(middle) >= goal
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low - self.first


def _arrange(batches: Iterator[pa.RecordBatch], unit: str, seed: int, rate: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        ids = batch.column(0).to_pylist()
        texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
        draws = np.frombuffer(b"".join(
            hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids
        ), ">u4").reshape(-1, 4).astype(np.int64)
        found = Boundaries(texts, unit)
        one, other = draws[:, 0] % (found.units + 1), draws[:, 1] % (found.units + 1)
        firsts, seconds = found.after(np.minimum(one, other)), found.after(np.maximum(one, other))
        rows = []
        for text, a, b, (_, _, chance, order) in zip(texts, firsts.tolist(), seconds.tolist(), draws.tolist()):
            if not text or chance % 100 >= rate or any(mark in text for mark in MARKS):
                rows.append(("plain", None, None, text))
                continue
            prefix, middle, suffix = text[:a], text[a:b], text[b:]
            sizes = len(prefix.decode()), len(middle.decode())
            if order % 100 < suffix_first:
                rows.append(("spm", *sizes, b"<S>" + suffix + b"<P>" + prefix + b"<M>" + middle))
            else:
                rows.append(("psm", *sizes, b"<P>" + prefix + b"<S>" + suffix + b"<M>" + middle))
        form, prefix, middle, output = zip(*rows)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(found.units), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
            pa.array(output, pa.binary()).cast(pa.string()),
        ], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(
    docs: DataFrame, unit: str = "word", seed: int = 42, rate: int = 50, suffix_first: int = 80
) -> DataFrame:
    """Rearrange texts so that a model learns to fill a gap from both of its sides.

    docs: ``doc_id`` and ``text``; other columns are left out. ``rate`` percent of
    the texts are cut in three behind a whole number of units: words with the
    blanks before them, or sentences; what is left at the end counts as a unit.
    ``suffix_first`` percent of those start with their suffix (form ``spm``), the
    others with their prefix (``psm``), each piece behind its mark ``<P>``, ``<S>``
    or ``<M>``. Both cuts and the form follow from the seed and doc_id alone, so
    repeated rows and reruns give equal rows.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars and
    output. Empty texts, NULL ones among them, and texts that hold a mark stay as
    they are (``plain``), with NULL for the sizes. Rows without an id share one draw.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _arrange(batches, unit, seed, rate, suffix_first),
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string",
    )


def restored(form: Column, output: Column) -> Column:
    """The text that an output was made of."""
    part = lambda k: F.get(F.split(output, "<[PSM]>", -1), F.lit(k))
    return F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2))).otherwise(
        F.concat(part(2), part(3), part(1))
    )


def corpus_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents' fill-in-the-middle outputs and of the texts restored from them."""
    form, output = F.col("form"), F.col("output")
    return fill_in_middle(documents(spark, tables_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(form, output), 256).alias("restored_sha256"),
    )
