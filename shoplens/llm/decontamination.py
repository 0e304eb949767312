"""Documents that hold passages of a benchmark, also with small changes.

By the q-gram lemma a passage of n characters and its copy with at most e edits
share n - q + 1 - q * e character q-grams, all near one diagonal. Shared q-grams
are counted in overlapping bands of diagonals; bands that reach the bound are
verified by aligning the passage within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import documents, table
from shoplens.plans.workspace import saved

Q = 12
# For passages of fewer than 24 letters and digits, where one edit can leave no 12 in a row.
SHORT_Q = 8
EDITS_PER_CHAR = 0.05
MIX = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22
REPEATS = 8
ALIGNED_BYTES = 1 << 16
BENCHMARK_BYTES = 16_000_000
SEPARATOR = b"\n"
BATCH_BYTES = 1_000_000

# Letters and digits count, in lower case; ASCII punctuation and white space don't.
DROPPED = bytes(c for c in range(128) if not chr(c).isalnum())
LOWER = bytes(range(256)).lower()


def plain(text: str) -> bytes:
    return text.encode().translate(LOWER, DROPPED)


def original_places(text: str) -> np.ndarray:
    """For each byte of ``plain(text)``, the character of the text that it comes from."""
    raw = np.frombuffer(text.encode(), np.uint8)
    keep = ~np.isin(raw, np.frombuffer(DROPPED, np.uint8))
    return (np.cumsum((raw & 0xC0) != 0x80) - 1)[keep]


def grams(data: np.ndarray, q: int) -> np.ndarray:
    """A hash of the q bytes from every position on; q is 12 or 8."""
    if len(data) < q:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    codes = np.ndarray(len(data) - q + 1, "<u8", data, strides=(1,))
    if q > 8:
        codes = codes ^ (np.ndarray(len(data) - q + 1, "<u4", data, offset=8, strides=(1,)) * MIX)
    return codes * MIX


def copies_within(passage: bytes, region: bytes, most: int) -> list[tuple[int, int, int]]:
    """Copies of a passage in a region with at most ``most`` edits, as (edits, start, end); aligned row by row.

    They don't overlap, and of several ends close together the one with the fewest edits counts.
    """
    region_codes = np.frombuffer(region, np.uint8)
    n = len(region_codes)
    steps = np.arange(n + 1)
    cost, start = np.zeros(n + 1, np.int64), steps.copy()
    for row, code in enumerate(passage, 1):
        along = np.concatenate([[row], np.minimum(cost[1:] + 1, cost[:-1] + (region_codes != code))])
        from_diagonal = np.concatenate([[False], cost[:-1] + (region_codes != code) <= cost[1:] + 1])
        began = np.where(from_diagonal, np.concatenate([[0], start[:-1]]), start)
        # Cells reached from their left neighbour: the least of cost - place so far, plus the place.
        lead = np.minimum.accumulate(along - steps)
        source = np.maximum.accumulate(np.where(along - steps == lead, steps, 0))
        cost, start = lead + steps, began[source]
        if cost.min() > most:
            return []
    out, ends = [], np.flatnonzero(cost <= most)
    while len(ends):
        close = ends[: np.searchsorted(ends, ends[0] + 2 * most, "right")]
        best = int(close[cost[close].argmin()])
        out.append((int(cost[best]), int(start[best]), best))
        ends = ends[(ends > best) & (start[ends] >= best)]
    return out


def copies(passage: bytes, data: bytes, start: int, end: int, most: int) -> Iterator[tuple[int, int, int]]:
    """Copies of a passage between two places of the data: exact ones first, then edited ones in the gaps."""
    while start < end:
        exact = data.find(passage, start, end)
        gap = exact if exact >= 0 else end
        while most and gap - start >= len(passage) - most:
            stop = min(gap, start + ALIGNED_BYTES + 2 * len(passage))
            # A copy that the cut may go through lies whole in the next piece.
            sure = stop if stop == gap else stop - most
            found = [c for c in copies_within(passage, data[start:stop], most) if start + c[2] <= sure]
            yield from ((edits, start + a, start + b) for edits, a, b in found)
            if stop == gap:
                break
            start = max(stop - len(passage) - 2 * most, start + found[-1][2] if found else 0)
        if exact < 0:
            return
        yield 0, exact, exact + len(passage)
        start = exact + len(passage)


class Passages:
    """Passages that share one length of q-grams, ready to be looked up.

    A q-gram that a passage repeats often would meet every repeat in a text. Such
    q-grams are left out, and the passage needs so many fewer. Passages of which too
    little is left are looked for around every place that shares any q-gram with them.
    """

    def __init__(self, q: int, passages: list[tuple[int, bytes]]):
        self.q = q
        self.items = [item for item, _ in passages]
        self.texts = [data for _, data in passages]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (sizes * EDITS_PER_CHAR).astype(np.int64)
        codes = [grams(np.frombuffer(t, np.uint8), q) for t in self.texts]
        joined = np.concatenate([*codes, np.zeros(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        joined = joined[order]
        passage = np.repeat(np.arange(len(codes), dtype=np.int32), [len(c) for c in codes])[order]
        place = np.concatenate([*(np.arange(len(c), dtype=np.int32) for c in codes), np.zeros(0, np.int32)])[order]

        first = np.ones(len(joined), bool)
        first[1:] = (joined[1:] != joined[:-1]) | (passage[1:] != passage[:-1])
        repeats = np.diff(np.append(np.flatnonzero(first), len(joined)))
        often = np.repeat(repeats > REPEATS, repeats)
        self.least = sizes - q + 1 - q * self.edits - np.bincount(passage[often], minlength=len(sizes))
        self.repetitive = self.least < 1
        kept = np.where(self.repetitive[passage], first, ~often)
        self.codes, self.passage, self.place = joined[kept], passage[kept], place[kept]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.codes >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the data whose q-grams stand in a passage, with the passage and the place there."""
        codes = grams(data, self.q)
        at = np.flatnonzero(self.seen[codes >> np.uint64(64 - FILTER_BITS)])
        first, last = np.searchsorted(self.codes, codes[at]), np.searchsorted(self.codes, codes[at], "right")
        counts = last - first
        ends = np.cumsum(counts)
        which = np.repeat(last - ends, counts) + np.arange(ends[-1] if len(ends) else 0)
        return np.repeat(at, counts), self.passage[which], self.place[which]

    def regions(self, p: int, at: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where copies of a passage can lie, from its q-gram hits in one text."""
        most, size = int(self.edits[p]), len(self.texts[p])
        if self.repetitive[p]:
            starts, length = np.sort(at) - size - most, 2 * (size + most)
        else:
            diagonal = np.sort(at - place)
            # A band holds the diagonals that at most ``most`` edits can reach from its first.
            shared = np.searchsorted(diagonal, diagonal + 2 * most, "right") - np.arange(len(diagonal))
            starts, length = diagonal[shared >= self.least[p]] - most, size + 4 * most
        if len(starts):
            new = np.flatnonzero(np.diff(starts) > length) + 1
            for some in np.split(starts, new):
                yield max(int(some[0]), 0), int(some[-1]) + length

    def found(self, data: bytes, at: np.ndarray, passage: np.ndarray, place: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Passages in one text as (passage, edits, start, end), from its q-gram hits."""
        order = np.argsort(passage, kind="stable")
        at, passage, place = at[order], passage[order], place[order]
        bounds = [0, *(np.flatnonzero(np.diff(passage)) + 1).tolist(), len(passage)]
        return [
            (p, *copy)
            for a, b in zip(bounds, bounds[1:]) for p in [int(passage[a])]
            for start, end in self.regions(p, at[a:b], place[a:b])
            for copy in copies(self.texts[p], data, start, min(end, len(data)), int(self.edits[p]))
        ]


def indexed(passages: list[tuple[int, str]]) -> list[Passages]:
    """Indexes of all passages that are long enough, short ones by shorter q-grams."""
    plained = [(item, plain(text or "")) for item, text in passages]
    long = [(item, data) for item, data in plained if len(data) >= 2 * Q]
    short = [(item, data) for item, data in plained if SHORT_Q <= len(data) < 2 * Q]
    return [Passages(q, some) for q, some in ((Q, long), (SHORT_Q, short)) if some]


LEAKS = "array<struct<item_id: bigint, edits: int, start: int, end: int>>"
FOUND = pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])


def _scan_task(batches: Iterator[pa.RecordBatch], benchmark) -> Iterator[pa.RecordBatch]:
    def scan(texts: list[str]) -> list[list[dict]]:
        data = [plain(t) for t in texts]
        starts = np.cumsum([0, *(len(d) + 1 for d in data)])
        joined = np.frombuffer(SEPARATOR.join(data), np.uint8)
        out: list[list[dict]] = [[] for _ in texts]
        for known in benchmark.value:
            at, passage, place = known.hits(joined)
            document = np.searchsorted(starts, at, "right") - 1
            for k in np.unique(document).tolist():
                mine = slice(*np.searchsorted(document, [k, k + 1]))
                found = known.found(data[k], at[mine] - starts[k], passage[mine], place[mine])
                if found:
                    places = original_places(texts[k])
                    out[k] += [
                        {"item_id": known.items[p], "edits": edits, "start": int(places[start]), "end": int(places[end - 1]) + 1}
                        for p, edits, start, end in found
                    ]
        return out

    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        found: list[list[dict]] = []
        while len(found) < len(texts):
            size, n = 0, 0
            while size < BATCH_BYTES and len(found) + n < len(texts):
                size += len(texts[len(found) + n])
                n += 1
            found += scan(texts[len(found) : len(found) + n])
        leaks = [[*before, *new] for before, new in zip(batch.column("leaks").to_pylist(), found)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, pa.list_(FOUND))], names=batch.schema.names)


def find_leaks(docs: DataFrame, benchmark: DataFrame, bytes_at_once: int = BENCHMARK_BYTES) -> DataFrame:
    """Add column ``leaks``: the benchmark passages each document holds, with edits, start and end in characters.

    docs: ``text`` and any other columns, which stay; a column named ``leaks`` is
    replaced. benchmark: ``item_id`` and ``text``. Letters and digits are compared,
    in lower case; a passage may differ in one of 20 characters. Places of one
    passage don't overlap. Passages of fewer than 8 letters and digits say too little
    to be searched for; NULL and empty texts hold none.

    Every task holds the passages it looks for. A benchmark of more than
    ``bytes_at_once`` is split by a hash of its texts and searched for part by part.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // bytes_at_once + 1
    passages = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text is not null").distinct()
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    for part in range(parts):
        if part:
            # One part's tasks end before the next one's begin, so that no machine holds two parts.
            docs = saved(docs, "benchmark-leaks")
        rows = passages.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        known = docs.sparkSession.sparkContext.broadcast(indexed([(r.item_id, r.text) for r in rows]))
        docs = docs.mapInArrow(partial(_scan_task, benchmark=known), schema)
    return docs


def corpus_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All benchmark passages in the corpus, one row for each place."""
    found = find_leaks(documents(spark, tables_dir).select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
