"""Secrets in texts: known key shapes, and values that would be hard to guess.

A value that follows a word like "password" may be a placeholder or a secret.
Its guess cost alone tells them apart: the cheapest way to put it together from known
words, dates, years, repeats, keyboard walks and characters tried one by one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import documents

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
ASSIGN_CUES = ("passw", "secret", "token", "api")
SHORTEST_VALUE = 6

# Words that announce a credential besides those of ASSIGN, and the ways a value follows them. A value ends at white
# space, at the quote that closes it, or where the next field of a list, address or program begins.
WORDS = r"(?ai:password|passwd|passphrase|passcode|pwd|secret|token|api[_ -]?key|private[_ -]?key|credentials?|bearer)"
CREDENTIAL = re.compile(
    rf"""\b{WORDS}["']?(?:\x20*(?::=|=>|[:=])\x20*|\x20(?ai:is)\x20|\x20)(?!["']?{WORDS}["']?(?:[\s:=]|$))"""
    r"""(?:"([!#-~]+)|'([!-&(-~]+)|((?:(?!["'](?:[\s,;:)}\]>]|$)|[&,;]["']?[A-Za-z_]{2,}["']?[=:({])[!-~])+))"""
)
CREDENTIAL_CUES = (*ASSIGN_CUES, "passph", "passc", "pwd", "private", "credential", "bearer")
HARD_TO_GUESS = 12.0
MOST_COST = 100.0

# Words that people build passwords and placeholders from, the most common first.
COMMON_WORDS = (
    "password pass admin welcome login user test example sample demo changeme secret token default guest root master "
    "hello love monkey dragon football baseball sunshine princess shadow letmein summer winter spring autumn monday "
    "friday january december company service server database access account private public system manager service "
    "super power orange purple silver golden coffee cookie computer internet google freedom whatever trustno starwars "
    "michael jordan jennifer thomas charlie daniel jessica hunter soccer hockey killer george andrew the and you your "
    "here this that my key value string placeholder xxxx none null insert replace enter"
).split()
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "qwertzuiop", "azertyuiop")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])[-/._](?:0?[1-9]|1[0-2])[-/._](?:19|20)?\d\d")
LEET = str.maketrans("@4301!$57", "aaeoiisst")
LONGEST_WORD = 20
ALPHABETS = ((re.compile(r"[a-z]"), 26), (re.compile(r"[A-Z]"), 26), (re.compile(r"[0-9]"), 10), (re.compile(r"[^A-Za-z0-9]"), 33))


def _walks() -> set[str]:
    rows = [*KEY_ROWS, *(row[::-1] for row in KEY_ROWS)]
    return {row[k : k + n] for row in rows for n in range(3, 14) for k in range(len(row) - n + 1)}


WALKS = _walks()


@lru_cache(maxsize=1)
def word_ranks(tokenizer_dir: str) -> dict[str, int]:
    """Rank of each word that a guesser tries: COMMON_WORDS first, then the words of a tokenizer's vocabulary.

    The vocabulary, ``byte_bpe_50k.json``, lists what is frequent in text first.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    ranks: dict[str, int] = {}
    for word in [*COMMON_WORDS, *(token.lstrip("\u0120").lower() for token in sorted(vocabulary, key=vocabulary.get))]:
        if 3 <= len(word) <= LONGEST_WORD and word.isascii() and word.isalpha():
            ranks.setdefault(word, len(ranks) + 1)
    return ranks


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """The power of ten of the guesses that find a value, trying its cheapest segmentation; MOST_COST at most."""
    each = log10(sum(size for found, size in ALPHABETS if found.search(value)) or 1)
    plain, lower = value.lower().translate(LEET), value.lower()
    cost = [0.0] + [float("inf")] * len(value)
    repeated = [0] * 5
    for end in range(1, len(value) + 1):
        cost[end] = cost[end - 1] + each
        if end % LONGEST_WORD == 0 and min(cost[end - LONGEST_WORD : end]) >= MOST_COST:
            return MOST_COST
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            part, least = value[start:end], None
            if plain[start:end] in ranks:
                least = log10(ranks[plain[start:end]]) + 0.3 * (part != lower[start:end]) + 0.3 * (plain[start:end] != lower[start:end])
            elif lower[start:end] in WALKS:
                least = log10(len(KEY_ROWS) * 26 * len(part))
            elif DATE.fullmatch(part):
                least = 2.0 if len(part) == 4 else log10(366 * 100) + 0.5
            if least is not None:
                cost[end] = min(cost[end], cost[start] + least + 0.3)
        for period in range(1, 5):
            repeated[period] = repeated[period] + 1 if end > period and value[end - 1] == value[end - 1 - period] else 0
            start = end - period * (1 + repeated[period] // period)
            if end - start > 2 * period or period == 1 and end - start > 2:
                cost[end] = min(cost[end], cost[start] + period * each + log10(end - start) + 0.3)
    return min(cost[-1], MOST_COST)


def base_spans(text: str, lower: str) -> list[tuple[int, int, str]]:
    """Spans of the known shapes as (start, order of kind, end)."""
    out = []
    if any(cue in lower for cue in ASSIGN_CUES):
        out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(out + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def credential_spans(text: str, lower: str, known: list[tuple[int, int, int]], ranks: dict[str, int]) -> list[tuple[int, int, int]]:
    """Spans of hard values after credential words, and of values that a known shape covers only in part."""
    if not any(cue in lower for cue in CREDENTIAL_CUES):
        return []
    out, at = [], 0
    for m in CREDENTIAL.finditer(text):
        value = m[m.lastindex].rstrip("\"',;.)")
        start, end = m.start(m.lastindex), m.start(m.lastindex) + len(value)
        # Both lists are in order, so spans that end before this value are done with.
        while at < len(known) and known[at][2] <= start:
            at += 1
        last = at
        while last < len(known) and known[last][0] < end:
            last += 1
        met = known[at:last]
        if any(a <= start and end <= b for a, _, b in met):
            continue
        if any(b > start for _, _, b in met) or guess_cost(value, ranks) >= HARD_TO_GUESS:
            out.append((start, 3, end))
    return out


KINDS = ("assign", "access", "hex", "credential")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guess_cost", pa.float64())])


def _scan_task(batches: Iterator[pa.RecordBatch], tokenizer_dir: str) -> Iterator[pa.RecordBatch]:
    ranks = word_ranks(tokenizer_dir)
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            lower = text.lower()
            base = base_spans(text, lower)
            spans = sorted(base + credential_spans(text, lower, base, ranks))
            found.append([
                {"kind": KINDS[kind], "start": start, "end": end, "guess_cost": guess_cost(text[start:end] if kind == 3 else re.split("[:= \"']", text[start:end])[-1], ranks)}
                for start, kind, end in spans
            ])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(SPAN))], names=[*batch.schema.names, "secrets"])


def find_secrets(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add column ``secrets``: kind, start, end (in characters, end exclusive) and guess cost of each.

    Kinds: ``assign`` (a value given to a credential word), ``access`` (cloud
    access keys), ``hex`` (long hexadecimal keys) and ``credential`` (other values
    after credential words that take over 10^12 guesses). An empty or NULL text has
    none. All rows and columns stay; a column named ``secrets`` is replaced.

    tokenizer_dir: folder of the vocabulary whose words a guesser tries; by default
    the one that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = docs.drop("secrets")
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(lambda batches: _scan_task(batches, folder), f"{schema}, secrets array<struct<kind: string, start: int, end: int, guess_cost: double>>")


def _mask_task(batches: Iterator[pa.RecordBatch], mask: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, texts = batch.schema.get_field_index("text"), []
        for text, secrets in zip(batch.column(at).to_pylist(), batch.column("secrets").to_pylist()):
            pieces, end = [], 0
            for s in secrets or ():
                if s["start"] >= end:
                    pieces += [text[end : s["start"]], mask]
                end = max(end, s["end"])
            texts.append("".join([*pieces, text[end:]]) if pieces else text)
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def masked(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret that :func:`find_secrets` found in ``text``; overlapping ones count as one."""
    return docs.mapInArrow(lambda batches: _mask_task(batches, mask), docs.schema)


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "credential")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(told(base), 256).alias("base_sha256"), told(F.col("secrets")).alias("spans"), number("credential"),
        F.array_max(F.transform("secrets", lambda s: s["guess_cost"])).alias("hardest"),
    )
