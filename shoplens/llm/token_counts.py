"""Token counts that stay exact while documents are edited.

A text is cut into leaves at blanks between two words, where a byte-level BPE
pre-tokenizer always starts afresh, so the leaves' counts add up to the text's
count. A segment tree over the leaves keeps characters and tokens of every
subtree. An edit finds its leaves through the tree, encodes only these (with the
neighbouring leaf where the edit touches their common border) and corrects the
sums above them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import encoder

LEAF_CHARS = 256
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")

TREE = "struct<chars: array<int>, tokens: array<int>>"
TREE_ARROW = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """The text in parts of at least ``size`` characters, cut between words only."""
    cuts = [0]
    while found := WORD_BREAK.search(text, cuts[-1] + size):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def tree_of(values: np.ndarray) -> np.ndarray:
    """Sums of a complete binary tree: its root at 1, the children of k at 2k and 2k + 1, the leaves last."""
    width = 1 << max(len(values) - 1, 0).bit_length()
    tree = np.zeros(2 * width, np.int64)
    tree[width : width + len(values)] = values
    level = width
    while level > 1:
        tree[level // 2 : level] = tree[level : 2 * level : 2] + tree[level + 1 : 2 * level : 2]
        level //= 2
    return tree


def leaf_at(chars: np.ndarray, place: int) -> tuple[int, int]:
    """The leaf that holds a character, found from the root, and the leaf's first character."""
    node, start, width = 1, 0, len(chars) // 2
    while node < width:
        node *= 2
        if place >= start + chars[node] and chars[node + 1]:
            start += int(chars[node])
            node += 1
    return node - width, start


def put(tree: np.ndarray, leaf: int, value: int) -> None:
    """Set a leaf and correct the sums above it."""
    node = leaf + len(tree) // 2
    change = value - tree[node]
    while node:
        tree[node] += change
        node //= 2


def tidy(edits: list[dict] | None, length: int) -> list[tuple[int, int, str]]:
    """Edits as (start, end, replacement), in order and without overlaps."""
    out, done = [], 0
    known = [e for e in edits or [] if e and e["start"] is not None]
    for e in sorted(known, key=lambda e: e["start"]):
        start = min(max(e["start"], done), length)
        end = min(max(e["start"] + max(e["length"] or 0, 0), start), length)
        out.append((start, end, e["replacement"] or ""))
        done = end
    return out


def touched(chars: np.ndarray, edits: list[tuple[int, int, str]]) -> list[list]:
    """Runs of leaves to encode again: [first leaf, last leaf, first character, end, edits]."""
    runs: list[list] = []
    length = int(chars[1])
    for edit in edits:
        first, start = leaf_at(chars, max(edit[0] - 2, 0))
        last, last_start = leaf_at(chars, min(edit[1], max(length - 1, 0)))
        end = last_start + int(chars[len(chars) // 2 + last])
        if runs and first <= runs[-1][1]:
            runs[-1][1], runs[-1][3] = max(last, runs[-1][1]), max(end, runs[-1][3])
            runs[-1][4].append(edit)
        else:
            runs.append([first, last, start, end, [edit]])
    return runs


def replaced(text: str, start: int, end: int, edits: list[tuple[int, int, str]]) -> str:
    """text[start:end] with its edits made."""
    parts = []
    for a, b, new in edits:
        parts += [text[start:a], new]
        start = b
    return "".join([*parts, text[start:end]])


def _counted(tokenizer_dir: str, texts: list[str]) -> list[int]:
    return list(map(encoder(tokenizer_dir).count, texts))


def _build_task(batches: Iterator[pa.RecordBatch], tokenizer_dir: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [leaves(text or "") for text in batch.column("text").to_pylist()]
        counts = iter(_counted(tokenizer_dir, [x for own in parts for x in own]))
        trees = [
            {"chars": tree_of(np.array([len(x) for x in own])), "tokens": tree_of(np.array([next(counts) for _ in own]))}
            for own in parts
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees, TREE_ARROW)], names=[*batch.schema.names, "tree"])


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add each document's token tree as column ``tree``; ``tree.tokens[1]`` is its count.

    docs: ``text`` and any other columns, which stay; a column named ``tree`` is
    replaced. An empty or NULL text has count 0. tokenizer_dir defaults to the
    folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = docs.drop("tree")
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(lambda batches: _build_task(batches, folder), f"{schema}, tree {TREE}")


def _edit_task(batches: Iterator[pa.RecordBatch], tokenizer_dir: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        trees = [{k: np.array(v, np.int64) for k, v in tree.items()} for tree in batch.column("tree").to_pylist()]
        edits = [tidy(e, len(t)) for e, t in zip(batch.column("edits").to_pylist(), texts)]
        before = [int(tree["tokens"][1]) for tree in trees]
        changed: list[tuple[dict, int, str]] = []
        encoded = []
        for text, tree, own in zip(texts, trees, edits):
            size = 0
            for first, last, start, end, inside in touched(tree["chars"], own):
                new = replaced(text, start, end, inside)
                size += len(new)
                room = last - first + 1
                parts = leaves(new, max(LEAF_CHARS, -(-len(new) // room)))
                changed += [(tree, first + k, parts[k] if k < len(parts) else "") for k in range(room)]
            encoded.append(size)
        for (tree, leaf, part), count in zip(changed, _counted(tokenizer_dir, [part for _, _, part in changed])):
            put(tree["chars"], leaf, len(part))
            put(tree["tokens"], leaf, count)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "text": pa.array([replaced(t, 0, len(t), e) for t, e in zip(texts, edits)], pa.string()),
            "tree": pa.array(trees, TREE_ARROW),
            "tokens_before": pa.array(before, pa.int64()),
            "tokens": pa.array([int(tree["tokens"][1]) for tree in trees], pa.int64()),
            "encoded_chars": pa.array(encoded, pa.int64()),
        })


def apply_edits(counted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Edit documents and bring their token counts up to date.

    counted: ``doc_id``, ``text``, ``tree`` as :func:`count_tokens` or this
    function returns it, and ``edits``, an array of (start, length, replacement)
    in characters of the text. Returns the edited text, its tree, the count
    before and after, and how many characters were encoded again.

    Edits take effect in order of their start; what an earlier one has replaced
    is not replaced twice, and places past the end mean the end. An edit without
    a start is ignored; without a length it only inserts, without a replacement
    it only deletes. NULL edits leave the document as it is; a NULL text counts
    as empty.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return counted.select(
        F.col("doc_id").cast("bigint"), "text", "tree",
        F.col("edits").cast("array<struct<start: int, length: int, replacement: string>>"),
    ).mapInArrow(
        lambda batches: _edit_task(batches, folder),
        f"doc_id bigint, text string, tree {TREE}, tokens_before bigint, tokens bigint, encoded_chars bigint",
    )
