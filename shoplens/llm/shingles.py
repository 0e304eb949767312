"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of an ASCII-blank separated text, and where the words start."""
    data = np.frombuffer(raw + b" " * 9, np.uint8)
    blank = BLANK[data]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    sizes = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1 - starts
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = sizes.astype(np.uint64)
    which, at, left = np.arange(len(starts)), starts, sizes
    while len(which):
        unused = (np.maximum(8 - left, 0) * 8).astype(np.uint64)
        mixed = (hashes[which] ^ (eights[at] << unused)) * MIX
        hashes[which] = mixed ^ (mixed >> np.uint64(29))
        more = left > 8
        which, at, left = which[more], at[more] + 8, left[more] - 8
    return hashes, starts


def scrambled(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted.

    Letters A to Z count as small ones and words end at ASCII white space. A text
    of fewer words than a shingle has gives its whole word sequence as one; a text
    without words gives none.
    """
    raw = [(t or "").encode().lower() for t in texts]
    words, starts = word_hashes(b" ".join(raw))
    ends = np.cumsum([len(r) + 1 for r in raw])
    cuts = np.searchsorted(starts, ends)
    rolled = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for k in range(WORDS):
        rolled = (rolled ^ (rolled >> np.uint64(32))) * MIX + words[k : k + len(rolled)]
    rolled = scrambled(rolled)
    out, first = [], 0
    for last in cuts.tolist():
        if last - first >= WORDS:
            out.append(np.unique(rolled[first : last - WORDS + 1]))
        elif last > first:
            whole = np.uint64(last - first)
            for word in words[first:last]:
                whole = (whole ^ (whole >> np.uint64(32))) * MIX + word
            out.append(scrambled(np.array([whole])))
        else:
            out.append(np.zeros(0, np.uint64))
        first = last
    return out
