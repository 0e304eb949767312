"""Byte-level BPE token ids of texts."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

# How the vocabulary's pre-tokenizer splits text.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Looking ahead is slow, and changes nothing where white space stands alone.
LOOK_AHEAD = r"|\s+(?!\S)"
SPACES = re.compile(r"\s\s")
# tiktoken's pattern matching runs out of stack on very long white space.
LONG_SPACE = re.compile(r"\s{1000}")


class Encoder:
    """Encodes texts with tiktoken, and those it can't take with the slower tokenizers library.

    tokenizer_dir: folder that holds the vocabulary as ``byte_bpe_50k.json`` and,
    as ranks, ``byte_bpe_50k.tiktoken``. Both give the same ids.
    """

    def __init__(self, tokenizer_dir: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.any_text = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
        self.any_text.encode_special_tokens = True
        self.with_specials = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
        self.specials = [t.content for t in self.with_specials.get_added_tokens_decoder().values()]
        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast, self.fastest = (
            tiktoken.Encoding("byte_bpe_50k", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for pattern in (SPLIT_PATTERN, SPLIT_PATTERN.replace(LOOK_AHEAD, ""))
        )

    def _ordinary(self, text: str) -> list[int]:
        """The ids of a text in which the name of a special token is ordinary text."""
        if not SPACES.search(text):
            return self.fastest.encode_ordinary(text)
        if LONG_SPACE.search(text):
            return self.any_text.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def count(self, text: str) -> int:
        """The number of a text's ids."""
        return len(self._ordinary(text))

    def encode(self, text: str, specials: bool = False) -> np.ndarray:
        """The ids of a text. The name of a special token is ordinary text, or that token's id with ``specials``."""
        if specials and any(name in text for name in self.specials):
            return np.array(self.with_specials.encode(text, add_special_tokens=False).ids, np.uint16)
        return np.array(self._ordinary(text), np.uint16)


@lru_cache(maxsize=1)
def encoder(tokenizer_dir: str) -> Encoder:
    """The encoder of this worker process."""
    return Encoder(tokenizer_dir)
