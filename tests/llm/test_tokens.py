"""Encoding gives the ids of the tokenizers library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplens.llm.tokens import encoder

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def same(library, texts):
    for text in texts:
        assert encoder(FOLDER).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:200])


def test_written_cases(library):
    same(library, [
        "", " ", "  ", "a", " a", "  a", "\n\na b", "it's they're we've I'm he'll I'd 'so 'sofa ''s !'s", "x'", "'", "'s",
        "l'été 's\n's  's", "12ab 3.5  €5  x", "tab\tx \t y\r\n\r\n", "<|endoftext|>", "a\0b \0", "日本語 text", "word" * 50,
        "word" * 50, "é" * 500, " \n" * 100_000, f"a{' ' * 999}b{' ' * 1001}c", "a" * 100_000, "end  ", "a'r a're a'l a'll", "😀 ok", "x y  z",
    ])


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab's \n\t1.,é!\x1c\x85\xa0\u2028\0"), max_size=40))
def test_single_and_repeated_spaces(library, text):
    for some in (text, " ".join(text.split()), "\n".join(text.split())):
        same(library, [some])
        assert encoder(FOLDER).count(some) == len(library.encode(some, add_special_tokens=False).ids)


def test_special_tokens():
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for text in ("a<|endoftext|>b", "<|endoftext|>", "a<|endoftext|", "plain", " <|endoftext|><|endoftext|> "):
        assert encoder(FOLDER).encode(text, specials=True).tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab's tremdlv \n\t1 2.,é! ’Ω\0"), max_size=40), max_size=6))
def test_generated_texts(library, texts):
    same(library, texts)


def test_all_alphabets(library):
    same(library, [f"a{chr(c)}b 1{chr(c)}2 {chr(c)}." for c in range(0, 0x30000, 7) if not 0xD800 <= c < 0xE000])
