"""Comparing text that people typed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(text: Column | str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def folded(text: Column | str) -> Column:
    """The same text for spellings that differ in case alone, by Unicode case folding.

    Upper and then lower case folds every letter but two: the dotless i, which
    is no spelling of i and is set aside as a private-use character, and sigma,
    which has another small form at the end of a word and is lowered by itself.
    """
    kept = F.translate(F.lower(text), "\u0131", "\ue000")
    return F.lower(F.translate(F.upper(kept), "\u03a3", "\u03c3"))
