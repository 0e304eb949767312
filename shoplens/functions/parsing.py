"""Parsing raw CSV text cells into typed values.

Three rule sets exist because the shop's jobs read raw drops in three ways:

* *lenient* (the cleaning job): integer text may carry a fraction, which is
  truncated toward zero, and numbers may carry an exponent;
* *typed load*: missing-value tokens mean NULL, integers must be whole;
* *ingest validation*: the strict rules a line must pass to be loaded.

Every rule is a regular expression that gates a ``try_cast``, so all parsing
stays inside Spark's generated code and bad text becomes NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' or with 'T', optional fraction, optional UTC offset.
WALLCLOCK_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
)
# The same without a fraction, as the ingest validation accepts it.
INGEST_TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}(:?\d{2})?)?\z"
# Optional sign, digits, optional '.' fraction (lenient integers).
LENIENT_INTEGER_PATTERN = r"^([+-]?\d+)(\.\d*)?\z"
# Optional sign and digits only (typed load).
WHOLE_INTEGER_PATTERN = r"^[+-]?\d+\z"
# Decimal text with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Plain decimal number with '.', no exponent (ingest price).
PLAIN_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"

# Cell text that the typed load reads as missing (compared after trimming spaces).
MISSING_TOKENS = ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "-"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    """An empty cell reads as NULL, as a CSV reader reads it."""
    c = _c(col)
    return F.when(c != F.lit(""), c)


def parse_wallclock(text: Column | str, allow_fraction: bool = True) -> Column:
    """Timestamp text to ``timestamp_ntz`` keeping the written wall-clock time.

    Spaces around the text are trimmed. A UTC offset is accepted and ignored;
    any other layout (such as ``dd/MM/yyyy HH:mm``) and impossible dates give NULL.
    """
    t = F.trim(_c(text))
    pattern = WALLCLOCK_PATTERN if allow_fraction else INGEST_TIMESTAMP_PATTERN
    date_part = F.regexp_extract(t, pattern, 1)
    time_part = F.regexp_extract(t, pattern, 2)
    frac = F.regexp_extract(t, pattern, 3) if allow_fraction else F.lit("")
    iso = F.concat(date_part, F.lit(" "), time_part, frac)
    return F.when(t.rlike(pattern), iso.try_cast("timestamp_ntz"))


def lenient_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Trimmed integer text, a fraction truncated toward zero; else NULL."""
    t = F.trim(_c(text))
    whole = F.regexp_extract(t, LENIENT_INTEGER_PATTERN, 1)
    return F.when(t.rlike(LENIENT_INTEGER_PATTERN), whole.try_cast(type_name))


def lenient_double(text: Column | str) -> Column:
    """Trimmed decimal text with an optional exponent as a double; else NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_missing_token(text: Column | str) -> Column:
    """True when a cell is NULL, empty or a missing-value token after trimming."""
    c = _c(text)
    return c.isNull() | F.trim(c).isin(MISSING_TOKENS)


def typed_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Whole-number text (optional sign) after trimming; tokens and anything else NULL."""
    t = F.trim(_c(text))
    return F.when(~is_missing_token(text) & t.rlike(WHOLE_INTEGER_PATTERN), t.try_cast(type_name))


def typed_double(text: Column | str) -> Column:
    """Decimal text with '.' and optional exponent after trimming; else NULL."""
    t = F.trim(_c(text))
    return F.when(~is_missing_token(text) & t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def typed_timestamp(text: Column | str) -> Column:
    return F.when(~is_missing_token(text), parse_wallclock(text))
