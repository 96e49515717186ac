"""Strict parsing of delimited numeric fields.

A field is trimmed of the characters Java's ``String.trim`` removes (U+0000 to
U+0020), then must be a finite decimal number: optional sign, digits with an
optional fraction, optional exponent. Quotes, ``nan``, ``inf``, ``NA``,
hexadecimal and type suffixes are rejected, and so is a value that overflows
to infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020, the set String.trim removes.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_control(field: Column) -> Column:
    """``field`` without leading and trailing characters up to U+0020."""
    return F.btrim(field, F.lit(TRIM_CHARS))


def is_blank(text: Column) -> Column:
    """True when ``text`` holds only characters up to U+0020 (or nothing)."""
    return trim_control(text) == ""


def finite_decimal(field: Column) -> Column:
    """The value of an already-trimmed ``field``, null unless it is a finite decimal number."""
    value = F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))
