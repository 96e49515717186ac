"""Column expressions that split lines into words the way Java's String.split does.

Java's split drops empty tokens at the end of the result but keeps them at the
start and in the middle; Spark's ``split`` keeps all of them. Both tokenizers
below first strip trailing delimiters with ``rtrim`` (a plain character scan,
no regex backtracking), then split what is left:

* an empty line gives one token ``""``;
* a line made only of delimiters gives no token;
* otherwise ``split(stripped, pattern, -1)``, which keeps a leading ``""``.

A null line gives a null array, which ``explode`` turns into no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The single-space tokenizer splits at each U+0020.
SPACE = " "
SPACE_PATTERN = " "

# Java's \s without Unicode classes: space, tab, LF, vertical tab, form feed, CR.
# U+00A0, U+3000 and zero-width characters are word characters.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_RUN_PATTERN = "[ \\t\\n\\x0B\\f\\r]+"

TOKENIZERS = ("space", "whitespace")


def _java_split(line: Column, trailing: str, pattern: str) -> Column:
    stripped = F.rtrim(line, F.lit(trailing))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def split_space(line: Column) -> Column:
    """Tokens of ``line`` split at every single space (Java ``split(" ")``)."""
    return _java_split(line, SPACE, SPACE_PATTERN)


def split_whitespace(line: Column) -> Column:
    """Tokens of ``line`` split at runs of ASCII whitespace (Java ``split("\\\\s+")``)."""
    return _java_split(line, ASCII_WHITESPACE, WHITESPACE_RUN_PATTERN)


def split_tokens(line: Column, tokenizer: str) -> Column:
    """Dispatch on the tokenizer name, ``"space"`` or ``"whitespace"``."""
    if tokenizer == "space":
        return split_space(line)
    if tokenizer == "whitespace":
        return split_whitespace(line)
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")
