"""Word counts saved as text part files, one ``(word,count)`` per line.

The format has no escaping: a word may itself hold commas, parentheses or
spaces, or be empty, so a reader takes the word as everything between the
first ``(`` and the *last* comma. Lines are written and read with LF as the
only terminator, so a word holding a CR survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (?s) lets the word hold any character; \A and \z anchor at the real ends.
LINE_PATTERN = r"(?s)\A\((.*),([0-9]+)\)\z"


def write_counts(counts: DataFrame, path: str) -> None:
    """Save (word, count) rows as text part files; fails if ``path`` already exists."""
    text = counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))
    text.write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """(word, count) from text part files; a line not of the form ``(word,count)`` fails the read."""
    raw = spark.read.option("lineSep", "\n").text(path)
    ok = F.col("value").rlike(LINE_PATTERN)
    word = F.regexp_extract("value", LINE_PATTERN, 1)
    count = F.regexp_extract("value", LINE_PATTERN, 2).cast("bigint")
    failed = F.raise_error(F.concat(F.lit("not a (word,count) line: "), F.col("value")))
    return raw.select(
        F.when(ok, word).otherwise(failed.cast("string")).alias("word"),
        F.when(ok, count).otherwise(failed.cast("bigint")).alias("count"),
    )
