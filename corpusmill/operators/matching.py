"""Literal substring matching of lines against a list of terms.

Matching is case-sensitive containment by code point; terms carry no regex or
wildcard meaning, the empty term matches every non-null line and a null line
matches nothing.

The term list is a catalogue, read once and compiled into one ``contains``
expression per term, evaluated in a whole-stage-codegen pass over the
lines: no join, and no line-term pair is ever materialised except for real
matches. A catalogue longer than ``MAX_INLINE_TERMS`` is matched in batches
of that many terms, one pass over the lines per batch, and the results are
unioned, so every term is matched however long the list is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INLINE_TERMS = 2000


def collect_terms(terms: DataFrame) -> list[tuple[int, str | None]]:
    """(term_id, term) pairs of a term catalogue, ordered by term_id."""
    rows = terms.select("term_id", "term").collect()
    return sorted((int(r["term_id"]), r["term"]) for r in rows)


def _batches(terms: Sequence[tuple[int, str | None]]) -> list[list[tuple[int, str | None]]]:
    terms = list(terms)
    return [terms[i:i + MAX_INLINE_TERMS] for i in range(0, len(terms), MAX_INLINE_TERMS)] or [[]]


def _contains(line: Column, term: str | None) -> Column:
    if term is None:
        return F.lit(False)
    return line.contains(F.lit(term))


def match_counts(lines: DataFrame, terms: Sequence[tuple[int, str | None]], by: Sequence[str] = ()) -> DataFrame:
    """(by..., term_id, n_lines, n_total): lines containing each term, per group.

    One aggregation per batch of terms with a ``count_if`` per term; the
    result is unpivoted to one row per (group, term). Every term appears,
    with 0 when nothing matches.
    """
    return reduce(DataFrame.unionByName, [_match_counts(lines, batch, by) for batch in _batches(terms)])


def _match_counts(lines: DataFrame, terms: list[tuple[int, str | None]], by: Sequence[str]) -> DataFrame:
    line = F.col("line")
    if not terms:
        return lines.limit(0).select(*by, F.lit(0).cast("bigint").alias("term_id"), F.lit(0).cast("bigint").alias("n_lines"), F.lit(0).cast("bigint").alias("n_total"))
    aggs = [F.count_if(_contains(line, t)).alias(f"m{i}") for i, (_, t) in enumerate(terms)]
    aggs.append(F.count(F.lit(1)).alias("n_total"))
    wide = lines.groupBy(*by).agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(tid).cast("bigint").alias("term_id"), F.col(f"m{i}").alias("n_lines"))
          for i, (tid, _) in enumerate(terms)]
    )
    return wide.select(*by, F.inline(pairs), "n_total")


def matching_pairs(lines: DataFrame, terms: Sequence[tuple[int, str | None]], keep: Sequence[str]) -> DataFrame:
    """(term_id, keep...): one row per (term, line) where the line contains the term."""
    line = F.col("line")

    def pairs(batch: list[tuple[int, str | None]]) -> DataFrame:
        hits = F.array_compact(
            F.array(*[F.when(_contains(line, t), F.lit(tid).cast("bigint")) for tid, t in batch])
        )
        return lines.select(F.explode(hits).alias("term_id"), *keep)

    return reduce(DataFrame.unionByName, [pairs(batch) for batch in _batches(terms)])
