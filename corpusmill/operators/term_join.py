"""Matching lines with term lists of any length by joining them on short letter runs.

A line can contain a term only if it has all runs of three characters that the
term has. One of them stands for the term: that which the fewest lines have.
Lines and terms that share it are the candidates, and only these are compared.
Terms shorter than three characters stand for themselves. Nothing but a count
reaches the driver. ``operators.matching`` is quicker for short lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 3


def _with_characters(frame: DataFrame, text: str) -> DataFrame:
    # Both are used several times, so they get a projection of their own.
    split = F.when(F.col(text) == "", F.array().cast("array<string>")).otherwise(F.split(F.col(text), ""))
    return frame.withColumn("characters", split)


def _runs(length: int) -> Column:
    """All runs of ``length`` characters in ``characters``; the empty one is in every text."""
    if length == 0:
        return F.array(F.lit(""))
    starts = F.sequence(F.lit(0), F.size("characters") - length)
    runs = F.transform(starts, lambda i: F.concat(*[F.get(F.col("characters"), i + d) for d in range(length)]))
    return F.when(F.size("characters") >= length, runs).otherwise(F.array().cast("array<string>"))


def matching_lines(lines: DataFrame, terms: DataFrame, keys: list[str]) -> DataFrame:
    """(term_id, keys...): each line (keys..., line) that contains a term (term_id, term), by code point.

    ``keys`` are not null and differ between lines. The empty term is in every
    line that isn't null; null lines and null terms match nothing.
    """
    spelled = _with_characters(terms.where("term IS NOT NULL").select("term_id", "term"), "term")
    spelled = spelled.withColumn("length", F.least(F.size("characters"), F.lit(RUN)))
    lengths = sorted(row["length"] for row in spelled.select("length").distinct().collect())
    own = F.coalesce(*[F.when(F.col("length") == n, _runs(n)) for n in lengths], F.array().cast("array<string>"))
    of_terms = spelled.select("term_id", "term", F.explode(F.array_distinct(own)).alias("run"))

    split = _with_characters(lines.where("line IS NOT NULL").select(*keys, "line"), "line")
    every = F.concat(F.array().cast("array<string>"), *[_runs(n) for n in lengths])
    of_lines = split.select(*keys, F.explode(F.array_distinct(every)).alias("run"))
    of_lines = of_lines.join(of_terms.select("run").distinct(), "run", "left_semi")

    often = of_lines.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min(F.struct("n", "run")).alias("rarest")
    # A term with a run that no line has drops out here or finds no candidate.
    anchors = of_terms.join(often, "run").groupBy("term_id", "term").agg(rarest).select("term_id", "term", "rarest.run")
    candidates = of_lines.join(anchors, "run").drop("run")
    return candidates.join(lines.select(*keys, "line"), keys).where(F.col("line").contains(F.col("term"))).select("term_id", *keys)
