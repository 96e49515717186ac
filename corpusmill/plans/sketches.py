"""Approximate corpus statistics from mergeable sketches.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Sketches are built per task and merged, so the shuffle carries one small
sketch per group and task instead of the words themselves:

* distinct words: HyperLogLog sketches (``hll_sketch_agg``), which count
  exactly while a sketch holds few items and estimate beyond that;
* heavy hitters: a frequent-items sketch (``approx_top_k``) with a bounded
  count error;
* quantiles: ``percentile_approx`` (a Greenwald-Khanna style summary).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import lines as L
from corpusmill.operators import words as W
from corpusmill.sources.tables import read_table

# 2^14 registers per file: relative standard error about 0.8%.
PER_FILE_LG_K = 14
# 2^16 registers for the whole corpus: relative standard error about 0.4%.
TOTAL_LG_K = 16
# Words tracked by the frequent-items sketch; its count error stays near
# 3.5 / HEAVY_TRACKED of all tokens, well inside the 0.1% the report allows.
HEAVY_TRACKED = 100_000
HEAVY_SHARE = 0.01
# Report threshold between the 0.9% floor and the 1% guarantee.
HEAVY_CUTOFF = 0.0095
QUANTILES = (0.5, 0.9, 0.99)


def _tokens(spark: SparkSession, tables_dir: str, keys: list[str]) -> DataFrame:
    lines = L.current_lines(read_table(spark, tables_dir, "text_lines"))
    return W.tokenize(lines, keys, "whitespace", with_pos=False)


def _counted(word: str) -> Column:
    """A word as sketches see it: they ignore empty strings, and the empty word counts too."""
    return F.concat(F.lit("w"), word)


def approx_distinct_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, est_distinct): estimated distinct whitespace tokens of each file with tokens."""
    tokens = _tokens(spark, tables_dir, ["file_id"])
    sketch = F.hll_sketch_agg(_counted("word"), PER_FILE_LG_K)
    return tokens.groupBy("file_id").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("est_distinct"))


def approx_distinct_words_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(est_distinct): estimated distinct whitespace tokens of the whole corpus."""
    tokens = _tokens(spark, tables_dir, [])
    sketch = F.hll_sketch_agg(_counted("word"), TOTAL_LG_K)
    return tokens.agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("est_distinct"))


def heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, est_count): words making up at least 1% of all whitespace tokens."""
    tokens = _tokens(spark, tables_dir, [])
    k = int(1 / HEAVY_CUTOFF) + 1
    summary = tokens.agg(
        F.expr(f"approx_top_k(word, {k}, {HEAVY_TRACKED})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    items = summary.select("total", F.inline("top"))
    return items.where(F.col("count") >= F.col("total") * HEAVY_CUTOFF).select(
        F.col("item").alias("word"), F.col("count").cast("bigint").alias("est_count")
    )


def approx_tokens_per_line_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(kind, q, value): approximate 50th, 90th and 99th percentile of tokens per line, per file kind."""
    lines = L.current_lines(read_table(spark, tables_dir, "text_lines")).where(F.col("line").isNotNull())
    kinds = read_table(spark, tables_dir, "corpus_files").select("file_id", "kind")
    stats = W.line_token_stats(lines.join(kinds, "file_id", "left"), "whitespace")
    qs = stats.groupBy("kind").agg(F.percentile_approx("n_tokens", list(QUANTILES), 10_000).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))
    return qs.select("kind", F.inline(pairs)).select(
        "kind", F.col("q").cast("double"), F.col("value").cast("bigint")
    )
