"""Which words belong together, and which files fit a search term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.functions.tokenize import split_whitespace
from corpusmill.plans.corpus import current_lines
from corpusmill.plans.corpus_sql import CURRENT_LINES, whitespace_tokens
from corpusmill.sources.tables import read_table
from corpusmill.workspace import fresh_dir

LEAST_PAIRS = 5
#: A score that word pairs without a bond reach less than once in 1,000 times.
LEAST_SCORE = 10.83
#: The usual weights of repeated words and of file length.
REPEATS, LENGTH = 1.2, 0.75


def _words(line: str) -> Column:
    return F.filter(split_whitespace(F.col(line)), lambda word: word != "")


def word_collocations(spark: SparkSession, tables_dir: str, least_pairs: int = LEAST_PAIRS, least_score: float = LEAST_SCORE) -> DataFrame:
    """(first_word, second_word, n_pair, n_first, n_second, score): neighbours that meet more often than by chance.

    ``score`` is the log-likelihood ratio. Pairs are counted once and stored;
    all other counts are sums of those.
    """
    words = current_lines(spark, tables_dir).select(_words("line").alias("words"))
    rest = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = words.select(F.explode(F.arrays_zip(F.slice("words", 1, rest).alias("first_word"), F.slice("words", 2, rest).alias("second_word"))).alias("pair"))
    counts = pairs.groupBy("pair.first_word", "pair.second_word").agg(F.count(F.lit(1)).alias("n_pair"))
    path = fresh_dir(spark, "word-pairs")
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)
    total = F.lit(float(counts.agg(F.sum("n_pair")).first()[0] or 0))
    firsts = counts.groupBy("first_word").agg(F.sum("n_pair").alias("n_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("n_pair").alias("n_second"))
    n, first, second = (F.col(c).cast("double") for c in ("n_pair", "n_first", "n_second"))
    cell = lambda seen, a, b: F.when(seen > 0, seen * F.ln(seen * total / (a * b))).otherwise(0.0)
    score = 2 * (
        cell(n, first, second) + cell(first - n, first, total - second)
        + cell(second - n, total - first, second) + cell(total - first - second + n, total - first, total - second)
    )
    often = counts.where(F.col("n_pair") >= least_pairs).join(firsts, "first_word").join(seconds, "second_word")
    return often.where(n * total > first * second).select("first_word", "second_word", "n_pair", "n_first", "n_second", score.alias("score")).where(
        F.col("score") >= least_score
    )


def search_files(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(term_id, rank, file_id, score): the ``k`` files that fit each search term best, by BM25.

    Only words of search terms are counted one by one; of all others a file
    needs just the number.
    """
    terms = read_table(spark, tables_dir, "search_terms").select("term_id", F.explode(F.array_distinct(_words("term"))).alias("word")).distinct()
    lines = current_lines(spark, tables_dir).select("file_id", _words("line").alias("words"))
    files = lines.groupBy("file_id").agg(F.sum(F.size("words")).alias("length")).where("length > 0")
    n_files, mean = files.agg(F.count(F.lit(1)), F.avg("length")).first()
    wanted = terms.select("word").distinct()
    found = lines.select("file_id", F.explode("words").alias("word")).join(wanted, "word", "left_semi").groupBy("word", "file_id").agg(F.count(F.lit(1)).alias("n"))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("f"))
    rarity = F.ln(1 + (F.lit(n_files) - F.col("f") + 0.5) / (F.col("f") + 0.5))
    weight = (REPEATS + 1) * F.col("n") / (F.col("n") + REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.lit(mean)))
    scored = found.join(spread, "word").join(files, "file_id").select("word", "file_id", (rarity * weight).alias("part"))
    scores = scored.join(terms, "word").groupBy("term_id", "file_id").agg(F.sum("part").alias("score"))
    # Sums that differ only by their order of adding are equal.
    best = Window.partitionBy("term_id").orderBy(F.round(F.ln("score"), 9).desc(), "file_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("term_id", "rank", "file_id", "score")


_LISTS = f"""
cur AS ({CURRENT_LINES}),
words AS (SELECT file_id, list_filter({whitespace_tokens()}, lambda w: w <> '') AS t FROM cur WHERE line IS NOT NULL)
"""

WORD_COLLOCATIONS = f"""
WITH {_LISTS},
pairs AS (SELECT unnest(t[1:len(t) - 1]) AS first_word, unnest(t[2:len(t)]) AS second_word FROM words WHERE len(t) > 1),
counts AS (SELECT first_word, second_word, count(*)::BIGINT AS n_pair FROM pairs GROUP BY ALL),
summed AS (
  SELECT *, (sum(n_pair) OVER (PARTITION BY first_word))::BIGINT AS n_first,
         (sum(n_pair) OVER (PARTITION BY second_word))::BIGINT AS n_second, (sum(n_pair) OVER ())::DOUBLE AS total FROM counts),
cells AS (
  SELECT *, [n_pair, n_first - n_pair, n_second - n_pair, total - n_first - n_second + n_pair]::DOUBLE[] AS o,
         [n_first * n_second / total, n_first * (total - n_second) / total, (total - n_first) * n_second / total,
          (total - n_first) * (total - n_second) / total]::DOUBLE[] AS e FROM summed),
scored AS (
  SELECT *, 2 * list_sum(list_transform([1, 2, 3, 4], lambda i: CASE WHEN o[i] > 0 THEN o[i] * ln(o[i] / e[i]) ELSE 0 END)) AS score
  FROM cells WHERE n_pair >= 5 AND n_pair * total > n_first * n_second)
SELECT first_word, second_word, n_pair, n_first, n_second, score FROM scored WHERE score >= 10.83
"""

SEARCH_FILES = f"""
WITH {_LISTS},
tokens AS (SELECT file_id, unnest(t) AS word FROM words),
files AS (SELECT file_id, count(*) AS length FROM tokens GROUP BY ALL),
counts AS (SELECT file_id, word, count(*) AS n FROM tokens GROUP BY ALL),
spread AS (SELECT word, count(*) AS f FROM counts GROUP BY ALL),
terms AS (SELECT DISTINCT term_id, unnest({whitespace_tokens("term")}) AS word FROM search_terms WHERE term IS NOT NULL),
scores AS (
  SELECT term_id, file_id, sum(ln(1 + ((SELECT count(*) FROM files) - f + 0.5) / (f + 0.5)) * 2.2 * n
         / (n + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM files)))) AS score
  FROM terms JOIN counts USING (word) JOIN spread USING (word) JOIN files USING (file_id) WHERE word <> '' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY term_id ORDER BY round(ln(score), 9) DESC, file_id)::INTEGER AS rank FROM scores)
SELECT term_id, rank, file_id, score FROM ranked WHERE rank <= 10
"""
