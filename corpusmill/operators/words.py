"""Word-level operators: tokenizing, counting, ranking and bags of words.

Counting is ``groupBy(..., word).count()``: Spark aggregates partially in each
task before the shuffle, so a very frequent word (``the``) leaves each task as
a single partial count and never concentrates raw rows in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.tokenize import split_tokens


def tokenize(lines: DataFrame, keys: Sequence[str], tokenizer: str, with_pos: bool = True) -> DataFrame:
    """(keys..., [pos,] word): one row per token of each non-null line."""
    arr = split_tokens(F.col("line"), tokenizer)
    if with_pos:
        gen = F.posexplode(arr).alias("pos", "word")
    else:
        gen = F.explode(arr).alias("word")
    return lines.select(*keys, gen)


def word_count(lines: DataFrame, tokenizer: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., word, count): occurrences of each token, optionally per group."""
    tokens = tokenize(lines, list(by), tokenizer, with_pos=False)
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """(by..., rank, word, count): the ``k`` most frequent non-empty words.

    Ordered by count descending, then word ascending (code-point order). With
    groups, ``row_number() <= k`` lets Spark insert a partial per-task
    top-k before the shuffle, so a group with a huge vocabulary sends only
    ``k`` rows per task. Without groups, ``orderBy().limit()`` is a
    take-ordered top-k with the same property.
    """
    nonempty = counts.where(F.col("word") != "")
    order = [F.col("count").desc(), F.col("word").asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = nonempty.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        return ranked.select(*by, F.col("rank").cast("int"), "word", "count")
    top = nonempty.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def line_term_counts(lines: DataFrame, keys: Sequence[str], tokenizer: str = "whitespace") -> DataFrame:
    """(keys..., counts MAP<STRING, BIGINT>): the bag of words of each line.

    Every input row gives one map; lines without tokens (and null lines) give
    an empty map. A line's tokens are sorted and counted run by run within its
    row, so no tokens are shuffled and a task holds those of one line at a time.
    """
    return _term_counts(lines, list(keys), split_tokens(F.col("line"), tokenizer))


def gathered_term_counts(lines: DataFrame, keys: Sequence[str], tokenizer: str = "whitespace") -> DataFrame:
    """(keys..., counts): as ``line_term_counts``, but lines with equal keys share one map."""
    gathered = lines.groupBy(*keys).agg(F.collect_list("line").alias("lines"))
    return _term_counts(gathered, list(keys), F.flatten(F.transform("lines", lambda line: split_tokens(line, tokenizer))))


def _term_counts(frame: DataFrame, keys: list[str], tokens: Column) -> DataFrame:
    words = frame.select(*keys, F.sort_array(F.coalesce(tokens, F.array().cast("array<string>"))).alias("_words"))
    firsts = F.transform("_words", lambda word, i: F.when(~word.eqNullSafe(F.get("_words", i - 1)), i))
    runs = words.select(*keys, "_words", F.filter(firsts, lambda i: i.isNotNull()).alias("_firsts"))
    entries = F.transform("_firsts", lambda first, i: F.struct(
        F.get("_words", first), (F.coalesce(F.get("_firsts", i + 1), F.size("_words")) - first).cast("bigint")
    ))
    return runs.select(*keys, F.map_from_entries(entries).cast("map<string,bigint>").alias("counts"))


def merge_term_counts(maps: DataFrame) -> DataFrame:
    """(word, count): the sum of per-line bags of words, key by key."""
    # For a plain explode, Spark first filters by the map's size, and works it out from the line again for each of its words.
    entries = maps.select(F.explode_outer("counts").alias("word", "n")).where("word IS NOT NULL")
    return entries.groupBy("word").agg(F.sum("n").cast("bigint").alias("count"))


def lookup_counts(lines: DataFrame, terms: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """(term_id, term, count): corpus count of each term as a whole token, 0 if absent.

    Tokens are semi-joined against the distinct term texts before the
    shuffle, so only tokens equal to a term are counted; the term list is a
    small catalogue and Spark broadcasts it when its size allows.
    """
    wanted = terms.where(F.col("term").isNotNull()).select(F.col("term").alias("word")).distinct()
    tokens = tokenize(lines, [], tokenizer, with_pos=False)
    hits = tokens.join(wanted, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    joined = terms.join(hits, terms["term"] == hits["word"], "left")
    return joined.select(
        "term_id", "term", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count")
    )


def word_line_frequency(lines: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """(word, n_lines, n_files): lines and files containing each word at least once.

    Each line contributes its distinct tokens (``array_distinct``, no
    shuffle). Counting per (word, file_id) first and then per word keeps
    both shuffles partially aggregated, so a word found on a third of all
    lines still arrives as one partial row per task.
    """
    distinct_tokens = F.array_distinct(split_tokens(F.col("line"), tokenizer))
    per_line = lines.select("file_id", F.explode(distinct_tokens).alias("word"))
    per_file = per_line.groupBy("word", "file_id").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_files")
    )


def word_index(lines: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """(word, file_id, line_nos): in ascending order, the lines of a file that contain the word."""
    distinct_tokens = F.array_distinct(split_tokens(F.col("line"), tokenizer))
    places = lines.select("file_id", "line_no", F.explode(distinct_tokens).alias("word"))
    return places.groupBy("word", "file_id").agg(F.array_sort(F.collect_list("line_no")).alias("line_nos"))


def tokenizer_comparison(lines: DataFrame) -> DataFrame:
    """(word, count_space, count_whitespace): both tokenizers' counts side by side.

    The two token streams are unioned and counted in a single aggregation,
    so the words are shuffled once.
    """
    space = tokenize(lines, [], "space", with_pos=False).select("word", F.lit(1).alias("s"), F.lit(0).alias("w"))
    white = tokenize(lines, [], "whitespace", with_pos=False).select("word", F.lit(0).alias("s"), F.lit(1).alias("w"))
    return space.unionByName(white).groupBy("word").agg(
        F.sum("s").cast("bigint").alias("count_space"), F.sum("w").cast("bigint").alias("count_whitespace")
    )


def line_token_stats(lines: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """Per-line token figures: n_tokens, n_chars, and whether the line is empty.

    A line is empty when it gives no token or only ``""``; null lines give
    no tokens (n_tokens 0, n_chars null).
    """
    arr = split_tokens(F.col("line"), tokenizer)
    n_tokens = F.when(F.col("line").isNull(), 0).otherwise(F.size(arr))
    only_empty = (F.size(arr) == 1) & (F.get(arr, 0) == "")
    return lines.select(
        "*",
        n_tokens.alias("n_tokens"),
        F.length("line").cast("bigint").alias("n_chars"),
        ((n_tokens == 0) | F.coalesce(only_empty, F.lit(False))).alias("is_empty"),
    )
