"""Jobs over the text-line corpus (``text_lines``, ``corpus_files``, ``search_terms``).

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
All of them start from ``current_lines``: one row per (file_id, line_no)
holding the line's latest text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill import workspace
from corpusmill.operators import entries as E
from corpusmill.operators import lines as L
from corpusmill.operators import matching as M
from corpusmill.operators import words as W
from corpusmill.operators.term_join import matching_lines
from corpusmill.sources.count_files import read_counts, write_counts
from corpusmill.sources.tables import read_table
from corpusmill.sources.text import read_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.current_lines(read_table(spark, tables_dir, "text_lines"))


def _kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_files").select("file_id", "kind")


def _terms(spark: SparkSession, tables_dir: str, use: str) -> DataFrame:
    terms = read_table(spark, tables_dir, "search_terms")
    return terms.where(F.col("term_use") == use).select("term_id", "term")


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line position with its current text, written_at and ingested_at."""
    return _lines(spark, tables_dir)


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, line_no, pos, word): tokens split at single spaces."""
    toks = W.tokenize(_lines(spark, tables_dir), ["file_id", "line_no"], "space")
    return toks.select("file_id", "line_no", F.col("pos").cast("int"), "word")


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, line_no, pos, word): tokens split at runs of ASCII whitespace."""
    toks = W.tokenize(_lines(spark, tables_dir), ["file_id", "line_no"], "whitespace")
    return toks.select("file_id", "line_no", F.col("pos").cast("int"), "word")


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count) over the corpus with single-space tokens."""
    return W.word_count(_lines(spark, tables_dir), "space")


def word_count_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count) over the corpus with whitespace-run tokens."""
    return W.word_count(_lines(spark, tables_dir), "whitespace")


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, word, count) with single-space tokens."""
    return W.word_count(_lines(spark, tables_dir), "space", by=["file_id"])


def word_count_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(kind, word, count) with single-space tokens; uncatalogued files fall under null kind."""
    lines = _lines(spark, tables_dir).join(_kinds(spark, tables_dir), "file_id", "left")
    return W.word_count(lines, "space", by=["kind"])


def _utc_day(written_at: str = "written_at") -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(written_at) / 86_400_000_000).cast("int"))


def word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, word, count) with single-space tokens per UTC day written; lines without a time fall under null day."""
    return W.word_count(_lines(spark, tables_dir).withColumn("day", _utc_day()), "space", by=["day"])


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """(rank, word, count): the k most frequent whitespace-run words, '' left out."""
    return W.top_words(word_count_whitespace(spark, tables_dir), k)


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(file_id, rank, word, count): each file's k most frequent single-space words."""
    return W.top_words(word_count_per_file(spark, tables_dir), k, by=["file_id"])


def word_line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n_lines, n_files) for every whitespace-run token."""
    return W.word_line_frequency(_lines(spark, tables_dir), "whitespace")


def tokenizer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count_space, count_whitespace) for every word under either tokenizer."""
    return W.tokenizer_comparison(_lines(spark, tables_dir))


def line_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, line_no, counts): the whitespace bag of words of every line."""
    return W.line_term_counts(_lines(spark, tables_dir), ["file_id", "line_no"], "whitespace")


def merge_line_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count): the per-line bags of words summed over the corpus."""
    return W.merge_term_counts(line_term_counts(spark, tables_dir))


def lookup_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term_id, term, count) for every lookup term, 0 when absent."""
    terms = _terms(spark, tables_dir, "lookup")
    return W.lookup_counts(_lines(spark, tables_dir), terms, "whitespace")


def word_index(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """(word, file_id, line_nos): the lines of each file that hold a whitespace-run token.

    The index is written to ``index_path`` (a new folder by default) and read
    back from there. Each of its files is sorted by word, so a search for a word
    skips most row groups.
    """
    path = index_path or workspace.fresh_dir(spark, "word-index")
    index = W.word_index(_lines(spark, tables_dir), "whitespace")
    index.sortWithinPartitions("word", "file_id").write.mode("errorifexists").parquet(path)
    return spark.read.schema(index.schema).parquet(path)


def log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, line_no, logged_at, level, worker, n_lines, text): log lines with the lines that continue them."""
    logs = _kinds(spark, tables_dir).where(F.col("kind") == "log").select("file_id")
    return E.log_entries(_lines(spark, tables_dir).join(logs, "file_id", "left_semi"))


def _reported(report: DataFrame, name: str, text: Callable[[DataFrame], str]) -> DataFrame:
    """Print a small report; its rows are stored first, so they are worked out once."""
    path = workspace.fresh_dir(report.sparkSession, name)
    report.write.parquet(path)
    stored = report.sparkSession.read.schema(report.schema).parquet(path)
    print(text(stored))
    return stored


def the_and_a_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count) of the tokens 'the' and 'a' under whitespace-run tokens, also printed."""
    tokens = W.tokenize(_lines(spark, tables_dir), [], "whitespace", with_pos=False)
    # Two sums in one pass: only one row per task is shuffled.
    counts = tokens.agg(*[F.count_if(F.col("word") == w).alias(w) for w in ("the", "a")])
    rows = F.array(*[F.struct(F.lit(w).alias("word"), F.col(w).alias("count")) for w in ("the", "a")])
    return _reported(counts.select(F.inline(rows)), "the-and-a", format_the_and_a)


def format_the_and_a(report: DataFrame) -> str:
    """The classic printout of ``the_and_a_report``: 'Count of the: N' and 'Count of a: M'."""
    counts = {r["word"]: r["count"] for r in report.collect()}
    return f"Count of the: {counts.get('the', 0)}\nCount of a: {counts.get('a', 0)}"


def distinct_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, n_lines, n_tokens, n_distinct, n_empty_lines) for every catalogued file."""
    lines = W.line_token_stats(_lines(spark, tables_dir), "whitespace")
    per_line = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.count_if("is_empty").alias("n_empty_lines"),
    )
    tokens = W.tokenize(_lines(spark, tables_dir), ["file_id"], "whitespace", with_pos=False)
    distinct = tokens.dropDuplicates(["file_id", "word"]).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_distinct")
    )
    files = read_table(spark, tables_dir, "corpus_files").select("file_id")
    out = files.join(per_line, "file_id", "left").join(distinct, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_id",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_tokens", zero).alias("n_tokens"),
        F.coalesce("n_distinct", zero).alias("n_distinct"),
        F.coalesce("n_empty_lines", zero).alias("n_empty_lines"),
    )


def tokens_per_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, n_lines, max_chars, max_tokens, mean_tokens) over non-null lines."""
    lines = W.line_token_stats(_lines(spark, tables_dir).where(F.col("line").isNotNull()), "whitespace")
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("n_chars").cast("bigint").alias("max_chars"),
        F.max("n_tokens").cast("bigint").alias("max_tokens"),
        F.avg("n_tokens").alias("mean_tokens"),
    )


# ---------------------------------------------------------------- matching


def _is_long(terms: DataFrame) -> bool:
    """Whether there are more terms than one pass over the lines can compare with each of them."""
    return terms.limit(M.MAX_INLINE_TERMS + 1).count() > M.MAX_INLINE_TERMS


def count_matching_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term_id, term, n_lines) for every match term, 0 when nothing matches."""
    terms_df = _terms(spark, tables_dir, "match")
    if _is_long(terms_df):
        found = matching_lines(_lines(spark, tables_dir), terms_df, ["file_id", "line_no"])
        counts = found.groupBy("term_id").agg(F.count(F.lit(1)).alias("n_lines"))
    else:
        counts = M.match_counts(_lines(spark, tables_dir), M.collect_terms(terms_df))
    return terms_df.join(counts.select("term_id", "n_lines"), "term_id", "left").select(
        "term_id", "term", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")
    )


def lines_matching_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term_id, file_id, line_no, line) for every line containing a match term."""
    terms_df = _terms(spark, tables_dir, "match")
    if _is_long(terms_df):
        lines = _lines(spark, tables_dir).select("file_id", "line_no", "line")
        found = matching_lines(lines, terms_df, ["file_id", "line_no"])
        return found.join(lines, ["file_id", "line_no"]).select("term_id", "file_id", "line_no", "line")
    terms = [t for t in M.collect_terms(terms_df) if t[1] is not None]
    return M.matching_pairs(_lines(spark, tables_dir), terms, ["file_id", "line_no", "line"])


def match_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, term_id, n_lines) for each file and match term with n_lines > 0."""
    terms = [t for t in M.collect_terms(_terms(spark, tables_dir, "match")) if t[1] is not None]
    counts = M.match_counts(_lines(spark, tables_dir), terms, by=["file_id"])
    return counts.where(F.col("n_lines") > 0).select("file_id", "term_id", "n_lines")


NEEDLES = ((0, "a"), (1, "b"))


def _needle_counts(lines: DataFrame, by: list[str]) -> DataFrame:
    counts = M.match_counts(lines, list(NEEDLES), by=by)
    needle = F.when(F.col("term_id") == 0, F.lit("a")).otherwise(F.lit("b"))
    return counts.select(*by, needle.alias("needle"), "n_lines", "n_total")


def lines_with_a_and_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(needle, n_lines): corpus lines containing 'a' and lines containing 'b', also printed."""
    counts = _needle_counts(_lines(spark, tables_dir), []).select("needle", "n_lines")
    return _reported(counts, "line-matches", format_lines_with_a_and_b)


def line_match_report_per_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(kind, needle, n_lines): lines with 'a' and with 'b' per kind of file, also printed.

    Every catalogued kind has both rows; lines of uncatalogued files fall under
    null kind.
    """
    kinds = _kinds(spark, tables_dir)
    counts = _needle_counts(_lines(spark, tables_dir).join(kinds, "file_id", "left"), ["kind"])
    needles = F.explode(F.array(*[F.lit(n) for _, n in NEEDLES])).alias("needle")
    none = kinds.select("kind").distinct().select("kind", needles, F.lit(0).cast("bigint").alias("n_lines"))
    report = counts.select("kind", "needle", "n_lines").unionByName(none).groupBy("kind", "needle").agg(F.sum("n_lines").alias("n_lines"))
    return _reported(report, "line-matches-per-kind", format_line_matches_per_kind)


def format_lines_with_a_and_b(report: DataFrame) -> str:
    """The classic printout: 'Lines with a: N, Lines with b: M'."""
    counts = {r["needle"]: r["n_lines"] for r in report.collect()}
    return f"Lines with a: {counts.get('a', 0)}, Lines with b: {counts.get('b', 0)}"


def format_line_matches_per_kind(report: DataFrame) -> str:
    """One line per kind: 'log: Lines with a: N, Lines with b: M'."""
    counts: dict[str | None, dict[str, int]] = {}
    for r in report.orderBy("kind").collect():
        counts.setdefault(r["kind"], {})[r["needle"]] = r["n_lines"]
    return "\n".join(f"{kind or 'unknown'}: Lines with a: {n['a']}, Lines with b: {n['b']}" for kind, n in counts.items())


def match_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, needle, n_lines, n_total): lines with 'a' and 'b' per UTC day written."""
    return _needle_counts(_lines(spark, tables_dir).withColumn("day", _utc_day()), ["day"])


# ------------------------------------------------------------ text files


def save_word_counts(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Count single-space words over the corpus and save them as (word,count) text part files.

    Fails if ``output_dir`` already exists.
    """
    write_counts(word_count_space(spark, tables_dir), output_dir)


def word_count_to_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """(word, count): single-space word counts, saved as text part files and read back.

    The files go to ``output_dir`` (a new folder under the checkpoint folder
    by default); the rows returned are the ones read back from them.
    """
    output_dir = output_dir or workspace.fresh_dir(spark, "word-counts")
    save_word_counts(spark, tables_dir, output_dir)
    return read_counts(spark, output_dir)


def word_count_job(spark: SparkSession, input_path: str, output_path: str,
                   min_partitions: int | None = None) -> None:
    """Classic word count: text files in, (word,count) part files out; fails if the output exists."""
    lines = read_lines(spark, input_path, min_partitions)
    write_counts(W.word_count(lines, "space"), output_path)


def line_match_job(spark: SparkSession, input_path: str, needles: tuple[str, ...] = ("a", "b"),
                   min_partitions: int | None = None) -> DataFrame:
    """Classic line matching over text files: (needle, n_lines) for each needle, in one scan."""
    lines = read_lines(spark, input_path, min_partitions)
    counts = M.match_counts(lines, list(enumerate(needles)))
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(n).alias("needle")) for i, n in enumerate(needles)])
    names = spark.range(1).select(F.inline(pairs))
    return counts.join(names, counts["term_id"] == names["i"]).select("needle", "n_lines")
