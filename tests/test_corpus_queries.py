"""Corpus jobs checked against DuckDB statements of their results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpusmill.operators import lines
from corpusmill.operators import words as W
from corpusmill.plans import corpus as C
from corpusmill.plans import corpus_sql as Q
from tests.oracle import assert_same

CASES = [
    ("current_lines", C.current_lines, Q.CURRENT_LINES),
    ("tokenize_space", C.tokenize_space, Q.TOKENIZE_SPACE),
    ("tokenize_whitespace", C.tokenize_whitespace, Q.TOKENIZE_WHITESPACE),
    ("word_count_space", C.word_count_space, Q.WORD_COUNT_SPACE),
    ("word_count_whitespace", C.word_count_whitespace, Q.WORD_COUNT_WHITESPACE),
    ("merge_line_term_counts", C.merge_line_term_counts, Q.MERGE_LINE_TERM_COUNTS),
    ("word_count_per_file", C.word_count_per_file, Q.WORD_COUNT_PER_FILE),
    ("word_count_by_kind", C.word_count_by_kind, Q.WORD_COUNT_BY_KIND),
    ("top_words", C.top_words, Q.TOP_WORDS),
    ("top_words_per_file", C.top_words_per_file, Q.TOP_WORDS_PER_FILE),
    ("word_line_frequency", C.word_line_frequency, Q.WORD_LINE_FREQUENCY),
    ("tokenizer_comparison", C.tokenizer_comparison, Q.TOKENIZER_COMPARISON),
    ("lookup_word_counts", C.lookup_word_counts, Q.LOOKUP_WORD_COUNTS),
    ("the_and_a_report", C.the_and_a_report, Q.THE_AND_A_REPORT),
    ("distinct_words_per_file", C.distinct_words_per_file, Q.DISTINCT_WORDS_PER_FILE),
    ("tokens_per_line_stats", C.tokens_per_line_stats, Q.TOKENS_PER_LINE_STATS),
    ("count_matching_lines", C.count_matching_lines, Q.COUNT_MATCHING_LINES),
    ("lines_matching_terms", C.lines_matching_terms, Q.LINES_MATCHING_TERMS),
    ("match_counts_per_file", C.match_counts_per_file, Q.MATCH_COUNTS_PER_FILE),
    ("lines_with_a_and_b", C.lines_with_a_and_b, Q.LINES_WITH_A_AND_B),
    ("match_counts_by_day", C.match_counts_by_day, Q.MATCH_COUNTS_BY_DAY),
    ("word_count_by_day", C.word_count_by_day, Q.WORD_COUNT_BY_DAY),
    ("line_match_report_per_kind", C.line_match_report_per_kind, Q.LINE_MATCH_REPORT_PER_KIND),
    ("word_index", C.word_index, Q.WORD_INDEX),
    ("log_entries", C.log_entries, Q.LOG_ENTRIES),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_line_term_counts_flat(spark, request, which):
    tables = request.getfixturevalue(which)
    maps = C.line_term_counts(spark, tables)
    flat = maps.select("file_id", "line_no", F.explode_outer("counts").alias("word", "n"))
    assert_same(flat, tables, Q.LINE_TERM_COUNTS_FLAT)


def test_more_lines_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 100)
    now = F.timestamp_seconds(F.lit(0))
    delivered = spark.range(2000).select(
        (F.col("id") % 3).alias("file_id"), F.col("id").alias("line_no"), F.lit("a").alias("line"), now.alias("written_at"), now.alias("ingested_at")
    )
    current = lines.current_lines(delivered)
    assert current.rdd.getNumPartitions() == 21
    assert current.count() == 2000


def test_reports_are_printed(spark, sf001, capsys):
    counts = {r.needle: r.n_lines for r in C.lines_with_a_and_b(spark, sf001).collect()}
    assert f"Lines with a: {counts['a']}, Lines with b: {counts['b']}" in capsys.readouterr().out
    counts = {r.word: r["count"] for r in C.the_and_a_report(spark, sf001).collect()}
    assert f"Count of the: {counts['the']}\nCount of a: {counts['a']}" in capsys.readouterr().out
    C.line_match_report_per_kind(spark, sf001)
    assert "log: Lines with a: " in capsys.readouterr().out


def test_log_entries_span_blocks(spark, monkeypatch):
    from corpusmill.operators import entries

    monkeypatch.setattr(entries, "BLOCK_LINES", 2)
    # Log lines made up for the test.
    texts = ["lost", " 2026-03-01 00:00:01,500 WARN [w 1] slow", None, "more", "", "2026-02-30 00:00:00,000 INFO [w] no such day",
             "2026-03-01 00:00:02,000 INFO [w-2] done"]
    lines = spark.createDataFrame([(1, 3 * i, t) for i, t in enumerate(texts)], "file_id BIGINT, line_no BIGINT, line STRING")
    found = entries.log_entries(lines).orderBy("line_no").selectExpr("line_no", "unix_millis(logged_at) AS at", "level", "worker", "n_lines", "text")
    assert [tuple(r) for r in found.collect()] == [
        (0, None, None, None, 1, "lost"),
        (3, 1772323201500, "WARN", "w 1", 5, "\n".join([texts[1], "more", "", texts[5]])),
        (18, 1772323202000, "INFO", "w-2", 1, texts[6]),
    ]


def test_term_batches_match_single_pass(spark, monkeypatch):
    from corpusmill.operators import matching as M

    lines = spark.createDataFrame(
        [(1, "abc"), (2, ""), (3, None), (4, "b a"), (5, "ccc")], "line_no BIGINT, line STRING"
    )
    terms = [(0, "a"), (1, "b"), (2, ""), (3, None), (4, "cc"), (5, "zz")]
    one = M.match_counts(lines, terms).collect()
    pairs = M.matching_pairs(lines, [t for t in terms if t[1] is not None], ["line_no"]).collect()
    monkeypatch.setattr(M, "MAX_INLINE_TERMS", 4)
    assert sorted(M.match_counts(lines, terms).collect()) == sorted(one)
    assert sorted(M.matching_pairs(lines, [t for t in terms if t[1] is not None], ["line_no"]).collect()) == sorted(pairs)
    assert {r.term_id: r.n_lines for r in one} == {0: 2, 1: 2, 2: 4, 3: 0, 4: 1, 5: 0}


def test_bags_of_words_need_no_shuffle(spark):
    texts = ["b a b", " a", "", "   ", None, "x\ty x  x"]
    lines = spark.createDataFrame(list(enumerate(texts)), "id long, line string")
    bags = W.line_term_counts(lines, ["id"])
    assert [r.counts for r in bags.orderBy("id").collect()] == [{"a": 1, "b": 2}, {"": 1, "a": 1}, {"": 1}, {}, {}, {"x": 3, "y": 1}]
    assert "Exchange" not in bags._jdf.queryExecution().executedPlan().toString()


def test_lines_with_equal_keys_share_a_bag(spark):
    lines = spark.createDataFrame([(1, "a b"), (1, "b"), (2, ""), (3, None), (3, "c")], "id long, line string")
    bags = W.gathered_term_counts(lines, ["id"])
    # Lines are shuffled, not their words.
    assert bags._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r.id: r.counts for r in bags.collect()} == {1: {"a": 1, "b": 2}, 2: {"": 1}, 3: {"c": 1}}
