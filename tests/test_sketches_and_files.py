"""Sketch estimates checked against exact counts; text and count files round-tripped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpusmill.plans import corpus as C
from corpusmill.plans import corpus_sql as Q
from corpusmill.plans import sketches as K
from corpusmill.sources.count_files import read_counts, write_counts
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_estimates(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {r.file_id: r.n_distinct for r in C.distinct_words_per_file(spark, tables).collect() if r.n_tokens > 0}
    est = {r.file_id: r.est_distinct for r in K.approx_distinct_words_per_file(spark, tables).collect()}
    assert set(est) == set(exact)
    for fid, n in exact.items():
        if n < 100:
            assert est[fid] == n
        else:
            assert abs(est[fid] - n) <= 0.05 * n
    total = C.word_count_whitespace(spark, tables).count()
    got = K.approx_distinct_words_total(spark, tables).first().est_distinct
    assert abs(got - total) <= 0.02 * total


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters(spark, request, which):
    tables = request.getfixturevalue(which)
    counts = {r.word: r["count"] for r in C.word_count_whitespace(spark, tables).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_count for r in K.heavy_hitter_words(spark, tables).collect()}
    for word, n in counts.items():
        if n >= 0.01 * total:
            assert word in got
        if n < 0.009 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.001 * total


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_token_quantiles(spark, request, which):
    tables = request.getfixturevalue(which)
    from corpusmill.operators import lines as L
    from corpusmill.operators import words as W
    lines = L.current_lines(C.read_table(spark, tables, "text_lines")).where(F.col("line").isNotNull())
    kinds = C.read_table(spark, tables, "corpus_files").select("file_id", "kind")
    per_line = W.line_token_stats(lines.join(kinds, "file_id", "left"), "whitespace").select("kind", "n_tokens")
    by_kind = per_line.toPandas().groupby("kind", dropna=False)
    for r in K.approx_tokens_per_line_quantiles(spark, tables).collect():
        values = sorted(by_kind.get_group(r.kind).n_tokens)
        n = len(values)
        below = sum(v < r.value for v in values)
        at_most = sum(v <= r.value for v in values)
        target = r.q * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_word_count_files_round_trip(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(C.word_count_to_files(spark, tables), tables, Q.WORD_COUNT_SPACE)


def test_counts_with_commas_and_cr(spark, scratch_dir):
    # Made-up words holding the characters the format does not escape.
    rows = [("a,b", 3), ("(x)", 1), ("", 5), ("cr\r", 2), ("sp ace", 7), ("x,1)", 4)]
    df = spark.createDataFrame(rows, "word STRING, count BIGINT")
    path = os.path.join(scratch_dir, "counts")
    write_counts(df, path)
    assert sorted(tuple(r) for r in read_counts(spark, path).collect()) == sorted(rows)
    with pytest.raises(Exception):
        write_counts(df, path)


def test_bad_count_line_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write("(ok,1)\nnot a count\n")
    with pytest.raises(Exception):
        read_counts(spark, path).collect()


def test_classic_jobs_on_text_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    # Made-up lines covering the tokenizer edge cases.
    with open(os.path.join(folder, "t.txt"), "w") as f:
        f.write("the cat and the bat\na  b\n a\na b \n\n  \nThe\tthe,\n")
    out = os.path.join(scratch_dir, "out")
    C.word_count_job(spark, folder, out)
    got = {r.word: r["count"] for r in read_counts(spark, out).collect()}
    assert got == {"the": 2, "cat": 1, "and": 1, "bat": 1, "a": 3, "": 3, "b": 2, "The\tthe,": 1}
    lm = {r.needle: r.n_lines for r in C.line_match_job(spark, folder).collect()}
    assert lm == {"a": 4, "b": 3}
