"""Long term lists joined with lines, against plain containment."""

from __future__ import annotations

import random

from corpusmill.operators import matching, term_join
from corpusmill.plans import corpus, corpus_sql
from tests.oracle import assert_same


def test_join_equals_plain_containment(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcé", k=draw.randint(1, 6)))
    lines = [(i // 50, i % 50, " ".join(word() for _ in range(draw.randint(0, 12)))) for i in range(400)]
    lines += [(90, 0, None), (90, 1, ""), (90, 2, "smile 😀😀 100%_\\"), (90, 3, "a" * 20_000)]
    terms = [word() + draw.choice(["", " "]) + word() for _ in range(3000)]
    terms += ["", " ", None, "a", "é", "😀", "😀 ", "%", "_", "\\", "aaa", "A", "zzz", "ab", "ab", "a" * 19_999]
    rows = spark.createDataFrame(lines, "file_id long, line_no long, line string")
    catalogue = spark.createDataFrame(list(enumerate(terms)), "term_id long, term string")
    got = term_join.matching_lines(rows, catalogue, ["file_id", "line_no"]).collect()
    expected = [(i, f, n) for i, term in enumerate(terms) if term is not None for f, n, line in lines if line is not None and term in line]
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert term_join.matching_lines(rows, catalogue.limit(0), ["file_id", "line_no"]).count() == 0


def test_long_catalogues_are_joined(spark, odd, monkeypatch):
    monkeypatch.setattr(matching, "MAX_INLINE_TERMS", 3)
    assert_same(corpus.count_matching_lines(spark, odd), odd, corpus_sql.COUNT_MATCHING_LINES)
    assert_same(corpus.lines_matching_terms(spark, odd), odd, corpus_sql.LINES_MATCHING_TERMS)
