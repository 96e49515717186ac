"""Log reports, line history and word use, against DuckDB statements of their results."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from corpusmill.operators.lines import current_lines
from corpusmill.plans import history, logs, word_use
from corpusmill.sources.tables import read_table
from tests.oracle import assert_same, spark_rows

CASES = {
    "log_incidents": (logs.log_incidents, logs.LOG_INCIDENTS),
    "log_message_patterns": (logs.log_message_patterns, logs.LOG_MESSAGE_PATTERNS),
    "line_history": (history.line_history, history.LINE_HISTORY),
    "word_collocations": (word_use.word_collocations, word_use.WORD_COLLOCATIONS),
    "search_files": (word_use.search_files, word_use.SEARCH_FILES),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name):
    job, sql = CASES[name]
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_history_gives_the_corpus_of_any_moment(spark, odd):
    kept = history.line_history(spark, odd)
    lines = read_table(spark, odd, "text_lines")
    for moment in (datetime(2026, 3, 10), datetime(2026, 3, 20, 12), datetime(2027, 1, 1)):
        expected = current_lines(lines.where(F.col("ingested_at") <= F.lit(moment))).select("file_id", "line_no", "line")
        assert spark_rows(history.lines_as_of(kept, moment)) == spark_rows(expected)


def test_errors_ten_minutes_apart_are_one_incident(spark, monkeypatch):
    # Log entries made up for the test: exactly ten minutes apart, then a microsecond more.
    times = ["2026-03-01 00:09:59.999999", "2026-03-01 00:19:59.999999", "2026-03-01 00:30:00"]
    entries = spark.createDataFrame([(1, i, t, "ERROR", f"w{i}") for i, t in enumerate(times)], "file_id long, line_no long, at string, level string, worker string")
    monkeypatch.setattr(logs, "log_entries", lambda *_: entries.withColumn("logged_at", F.col("at").cast("timestamp")))
    found = logs.log_incidents(spark, "").orderBy("started_at").collect()
    assert [(r.n_errors, r.workers, r.first_line_no) for r in found] == [(2, ["w0", "w1"], 0), (1, ["w2"], 2)]
