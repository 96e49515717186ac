"""Incremental and streaming jobs: final tables, arrival order, restarts and replays."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusmill import workspace
from corpusmill.plans import corpus_sql as Q
from corpusmill.plans import points as P
from corpusmill.plans import streams as ST
from corpusmill.plans import streams_sql as SQ
from corpusmill.sources.tables import read_table
from corpusmill.streaming import changes
from corpusmill.streaming.current_counts import CurrentLineCounts
from corpusmill.streaming.incremental import HourlyWordCounts
from tests.oracle import assert_same


def _split_table(spark, tables_dir, name, out_dir, parts, seed=7):
    """Copy table ``name`` into ``out_dir/<name>.parquet/`` as ``parts`` files of shuffled rows."""
    rows = read_table(spark, tables_dir, name).withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    rows.repartition(parts).write.parquet(os.path.join(out_dir, f"{name}.parquet"))


def _batches(spark, path):
    return [n for n in workspace.list_names(spark, path) if n.startswith("batch=")]


def test_upsert_matches_batch_and_is_idempotent(spark, sf001, scratch_dir):
    state = os.path.join(scratch_dir, "upsert")
    assert_same(ST.word_count_upsert(spark, sf001, state), sf001, Q.WORD_COUNT_SPACE)
    before = _batches(spark, f"{state}/tables/counts/changes")
    assert_same(ST.word_count_upsert(spark, sf001, state), sf001, Q.WORD_COUNT_SPACE)
    assert _batches(spark, f"{state}/tables/counts/changes") == before


def test_replayed_and_merged_batches_change_nothing(spark, odd, scratch_dir, monkeypatch):
    monkeypatch.setattr(changes, "MERGE_EVERY", 2)
    root = os.path.join(scratch_dir, "c")
    counter = CurrentLineCounts(spark, root, ST.space_words, ["word"], "word STRING")
    rows = read_table(spark, odd, "text_lines")
    for batch in range(5):
        part = rows.where(F.pmod(F.xxhash64("line", "ingested_at"), F.lit(5)) == batch)
        counter.merge(part, batch)
        counter.merge(part, batch)
    assert_same(counter.counts(), odd, Q.WORD_COUNT_SPACE)
    assert _batches(spark, f"{root}/counts/merged") == ["batch=1", "batch=3"]


def test_a_small_batch_writes_little(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "c")
    counter = CurrentLineCounts(spark, root, ST.space_words, ["word"], "word STRING")
    rows = read_table(spark, sf001, "text_lines")
    counter.merge(rows, 0)
    again = rows.limit(3).withColumn("line", F.lit("three new words")).withColumn("ingested_at", F.expr("timestamp'2030-01-01'"))
    counter.merge(again, 1)
    assert spark.read.parquet(f"{root}/lines/changes").where("batch = 1").count() == 3
    assert spark.read.parquet(f"{root}/counts/changes").where("batch = 1").count() < 500


def test_word_count_stream_any_order_and_restart(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    staged = os.path.join(scratch_dir, "staged")
    _split_table(spark, odd, "text_lines", staged, 5)
    table_dir = os.path.join(src, "text_lines.parquet")
    os.makedirs(table_dir)
    parts = sorted(n for n in os.listdir(os.path.join(staged, "text_lines.parquet")) if n.startswith("part-"))
    state = os.path.join(scratch_dir, "state")
    for n in parts[:2]:
        os.rename(os.path.join(staged, "text_lines.parquet", n), os.path.join(table_dir, n))
    ST.word_count_stream(spark, src, state, max_files_per_trigger=1)
    for n in parts[2:]:
        os.rename(os.path.join(staged, "text_lines.parquet", n), os.path.join(table_dir, n))
    got = ST.word_count_stream(spark, src, state, max_files_per_trigger=1)
    assert_same(got, odd, Q.WORD_COUNT_SPACE)
    assert len(_batches(spark, f"{state}/tables/lines/changes")) == 5


def test_match_counts_stream(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _split_table(spark, odd, "text_lines", src, 3)
    _split_table(spark, odd, "search_terms", src, 1)
    got = ST.match_counts_stream(spark, src, os.path.join(scratch_dir, "s"), max_files_per_trigger=1)
    assert_same(got, odd, Q.COUNT_MATCHING_LINES)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_stream(spark, request, which, scratch_dir):
    tables = request.getfixturevalue(which)
    state = os.path.join(scratch_dir, "h")
    assert_same(ST.hourly_word_count_stream(spark, tables, state), tables, SQ.HOURLY_WORD_COUNT_STREAM)
    late = ST.hourly_late_rows(spark, tables, state)
    assert late.where(F.col("written_at").isNotNull()).where(
        F.unix_micros("first_ingested") <= F.unix_micros("written_at")).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_point_stream_validation(spark, request, which, scratch_dir):
    tables = request.getfixturevalue(which)
    assert_same(ST.point_lines_stream_validate(spark, tables, os.path.join(scratch_dir, "v")),
                tables, SQ.POINT_LINES_STREAM_VALIDATE)


def test_retrain_matches_batch_fit(spark, sf001, scratch_dir):
    got = ST.retrain_on_new_points(spark, sf001, os.path.join(scratch_dir, "r")).toPandas()
    want = P.fit_logistic_scaled_per_file(spark, sf001).toPandas()
    got = got.sort_values(["file_id", "feature_index"])
    want = want.sort_values(["file_id", "feature_index"])
    np.testing.assert_allclose(got.weight.to_numpy(), want.weight.to_numpy(), rtol=1e-9)
    last = read_table(spark, sf001, "point_lines").groupBy("file_id").agg(F.max("ingested_at").alias("t"))
    joined = spark.createDataFrame(got[["file_id", "trained_through"]].drop_duplicates()).join(last, "file_id")
    assert joined.where(F.col("trained_through") != F.col("t")).count() == 0


def test_online_stream_first_step(spark, sf001, scratch_dir):
    # The single-file source arrives as one batch, so every file takes one step.
    got = ST.online_logistic_stream(spark, sf001, os.path.join(scratch_dir, "o")).toPandas()
    assert set(got.n_steps) == {1}
    # One batch from zero weights: w = -gradient / n, the scaled first step.
    want = P.fit_logistic_scaled_per_file(spark, sf001, iterations=1).toPandas()
    got = got.sort_values(["file_id", "feature_index"])
    want = want.sort_values(["file_id", "feature_index"])
    assert list(got.file_id) == list(want.file_id)
    np.testing.assert_allclose(got.weight.to_numpy(), want.weight.to_numpy(), rtol=1e-9)


JOBS = {
    "text_lines": [ST.word_count_upsert, ST.hourly_word_count_stream],
    "point_lines": [ST.retrain_on_new_points, ST.point_lines_stream_validate],
}


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize("table, job", [(t, j) for t, jobs in JOBS.items() for j in jobs])
def test_files_in_any_order_give_the_same_result(spark, sf0001, scratch_dir, table, job, newest_first):
    """Two runs, the second with another file of earlier or later deliveries, equal one run over everything."""
    rows = read_table(spark, sf0001, table)
    middle = rows.agg(F.expr("percentile_approx(unix_micros(ingested_at), 0.5)")).first()[0]
    first = (F.unix_micros("ingested_at") > middle) == newest_first
    grown, whole = os.path.join(scratch_dir, "grown"), os.path.join(scratch_dir, "whole")
    for folder in (grown, whole):
        read_table(spark, sf0001, "point_files").write.parquet(os.path.join(folder, "point_files.parquet"))
    rows.write.parquet(os.path.join(whole, f"{table}.parquet"))
    rows.where(first).write.parquet(os.path.join(grown, f"{table}.parquet"))
    job(spark, grown, os.path.join(scratch_dir, "a")).count()
    rows.where(~first).write.mode("append").parquet(os.path.join(grown, f"{table}.parquet"))
    got, want = job(spark, grown, os.path.join(scratch_dir, "a")), job(spark, whole, os.path.join(scratch_dir, "b"))
    key = lambda r: tuple(round(v, 9) if isinstance(v, float) else str(v) for v in r)
    assert got.count() > 0
    assert sorted(map(key, got.collect()), key=str) == sorted(map(key, want.collect()), key=str)


def test_closed_windows_are_emitted_and_corrected(spark, scratch_dir):
    """Lines made up for the test: the second file holds an earlier delivery for a window that was emitted before."""
    hourly = HourlyWordCounts(spark, scratch_dir)
    line = lambda no, text, written, ingested: (1, no, text, f"2026-03-01 {written}", f"2026-03-01 {ingested}")
    frame = lambda *rows: spark.createDataFrame(rows, "file_id long, line_no long, line string, w string, i string").selectExpr(
        "file_id", "line_no", "line", "timestamp(w) written_at", "timestamp(i) ingested_at"
    )
    counts = lambda df: {(r.window_start.hour, r.word): r["count"] for r in df.collect()}
    hourly.merge(frame(line(0, "a b", "10:05:00", "10:06:00"), line(1, "late", "10:10:00", "13:30:00"), line(2, "c", "13:20:00", "13:30:00")), 0)
    assert counts(hourly.emitted()) == {(10, "a"): 1, (10, "b"): 1}
    assert [r.line for r in hourly.late().collect()] == ["late"]
    hourly.merge(frame(line(1, "late", "10:10:00", "10:20:00"), line(3, "a", "10:30:00", "10:31:00")), 1)
    assert counts(hourly.emitted()) == {(10, "a"): 2, (10, "b"): 1, (10, "late"): 1}
    assert counts(hourly.windows()) == counts(hourly.emitted()) | {(13, "c"): 1}
    assert hourly.late().count() == 0


def test_changed_input_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.parquet")
    spark.range(3).write.parquet(path)
    workspace.check_unchanged(spark, scratch_dir + "/state", [path])
    workspace.check_unchanged(spark, scratch_dir + "/state", [path])
    spark.range(5).write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="changed"):
        workspace.check_unchanged(spark, scratch_dir + "/state", [path])


def test_markers_are_never_replaced(spark, scratch_dir):
    workspace.write_marker(spark, f"{scratch_dir}/m/one", "first")
    with pytest.raises(Exception):
        workspace.write_marker(spark, f"{scratch_dir}/m/one", "second")
    assert workspace.read_marker(spark, f"{scratch_dir}/m/one") == "first"
