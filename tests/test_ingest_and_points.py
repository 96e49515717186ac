"""Ingestion checks and point-file jobs checked against DuckDB statements."""

from __future__ import annotations

import os

import numpy as np
import pytest

from corpusmill.plans import ingest as I
from corpusmill.plans import ingest_sql as IQ
from corpusmill.plans import points as P
from corpusmill.plans import points_sql as PQ
from tests.oracle import assert_same

CASES = [
    ("text_line_ingest_check", I.text_line_ingest_check, IQ.TEXT_LINE_INGEST_CHECK),
    ("duplicate_line_report", I.duplicate_line_report, IQ.DUPLICATE_LINE_REPORT),
    ("late_line_report", I.late_line_report, IQ.LATE_LINE_REPORT),
    ("empty_files_report", I.empty_files_report, IQ.EMPTY_FILES_REPORT),
    ("point_lines_ingest_check", P.point_lines_ingest_check, IQ.POINT_LINES_INGEST_CHECK),
    ("parse_point_lines", P.parse_point_lines, PQ.PARSE_POINT_LINES),
    ("point_line_rejects", P.point_line_rejects, PQ.POINT_LINE_REJECTS),
    ("strict_point_file_check", P.strict_point_file_check, PQ.STRICT_POINT_FILE_CHECK),
    ("point_file_quality", P.point_file_quality, PQ.POINT_FILE_QUALITY),
    ("point_class_feature_means", P.point_class_feature_means, PQ.POINT_CLASS_FEATURE_MEANS),
    ("point_gradients", P.point_gradients, PQ.POINT_GRADIENTS),
    ("gradient_sum", P.gradient_sum, PQ.GRADIENT_SUM),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_and_rejects_cover_every_line(spark, request, which):
    tables = request.getfixturevalue(which)
    valid = P.parse_point_lines(spark, tables).select("file_id", "line_no")
    bad = P.point_line_rejects(spark, tables).select("file_id", "line_no")
    lines = P.P.current_point_lines(P.read_table(spark, tables, "point_lines")).select("file_id", "line_no")
    assert valid.intersect(bad).count() == 0
    assert valid.unionByName(bad).subtract(lines).count() == 0
    assert valid.count() + bad.count() == lines.count()


def test_point_file_reader_round_trip(spark, sf001, scratch_dir):
    """Each point file written out as text and read back gives the loader's points."""
    import os

    from pyspark.sql import functions as F

    from corpusmill.sources.points import current_point_lines, read_points_delimited
    from corpusmill.sources.tables import read_table

    files = P.point_files(spark, sf001).collect()
    lines = current_point_lines(read_table(spark, sf001, "point_lines")).where(F.col("line").isNotNull())
    strict = {r.file_id: r for r in P.strict_point_file_check(spark, sf001).collect()}
    loaded = P.parse_point_lines(spark, sf001)
    checked = 0
    for f in files:
        path = os.path.join(scratch_dir, f"file-{f.file_id}")
        (lines.where(F.col("file_id") == f.file_id).coalesce(1).sortWithinPartitions("line_no")
         .select("line").write.option("lineSep", "\n").text(path))
        got = read_points_delimited(spark, path, f.delimiter, f.dim, f.label_style, strict=False)
        want = loaded.where(F.col("file_id") == f.file_id)
        assert sorted((r.y, tuple(r.x)) for r in got.collect()) == sorted((r.y, tuple(r.x)) for r in want.collect())
        written = lines.where(F.col("file_id") == f.file_id).count()
        if not strict[f.file_id].ok and want.count() < written:
            with pytest.raises(Exception):
                read_points_delimited(spark, path, f.delimiter, f.dim, f.label_style).count()
        checked += 1
    assert checked == len(files) > 0


def test_training_from_a_file_path(spark, scratch_dir):
    # Made-up points; two lines are invalid on purpose, and one line ends in a lone CR.
    path, bad = os.path.join(scratch_dir, "points.csv"), os.path.join(scratch_dir, "bad")
    with open(path, "wb") as file:
        file.write(b"1,0.5,2\n-1,1,-1\r1,2,x\n1,-0.5,1\r\n1,2\n")
    x, y, w = np.array([[0.5, 2], [1, -1], [-0.5, 1]]), np.array([1, -1, 1]), np.zeros(2)
    for _ in range(4):
        w -= ((1 / (1 + np.exp(-y * (x @ w))) - 1) * y) @ x / 3
    found = P.train_point_file(spark, path, ",", 2, iterations=4, divisor=3.0, quarantine_path=bad)
    assert [r.weight for r in found.orderBy("feature_index").collect()] == pytest.approx(list(w))
    assert sorted((r.line, r.reason) for r in spark.read.parquet(bad).collect()) == [("1,2", "field_count"), ("1,2,x", "not_a_number")]
    with pytest.raises(ValueError):
        P.train_point_file(spark, path, ",", 2, divisor=0.0)


def test_invalid_lines_are_quarantined_when_training(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    P.train_tsv_points(spark, sf0001, iterations=1, quarantine_path=path)
    files = P.point_files(spark, sf0001).where("delimiter = '\t' AND dim = 6").select("file_id")
    expected = P.point_line_rejects(spark, sf0001).join(files, "file_id", "left_semi")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, expected.collect()))


def test_a_point_line_is_split_once(spark, sf0001):
    # Each use of the fields would otherwise repeat the split and the number checks.
    plan = P.parse_point_lines(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("split(") == 1
