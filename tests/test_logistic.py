"""Logistic-regression jobs checked against NumPy replays and known values."""

from __future__ import annotations

import pathlib
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusmill import workspace
from corpusmill.operators import logistic as LR
from corpusmill.plans import points as P
from corpusmill.plans import shared as S

# First six start weights 2u - 1 of java.util.Random seeded with 42.
SEED42_START = [0.4551273600657362, 0.36644694351969087, -0.38256108933468047,
                -0.4458430198517267, 0.33109790358914726, 0.8067445293443565]

MODEL_SCHEMA = "model_id BIGINT, group_id BIGINT, dim INT, iterations INT, divisor DOUBLE, w ARRAY<DOUBLE>"
POINT_SCHEMA = "group_id BIGINT, y DOUBLE, x ARRAY<DOUBLE>"


def replay(x, y, w0, iterations, divisor):
    """Full-batch gradient descent in NumPy: the trace of (w, gradient) per iteration."""
    w = np.array(w0, dtype=float)
    out = [(w.copy(), None)]
    for _ in range(iterations):
        m = x @ w
        c = (1.0 / (1.0 + np.exp(-y * m)) - 1.0) * y
        g = x.T @ c
        w = w - g / divisor
        out.append((w.copy(), g))
    return out


def test_four_point_trace(spark):
    pts = spark.createDataFrame(
        [(1, 1.0, [1.0, 2.0]), (1, -1.0, [-1.0, -0.5]), (1, 1.0, [0.5, -1.0]), (1, -1.0, [0.0, 1.0])], POINT_SCHEMA
    )
    models = spark.createDataFrame([(1, 1, 2, 3, 1.0, [0.0, 0.0]), (4, 1, 2, 3, 4.0, [0.0, 0.0])], MODEL_SCHEMA)
    trace = {(r.model_id, r.iteration): r for r in LR.trace(spark, LR.train(spark, pts, models, 2)).collect()}
    expect = {
        (1, 1): [1.25, 0.25], (1, 2): [1.80352712, -0.322508894], (1, 3): [2.318214156, -0.410804245],
        (4, 1): [0.3125, 0.0625], (4, 2): [0.573881375, 0.062480879], (4, 3): [0.800706696, 0.03272821],
    }
    for key, w in expect.items():
        assert trace[key].w == pytest.approx(w, abs=1e-9)
    assert trace[(1, 1)].gradient == pytest.approx([-1.25, -0.25])
    assert trace[(1, 0)].gradient is None
    assert trace[(1, 0)].loss == pytest.approx(4 * np.log(2.0))


def test_label_zero_adds_nothing(spark):
    pts = spark.createDataFrame([(1, 0.0, [3.0, -2.0]), (1, 1.0, [1.0, 1.0])], POINT_SCHEMA)
    only = spark.createDataFrame([(1, 1.0, [1.0, 1.0])], POINT_SCHEMA)
    models = spark.createDataFrame([(1, 1, 2, 2, 1.0, [0.1, 0.2])], MODEL_SCHEMA)
    a = LR.final_weights(spark, LR.train(spark, pts, models, 2)).first().w
    b = LR.final_weights(spark, LR.train(spark, only, models, 2)).first().w
    assert a == pytest.approx(b, rel=1e-12)


def test_exp_overflow_is_harmless(spark):
    pts = spark.createDataFrame([(1, -1.0, [1e6, 1e6])], POINT_SCHEMA)
    models = spark.createDataFrame([(1, 1, 2, 1, 1.0, [1.0, 1.0])], MODEL_SCHEMA)
    tr = LR.trace(spark, LR.train(spark, pts, models, 2)).where("iteration = 1").first()
    assert all(np.isfinite(tr.gradient)) and tr.gradient == pytest.approx([1e6, 1e6])
    assert np.isfinite(tr.loss)


def _points_by_file(spark, tables):
    pts = P.parse_point_lines(spark, tables).orderBy("file_id", "line_no").toPandas()
    return {fid: (np.array(g.x.tolist(), dtype=float), g.y.to_numpy(dtype=float)) for fid, g in pts.groupby("file_id")}


def test_step_divisor_is_chosen_on_held_out_points(spark, odd):
    rows = P.parse_point_lines(spark, odd).collect()
    found = {(r.file_id, r.multiple): r for r in P.choose_step_divisor(spark, odd).collect()}
    files = {r.file_id for r in rows}
    assert set(found) == {(f, m) for f in files for m in (0.1, 1.0, 10.0, 100.0)}
    for file_id in files:
        points = [r for r in rows if r.file_id == file_id]
        x, y = np.array([r.x for r in points]), np.array([r.y for r in points])
        fold, losses = np.array([r.line_no % 5 for r in points]), {}
        for multiple in (0.1, 1.0, 10.0, 100.0):
            losses[multiple] = 0.0
            for held in range(5):
                out = fold == held
                with np.errstate(over="ignore"):
                    w = replay(x[~out], y[~out], np.zeros(x.shape[1]), 10, multiple * max((~out).sum(), 1))[-1][0]
                losses[multiple] += np.logaddexp(0, -y[out] * (x[out] @ w)).sum()
            assert found[file_id, multiple].held_out_loss == pytest.approx(losses[multiple], rel=1e-6)
            assert found[file_id, multiple].n_points == len(points)
        best = min(m for m in losses if losses[m] <= min(losses.values()) * (1 + 1e-9))
        assert [m for m in losses if found[file_id, m].best] == [best]


def test_tsv_training_covers_only_tab_files(spark, sf001):
    files = P.point_files(spark, sf001)
    tab6 = {r.file_id for r in files.where((F.col("delimiter") == "\t") & (F.col("dim") == 6)).collect()}
    got = P.train_tsv_points(spark, sf001)
    assert {r.file_id for r in got.select("file_id").distinct().collect()} <= tab6
    assert {r.feature_index for r in got.select("feature_index").distinct().collect()} <= set(range(6))


def test_csv_training_rejects_zero_divisor(spark, sf001):
    with pytest.raises(ValueError):
        P.train_csv_points_scaled(spark, sf001, divisor=0.0)


def test_embeddings_published_weights(spark, sf001):
    got = S.embeddings_fit_scaled(spark, sf001).where("feature_index < 3").orderBy("divisor", "feature_index")
    w = [round(r.weight, 6) for r in got.collect()]
    assert w == [1.567206, -1.370534, -0.189782, 0.007941, -0.011759, 0.003822]


def test_points_are_stored_in_blocks_without_loss(spark, scratch_dir):
    points = [(g, 1.0 if i % 3 else -1.0, [i / 50.0, float(g)]) for g in (1, 2) for i in range(60)] + [(1, None, [1.0, 1.0]), (1, 1.0, [None, 1.0])]
    models = spark.createDataFrame([(g, g, 2, 4, 10.0, [0.0, 0.0]) for g in (1, 2)], MODEL_SCHEMA)
    run = LR.train(spark, spark.createDataFrame(points, POINT_SCHEMA), models, 2, state_dir=f"{scratch_dir}/run")
    stored = spark.read.parquet(next(str(p) for p in pathlib.Path(f"{scratch_dir}/run").glob("points-*")))
    assert stored.count() < 60 and stored.agg(F.sum("n")).first()[0] == 122
    for r in LR.final_weights(spark, run).collect():
        own = [(y, x) for g, y, x in points if g == r.group_id and y is not None and None not in x]
        assert r.w == pytest.approx(replay(np.array([x for _, x in own]), np.array([y for y, _ in own]), [0.0, 0.0], 4, 10.0)[-1][0])


@pytest.mark.parametrize("dim", [3, 64])
def test_unequal_lengths_are_an_error(spark, dim):
    rows = spark.createDataFrame([([1.0] * dim, [2.0] * dim), ([1.0] * dim, [2.0] * (dim - 1))], "w array<double>, x array<double>")
    assert rows.limit(1).select(LR.dot(F.col("w"), F.col("x"))).first()[0] == 2.0 * dim
    with pytest.raises(Exception, match="differ in length"):
        rows.select(LR.dot(F.col("w"), F.col("x"))).collect()


def test_iterations_read_only_groups_in_training(spark, scratch_dir):
    points = spark.createDataFrame([(g, 1.0, [float(g)]) for g in (1, 2, 3)], POINT_SCHEMA)
    models = spark.createDataFrame([(1, 1, 1, 1, 1.0, [0.0]), (2, 2, 1, 6, 1.0, [0.0]), (3, 2, 1, 2, 1.0, [0.0])], MODEL_SCHEMA)
    result = LR.train(spark, points, models, 1, state_dir=f"{scratch_dir}/run")
    stored = spark.read.parquet(next(str(p) for p in pathlib.Path(f"{scratch_dir}/run").glob("points-*")))
    # A partition for each number of iterations; the group without a model isn't stored.
    assert {(r.until, r.group_id) for r in stored.collect()} == {(1, 1), (6, 2)}
    assert "PartitionFilters: [isnotnull(until" in stored.where("until >= 3")._jdf.queryExecution().toString()
    for r in LR.final_weights(spark, result).collect():
        steps = {1: 1, 2: 6, 3: 2}[r.model_id]
        assert r.w == pytest.approx(replay(np.array([[float(r.group_id)]]), np.array([1.0]), [0.0], steps, 1.0)[-1][0])


def test_tab_training_prints_its_weights(spark, sf0001, capsys):
    rows = P.train_tsv_points(spark, sf0001).toPandas().sort_values(["file_id", "feature_index"])
    printed = capsys.readouterr().out
    assert str(SEED42_START) in printed
    files = spark.read.parquet(f"{sf0001}/point_files.parquet").where("delimiter = '\t' AND dim = 6").select("file_id")
    points = P.parse_point_lines(spark, sf0001).join(files, "file_id").toPandas()
    assert set(rows.file_id) == set(points.file_id)
    for file_id, weights in rows.groupby("file_id").weight:
        own = points[points.file_id == file_id]
        expected = replay(np.array(own.x.tolist()), own.y.to_numpy(), SEED42_START, 3, 1.0)[-1][0]
        assert weights.tolist() == pytest.approx(expected, rel=1e-9) and str(weights.tolist()) in printed


def test_rows_are_stored_by_the_first_call(spark):
    key = uuid.uuid4().hex
    first = workspace.stored_once(spark, "rows", key, spark.range(3))
    again = workspace.stored_once(spark, "rows", key, spark.range(3).where(F.raise_error(F.lit("worked out again")).isNotNull()))
    assert sorted(r.id for r in first.collect()) == sorted(r.id for r in again.collect()) == [0, 1, 2]


def test_models_leave_out_the_fold_that_they_hold_out(spark, scratch_dir):
    points = [(1, i % 3, 1.0 if i % 4 else -1.0, [i / 10.0, 1.0]) for i in range(30)]
    models = [(k, 1, None if k == 3 else k, 2, 4, 10.0, [0.0, 0.0]) for k in range(4)]
    run = LR.train(spark, spark.createDataFrame(points, POINT_SCHEMA.replace("y", "fold INT, y", 1)),
                   spark.createDataFrame(models, MODEL_SCHEMA.replace("dim", "held_out INT, dim")), 2, state_dir=f"{scratch_dir}/run")
    stored = spark.read.parquet(next(str(p) for p in pathlib.Path(f"{scratch_dir}/run").glob("points-*")))
    assert stored.agg(F.sum("n")).first()[0] == 30  # not a copy for each model
    for r in LR.final_weights(spark, run).collect():
        own = [(y, x) for _, fold, y, x in points if fold != r.held_out]
        assert r.w == pytest.approx(replay(np.array([x for _, x in own]), np.array([y for y, _ in own]), [0.0, 0.0], 4, 10.0)[-1][0])
