"""Binary logistic regression by full-batch gradient descent, many models at once.

For a point (y, x) and weights w the log-loss gradient is ``c * x`` with
``c = (1 / (1 + exp(-y * w.x)) - 1) * y``. Gradients are summed over the
points (not averaged), there is no intercept or regularisation, and each
iteration subtracts ``gradient / divisor``. A label of 0 contributes nothing.

``train`` fits any number of models in one pass per iteration. Points carry
a ``group_id`` (the file they came from, or a generated set); models name the
group they train on. The points are stored once in blocks, each a matrix of up
to some thousand points of one group. Each iteration joins the blocks with the
current models of their ``group_id``, so that a block is read once for all of
them, multiplies matrices in the tasks, and sums the blocks' gradients per model. A group holding a third of all points is many
blocks, spread over the tasks; the model table is small and Spark broadcasts it
when its size allows, falling back to a shuffled join with skew splitting
otherwise.

After each iteration the model table is written as a Parquet snapshot in the
run's state folder. That cuts the lineage, survives lost executors, and lets
a stopped run resume from its last completed iteration.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill import workspace

# Largest model table (estimated bytes) sent to every task instead of shuffled.
BROADCAST_BYTES = 64 * 1024 * 1024

# Most bytes of models that go along with a block of points; a group with more is read several times.
PACK_BYTES = 8 * 1024 * 1024

# Points of one group in a row: ``n`` of them, with ``dim`` features each, as bytes of doubles.
BLOCK_SCHEMA = "group_id BIGINT, fold INT, n BIGINT, dim INT, y BINARY, x BINARY, until INT"

# Spark reads a row group of such long rows at once, so these are small.
ROW_GROUP_BYTES = 16 * 1024 * 1024


def dot(w: Column, x: Column) -> Column:
    """w . x for two arrays of doubles; arrays of different lengths are an error."""
    total = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    unequal = F.raise_error(F.lit("weights and features differ in length")).cast("double")
    return F.when(F.size(w) != F.size(x), unequal).otherwise(total)


def coefficient(y: Column, margin: Column) -> Column:
    """c = (1 / (1 + exp(-y * margin)) - 1) * y; overflow of exp gives c = -y."""
    return (F.lit(1.0) / (F.lit(1.0) + F.exp(-y * margin)) - F.lit(1.0)) * y


def log_loss(y: Column, margin: Column) -> Column:
    """log(1 + exp(-y * margin)) without overflow."""
    z = -y * margin
    return F.when(z > 0, z + F.log1p(F.exp(-z))).otherwise(F.log1p(F.exp(z)))


def point_gradients(points: DataFrame, w: Column) -> DataFrame:
    """Adds ``c`` and ``gradient`` (c * x) for weights ``w`` (a column or literal array)."""
    c = coefficient(F.col("y"), dot(w, F.col("x")))
    return points.withColumn("c", c).withColumn("gradient", F.transform("x", lambda v: v * F.col("c")))


def summed_gradient(frame: DataFrame, keys: list[str], sums: dict[str, Column] | None = None) -> DataFrame:
    """(keys..., gradient ARRAY<DOUBLE>, sums...) with gradient = sum of c * x per group.

    ``frame`` needs ``c``, ``x`` and ``dim`` (features of the group); the
    gradient array has ``dim`` entries. ``sums`` names per-row values that
    are summed per group alongside the gradient (as doubles).

    Points are exploded into one row per feature (and per extra sum) and
    summed per (group, position): a single pass over the points whose partial
    aggregation sends at most groups x positions rows per task to the shuffle,
    and whose generated code stays small at any number of features.
    """
    sums = sums or {}
    # Positions 0..E-1 hold the extra sums, E.. the gradient terms.
    n_extra = len(sums)
    values = F.transform("x", lambda v: F.col("c") * v)
    if sums:
        values = F.concat(F.array(*[expr.cast("double") for expr in sums.values()]), values)
    exploded = frame.select(*keys, "dim", F.posexplode(values).alias("j", "v"))
    per_j = exploded.groupBy(*keys, "j").agg(F.sum("v").alias("s"), F.max("dim").alias("dim"))
    per_key = per_j.groupBy(*keys).agg(
        F.max("dim").alias("dim"), F.sort_array(F.collect_list(F.struct("j", "s"))).alias("e")
    )
    ordered = F.transform("e", lambda t: t["s"])
    named = [F.get(ordered, i).alias(name) for i, name in enumerate(sums)]
    return per_key.select(*keys, F.slice(ordered, n_extra + 1, F.col("dim")).alias("gradient"), *named)


@dataclass
class TrainResult:
    """Where a training run keeps its tables."""

    state_dir: str
    iterations: int
    snapshot_paths: list[str]
    final_loss: bool = True

    @property
    def finished(self) -> bool:
        return len(self.snapshot_paths) == self.iterations + (2 if self.final_loss else 1)

    def snapshots(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SNAPSHOT_SCHEMA).parquet(*self.snapshot_paths)


MODEL_COLUMNS = ("model_id", "group_id", "held_out", "dim", "iterations", "divisor", "w")


def _commits(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Committed iterations of a run and the snapshot folder each commit names."""
    out = {}
    for name in workspace.list_names(spark, f"{state_dir}/commits"):
        if name.startswith("iter-"):
            out[int(name.split("-")[1])] = workspace.read_marker(spark, f"{state_dir}/commits/{name}")
    return out


def _write_snapshot(spark: SparkSession, state_dir: str, k: int, frame: DataFrame) -> str:
    path = f"{state_dir}/snapshots/iter-{k}-{uuid.uuid4().hex[:8]}"
    frame.withColumn("iteration", F.lit(k)).write.mode("errorifexists").parquet(path)
    marker = f"{state_dir}/commits/iter-{k}"
    try:
        workspace.write_marker(spark, marker, path)
    except Exception:
        # Another run over the same state committed this iteration first; its
        # snapshot is the one that counts.
        if not workspace.path_exists(spark, marker):
            raise
        return workspace.read_marker(spark, marker)
    return path


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring points of one group and fold (group_id, fold, y, x, until) as rows of ``BLOCK_SCHEMA``.

    A point with a null label or feature counts in ``n`` but isn't in the matrix.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        group, fold, y, x, until = (batch.column(name) for name in ("group_id", "fold", "y", "x", "until"))
        sizes, values = pc.list_value_length(x).to_numpy(zero_copy_only=False), pc.list_flatten(x)
        whole = ~y.is_null().to_numpy(zero_copy_only=False)
        if values.null_count:
            whole[pc.list_parent_indices(x).filter(values.is_null()).to_numpy()] = False
        ids, ends = group.to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
        labels, features = y.to_numpy(zero_copy_only=False), values.to_numpy(zero_copy_only=False)
        folds = fold.fill_null(-1).to_numpy()
        cuts = np.flatnonzero((ids[1:] != ids[:-1]) | (folds[1:] != folds[:-1]) | (sizes[1:] != sizes[:-1])) + 1
        rows = []
        for start, stop in zip([0, *cuts], [*cuts, len(ids)]):
            kept, dim = whole[start:stop], int(sizes[start])
            matrix = features[ends[start]:ends[stop]].reshape(stop - start, dim)
            rows.append((int(ids[start]), fold[int(start)].as_py(), int(stop - start), dim, labels[start:stop][kept].tobytes(), matrix[kept].tobytes(), until[int(start)].as_py()))
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                                         ["group_id", "fold", "n", "dim", "y", "x", "until"])


def _block_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(model_id, dim, x, loss, n): summed gradient ``x`` and loss of each of ``models`` on the blocks of a batch.

    A model leaves out the blocks of the fold that it holds out.
    """
    for batch in batches:
        sums: dict[int, list] = {}
        for row in range(batch.num_rows):
            fold, n, dim, y, x, models = (batch.column(name)[row] for name in ("fold", "n", "dim", "y", "x", "models"))
            fold, n, dim, models = fold.as_py(), n.as_py(), dim.as_py(), models.values
            labels = np.frombuffer(y.as_buffer())
            points = np.frombuffer(x.as_buffer()).reshape(len(labels), dim)
            ids, held, w = (models.field(name) for name in ("model_id", "held_out", "w"))
            for model, held_out, weights in zip(ids.to_pylist(), held.to_pylist(), w):
                if held_out is not None and held_out == fold:
                    continue
                weights = weights.values.to_numpy(zero_copy_only=False)
                if len(weights) != dim:
                    raise ValueError("weights and features differ in length")
                with np.errstate(all="ignore"):  # exp may overflow, which gives c = -y
                    z = -labels * (points @ weights)
                    gradient = ((1.0 / (1.0 + np.exp(z)) - 1.0) * labels) @ points
                    loss = float((np.maximum(z, 0.0) + np.log1p(np.exp(-np.abs(z)))).sum())
                    total = sums.setdefault(model, [np.zeros(dim), 0.0, 0])
                    total[0] = total[0] + gradient
                total[1] += loss
                total[2] += n
        yield pa.RecordBatch.from_arrays([
            pa.array(list(sums), pa.int64()), pa.array([len(g) for g, _, _ in sums.values()], pa.int32()),
            pa.array([g for g, _, _ in sums.values()], pa.list_(pa.float64())),
            pa.array([loss for _, loss, _ in sums.values()], pa.float64()), pa.array([n for _, _, n in sums.values()], pa.int64()),
        ], ["model_id", "dim", "x", "loss", "n"])


def _optional(frame: DataFrame, name: str) -> Column:
    """The integer column ``name`` of ``frame``, null if it has none."""
    return (F.col(name) if name in frame.columns else F.lit(None)).cast("int").alias(name)


def _stored_points(spark: SparkSession, state_dir: str, points: DataFrame, needed: DataFrame | None) -> DataFrame:
    """The training points in blocks, written once to the run's state folder and read from there.

    Every iteration rereads them, so parsing happens once, the lineage stays
    short, and a resumed run trains on exactly the same points. ``needed`` has
    the number of iterations ``until`` which each group is needed; points of
    other groups are left out. It partitions the table, so that an iteration
    reads only groups that are still training. Without it, ``until`` is null.
    """
    marker = f"{state_dir}/commits/points"
    stored = spark.read.schema(BLOCK_SCHEMA)
    if workspace.path_exists(spark, marker):
        return stored.parquet(workspace.read_marker(spark, marker))
    path = f"{state_dir}/points-{uuid.uuid4().hex[:8]}"
    points = points.select(
        F.col("group_id").cast("bigint").alias("group_id"), _optional(points, "fold"), F.col("y").cast("double").alias("y"), F.col("x").cast("array<double>").alias("x")
    ).where(F.col("group_id").isNotNull() & F.col("x").isNotNull())
    points = points.withColumn("until", F.lit(None).cast("int")) if needed is None else points.join(needed, "group_id")
    # Brings a group's points together, but splits large groups between tasks.
    near = points.select("group_id", "fold", "y", "x", "until").hint("rebalance", F.col("until"), F.col("group_id"))
    blocks = near.sortWithinPartitions("until", "group_id", "fold").mapInArrow(_blocks, BLOCK_SCHEMA)
    writer = blocks.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES)
    (writer if needed is None else writer.partitionBy("until")).parquet(path)
    try:
        workspace.write_marker(spark, marker, path)
    except Exception:
        if not workspace.path_exists(spark, marker):
            raise
        path = workspace.read_marker(spark, marker)
    return stored.parquet(path)


def _write_start(spark: SparkSession, state_dir: str, models: DataFrame) -> str:
    return _write_snapshot(spark, state_dir, 0, models.select(
        F.col("model_id").cast("bigint"), F.col("group_id").cast("bigint"), _optional(models, "held_out"), F.col("dim").cast("int"),
        F.col("iterations").cast("int"), F.col("divisor").cast("double"),
        F.col("w").cast("array<double>").alias("w"),
        F.lit(None).cast("array<double>").alias("gradient"),
        F.lit(None).cast("double").alias("loss_before"),
        F.lit(None).cast("bigint").alias("n_points"),
    ))


SNAPSHOT_SCHEMA = (
    "model_id BIGINT, group_id BIGINT, held_out INT, dim INT, iterations INT, divisor DOUBLE, w ARRAY<DOUBLE>, "
    "gradient ARRAY<DOUBLE>, loss_before DOUBLE, n_points BIGINT, iteration INT"
)


def train(spark: SparkSession, points: DataFrame, models: DataFrame | Callable[[DataFrame], DataFrame],
          max_dim: int, state_dir: str | None = None, stop_after: int | None = None,
          final_loss: bool = True) -> TrainResult:
    """Fit every model in ``models`` on the points of its group.

    ``points``: (group_id, y DOUBLE, x ARRAY<DOUBLE>), with a number ``fold`` if models hold some out.
    ``models``: (model_id, group_id, dim, iterations, divisor, w): start weights
    ``w`` with ``dim`` entries, ``iterations`` steps of ``w -= gradient / divisor``.
    A model with a value in ``held_out`` doesn't train on the points of that fold.
    It may also be a function returning that table from the number of points
    per group (group_id, n_points), for start values that depend on it.

    Iteration k reads snapshot k-1, computes each model's summed gradient,
    loss and point count at those weights, and writes snapshot k holding
    (model_id, w_k, gradient_k, loss at w_{k-1}, n_points). A model whose
    ``iterations`` are done keeps its weights. One pass after the last
    iteration records the loss at the final weights.

    Each snapshot is written to a new folder and then committed by a marker
    naming it, so a crash mid-write leaves nothing half-visible. Given the
    ``state_dir`` of an interrupted run, training resumes after the last
    committed iteration; a finished run is not trained again. ``stop_after``
    ends the run after that many iterations, as a stop would. Without
    ``final_loss`` the closing loss pass is skipped.

    Every model needs at least one point in its group; models without points
    are left out of the iteration passes.
    """
    state_dir = state_dir or workspace.fresh_dir(spark, "training")
    commits = _commits(spark, state_dir)
    needed = None
    if not callable(models):
        if 0 not in commits:
            commits[0] = _write_start(spark, state_dir, models)
        start = spark.read.schema(SNAPSHOT_SCHEMA).parquet(commits[0])
        needed = start.groupBy("group_id").agg(F.max("iterations").alias("until"))
    pts = _stored_points(spark, state_dir, points, needed)
    if 0 not in commits:
        commits[0] = _write_start(spark, state_dir, models(pts.groupBy("group_id").agg(F.sum("n").alias("n_points"))))
    groups = spark.read.schema(SNAPSHOT_SCHEMA).parquet(commits[0]).groupBy("group_id").agg(
        F.max("iterations").alias("iterations"), F.sum((F.col("dim") + 8) * F.lit(8)).alias("bytes")
    )
    first = groups.agg(F.max("iterations").alias("iterations"), F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest")).first()
    total = first["iterations"] or 0
    # The model table is broadcast to the tasks only when its size is known to
    # be small; otherwise both joins stay shuffled (with skew splitting).
    small = (first["bytes"] or 0) <= BROADCAST_BYTES
    packs = (first["largest"] or 0) // PACK_BYTES + 1
    final_pass = total + 1

    k = max(commits) + 1
    last_pass = final_pass if final_loss else total
    while k <= last_pass:
        if stop_after is not None and k > stop_after:
            break
        prev = spark.read.schema(SNAPSHOT_SCHEMA).parquet(commits[k - 1]).drop("iteration")
        active = prev.where(F.col("iterations") >= k - 1)
        model_side = active.groupBy("group_id", F.pmod(F.hash("model_id"), F.lit(packs)).alias("pack")).agg(
            F.collect_list(F.struct("model_id", "held_out", "w")).alias("models")
        )
        training = pts.where(F.col("until").isNull() | (F.col("until") >= k - 1))
        joined = training.join(F.broadcast(model_side) if small else model_side, "group_id")
        parts = joined.select("models", "fold", "n", "dim", "y", "x").mapInArrow(
            _block_gradients, "model_id BIGINT, dim INT, x ARRAY<DOUBLE>, loss DOUBLE, n BIGINT"
        )
        stats = summed_gradient(
            parts.withColumn("c", F.lit(1.0)), ["model_id"], sums={"loss_before": F.col("loss"), "n_points": F.col("n")},
        )
        nxt = prev.select(*MODEL_COLUMNS).join(F.broadcast(stats) if small else stats, "model_id", "left")
        stepping = (F.lit(k) <= F.col("iterations")) & F.col("gradient").isNotNull()
        new_w = F.when(
            stepping, F.zip_with("w", "gradient", lambda a, g: a - g / F.col("divisor"))
        ).otherwise(F.col("w"))
        stepped = nxt.select(
            *MODEL_COLUMNS[:-1],
            new_w.alias("w"),
            F.when(F.lit(k) <= F.col("iterations"), F.col("gradient")).alias("gradient"),
            "loss_before",
            F.col("n_points").cast("bigint").alias("n_points"),
        )
        commits[k] = _write_snapshot(spark, state_dir, k, stepped)
        k += 1
    return TrainResult(state_dir, total, [commits[i] for i in sorted(commits)], final_loss)


def trace(spark: SparkSession, result: TrainResult) -> DataFrame:
    """(model_id, iteration, w, gradient, loss, n_points) for iteration 0..iterations of each model.

    ``gradient`` at iteration i is the summed gradient at w_{i-1} (null for
    i = 0); ``loss`` is the total log loss at w_i.
    """
    snaps = result.snapshots(spark)
    weights = snaps.where(F.col("iteration") <= F.col("iterations")).select(
        "model_id", "iteration", "w", "gradient"
    )
    losses = snaps.where(F.col("iteration") >= 1).select(
        "model_id", (F.col("iteration") - 1).alias("iteration"), F.col("loss_before").alias("loss"), "n_points"
    )
    return weights.join(losses, ["model_id", "iteration"], "left")


def final_weights(spark: SparkSession, result: TrainResult) -> DataFrame:
    """(model_id, group_id, held_out, w) after each model's last iteration."""
    snaps = result.snapshots(spark)
    return snaps.where(F.col("iteration") == F.col("iterations")).select("model_id", "group_id", "held_out", "w")


def explode_weights(frame: DataFrame, keys: list[str], column: str = "w", name: str = "weight") -> DataFrame:
    """One row per (keys..., feature_index) from an array column."""
    return frame.select(*keys, F.posexplode(column).alias("feature_index", name)).withColumn(
        "feature_index", F.col("feature_index").cast("int")
    )
