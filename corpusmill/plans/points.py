"""Jobs over the delimited point files (``point_lines``, ``point_files``).

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Lines are taken at their latest delivery per (file_id, line_no), parsed with
their file's delimiter and feature count, and either become points or are
rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill import workspace
from corpusmill.functions.jrandom import java_random_doubles, random_start_weights
from corpusmill.operators import logistic as LR
from corpusmill.sources import points as P
from corpusmill.sources.tables import read_table

# The fixed seed of the classic random start.
CLASSIC_SEED = 42


def point_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "point_files")


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current point lines with ``reason`` (null when valid), ``y`` and ``x``."""
    lines = P.current_point_lines(read_table(spark, tables_dir, "point_lines"))
    return P.parse_point_lines(lines, point_files(spark, tables_dir))


def max_dim(files: DataFrame) -> int:
    """The largest declared feature count of a file catalogue (a single number)."""
    return int(files.agg(F.max("dim")).first()[0] or 1)


def parse_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, line_no, y, x) for every valid point line."""
    return P.valid_points(parsed_lines(spark, tables_dir))


def point_line_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """(file_id, line_no, line, reason) for every point line that cannot be loaded.

    The lines are written to a quarantine table at ``quarantine_path`` (a new
    folder by default) and read back from there.
    """
    path = quarantine_path or workspace.fresh_dir(spark, "point-rejects")
    write_rejects(parsed_lines(spark, tables_dir), path)
    return spark.read.parquet(path)


def write_rejects(parsed: DataFrame, path: str) -> None:
    """Write the rejected lines of a parse to a quarantine table at ``path``."""
    P.rejected_lines(parsed).write.mode("errorifexists").parquet(path)


def strict_point_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, ok, first_bad_line, n_bad) for every catalogued point file."""
    bad = parsed_lines(spark, tables_dir).where(F.col("reason").isNotNull())
    per_file = bad.groupBy("file_id").agg(
        F.min("line_no").alias("first_bad_line"), F.count(F.lit(1)).alias("n_bad")
    )
    out = point_files(spark, tables_dir).select("file_id").join(per_file, "file_id", "left")
    n_bad = F.coalesce("n_bad", F.lit(0)).cast("bigint")
    return out.select("file_id", (n_bad == 0).alias("ok"), "first_bad_line", n_bad.alias("n_bad"))


def point_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogued point file: lines, valid and invalid points, label counts, re-deliveries."""
    parsed = parsed_lines(spark, tables_dir)
    y = F.col("y")
    valid = F.col("reason").isNull()
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_invalid"),
        F.count_if(valid & (y == 1.0)).alias("n_pos"),
        F.count_if(valid & (y == -1.0)).alias("n_neg"),
        F.count_if(valid & (y == 0.0)).alias("n_zero"),
        F.count_if(valid & ~y.isin(1.0, -1.0, 0.0)).alias("n_other"),
    )
    raw = read_table(spark, tables_dir, "point_lines")
    redelivered = raw.groupBy("file_id", "line_no", "line").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "file_id"
    ).agg((F.sum("n") - F.count(F.lit(1))).alias("n_redelivered"))
    out = point_files(spark, tables_dir).select("file_id").join(per_file, "file_id", "left").join(
        redelivered, "file_id", "left"
    )
    cols = ["n_lines", "n_valid", "n_invalid", "n_pos", "n_neg", "n_zero", "n_other", "n_redelivered"]
    return out.select("file_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def point_lines_ingest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point file present in point_lines: rows, lines, re-deliveries, rewrites, late rows."""
    raw = read_table(spark, tables_dir, "point_lines")
    files = point_files(spark, tables_dir).select("file_id", "added_at")
    late = F.unix_micros("ingested_at") - F.unix_micros("added_at") > F.lit(6 * 3600 * 1_000_000)
    per_text = raw.join(files, "file_id", "left").groupBy("file_id", "line_no", "line").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(late, F.lit(False))).alias("n_late")
    )
    per_line = per_text.groupBy("file_id", "line_no").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_texts"), F.sum("n_late").alias("n_late")
    )
    return per_line.groupBy("file_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("n") - F.sum("n_texts")).cast("bigint").alias("n_redelivered"),
        F.count_if(F.col("n_texts") >= 2).alias("n_rewritten"),
        F.sum("n_late").cast("bigint").alias("n_late"),
    )


def point_class_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, y, feature_index, n, mean, sd) over valid points; sd is the population one."""
    points = parse_point_lines(spark, tables_dir)
    feats = points.select("file_id", "y", F.posexplode("x").alias("feature_index", "v"))
    return feats.groupBy("file_id", "y", "feature_index").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd")
    ).withColumn("feature_index", F.col("feature_index").cast("int"))


# ------------------------------------------------------------- gradients


def probe_weights(dim):
    """Fixed probe weights w_j = 0.1 * (j + 1) for j in 0..dim-1."""
    return F.transform(F.sequence(F.lit(1), dim), lambda j: j.cast("double") * F.lit(0.1))


def _points_with_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = point_files(spark, tables_dir).select("file_id", "dim")
    return parse_point_lines(spark, tables_dir).join(files, "file_id")


def point_gradients(spark: SparkSession, tables_dir: str, weights: list[float] | None = None) -> DataFrame:
    """(file_id, line_no, c, gradient) of every valid point at ``weights``, one for each feature of every file.

    Without ``weights``, each file is probed with 0.1, 0.2, ... for its features.
    """
    pts = _points_with_dim(spark, tables_dir)
    w = probe_weights(F.col("dim")) if weights is None else F.array(*[F.lit(float(v)) for v in weights])
    out = LR.point_gradients(pts, w)
    return out.select("file_id", "line_no", "c", "gradient")


def gradient_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, feature_index, gradient): the summed gradient of each file at the probe weights."""
    pts = _points_with_dim(spark, tables_dir)
    scored = pts.select("file_id", "dim", "x",
                        LR.coefficient(F.col("y"), LR.dot(probe_weights(F.col("dim")), F.col("x"))).alias("c"))
    sums = LR.summed_gradient(scored, ["file_id"])
    return LR.explode_weights(sums, ["file_id"], "gradient", "gradient")


# -------------------------------------------------------------- training


def _file_models(files: DataFrame, sizes: DataFrame, iterations: int, start: str) -> DataFrame:
    """One model per file with valid points (``sizes``: group_id, n_points): zero or classic random start."""
    base = files.select("file_id", "dim").join(sizes.withColumnRenamed("group_id", "file_id"), "file_id")
    width = max_dim(files)
    if start == "random":
        w = random_start_weights(F.lit(CLASSIC_SEED), F.col("dim"), width)
        divisor = F.lit(1.0)
    else:
        w = F.array_repeat(F.lit(0.0), F.col("dim"))
        divisor = F.col("n_points").cast("double")
    return base.select(
        F.col("file_id").alias("model_id"), F.col("file_id").alias("group_id"), "dim",
        F.lit(int(iterations)).alias("iterations"), divisor.alias("divisor"), w.alias("w"),
    )


def _fit_files(spark: SparkSession, tables_dir: str, iterations: int, start: str,
               files: DataFrame | None = None, points: DataFrame | None = None) -> DataFrame:
    files = point_files(spark, tables_dir) if files is None else files
    points = parse_point_lines(spark, tables_dir) if points is None else points

    def models(sizes: DataFrame) -> DataFrame:
        return _file_models(files, sizes, iterations, start)

    # Only the final weights are returned, so the closing loss pass is skipped.
    result = LR.train(spark, points.withColumnRenamed("file_id", "group_id"), models, max_dim(files),
                      final_loss=False)
    final = LR.final_weights(spark, result).withColumnRenamed("model_id", "file_id")
    return LR.explode_weights(final, ["file_id"])


def fit_logistic_per_file(spark: SparkSession, tables_dir: str, iterations: int = 3) -> DataFrame:
    """(file_id, feature_index, weight): unit steps from the classic seed-42 random start."""
    return _fit_files(spark, tables_dir, iterations, "random")


def fit_logistic_scaled_per_file(spark: SparkSession, tables_dir: str, iterations: int = 3) -> DataFrame:
    """(file_id, feature_index, weight): zero start, step gradient / (file's valid point count)."""
    return _fit_files(spark, tables_dir, iterations, "zero")


def choose_step_divisor(spark: SparkSession, tables_dir: str, multiples: tuple[float, ...] = (0.1, 1.0, 10.0, 100.0),
                        folds: int = 5, iterations: int = 10) -> DataFrame:
    """(file_id, multiple, n_points, held_out_loss, best): how well each step divisor predicts points it didn't train on.

    A divisor is a multiple of the number of training points. Each one is tried
    ``folds`` times per file, with another part of the lines held out; ``best``
    marks the smallest multiple with the least loss. All trials train at once.
    """
    fold = F.pmod(F.col("line_no"), F.lit(folds))
    points = parse_point_lines(spark, tables_dir).select("file_id", fold.alias("fold"), "y", "x")
    path = workspace.fresh_dir(spark, "folded-points")
    points.write.parquet(path)
    points = spark.read.schema(points.schema).parquet(path)

    files = point_files(spark, tables_dir).select("file_id", "dim")
    sizes = points.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_points"), *[F.count_if(F.col("fold") != k).alias(f"n{k}") for k in range(folds)])
    trials = F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(i).alias("i"), (F.lit(m) * F.greatest(f"n{k}", F.lit(1))).alias("divisor"))
        for k in range(folds) for i, m in enumerate(multiples)
    ])
    models = sizes.join(files, "file_id").select("file_id", "dim", F.inline(trials)).select(
        ((F.col("file_id") * folds + F.col("k")) * len(multiples) + F.col("i")).alias("model_id"),
        F.col("file_id").alias("group_id"), F.col("k").alias("held_out"), "dim",
        F.lit(iterations).alias("iterations"), "divisor", F.array_repeat(F.lit(0.0), F.col("dim")).alias("w"),
    )
    result = LR.train(spark, points.withColumnRenamed("file_id", "group_id"), models, max_dim(files), final_loss=False)
    trained = LR.final_weights(spark, result).select(
        F.col("group_id").alias("file_id"), F.col("held_out").alias("fold"), F.pmod("model_id", F.lit(len(multiples))).alias("i"), "w"
    )
    losses = (
        points.join(trained, ["file_id", "fold"])
        .select("file_id", "i", "y", LR.dot(F.col("w"), F.col("x")).alias("margin"))
        .groupBy("file_id", "i").agg(F.count(F.lit(1)).alias("n_points"), F.sum(LR.log_loss(F.col("y"), F.col("margin"))).alias("held_out_loss"))
    )
    multiple = F.get(F.array(*map(F.lit, multiples)), F.col("i").cast("int"))
    file = Window.partitionBy("file_id")
    good = F.col("held_out_loss") <= F.min("held_out_loss").over(file) * (1 + 1e-9)
    return losses.select("file_id", multiple.alias("multiple"), "n_points", "held_out_loss", good.alias("good")).select(
        "file_id", "multiple", "n_points", "held_out_loss",
        F.col("multiple").eqNullSafe(F.min(F.when(F.col("good"), F.col("multiple"))).over(file)).alias("best"),
    )


def train_tsv_points(spark: SparkSession, tables_dir: str, iterations: int = 3,
                     quarantine_path: str | None = None) -> DataFrame:
    """Classic tab-separated training: 6-feature tab files, 3 unit steps from the seed-42 start.

    Prints each file's first and last weights. Invalid lines don't fail the job; they go to a quarantine table at
    ``quarantine_path`` (a new folder by default).
    """
    files = point_files(spark, tables_dir).where((F.col("delimiter") == "\t") & (F.col("dim") == 6))
    lines = P.current_point_lines(read_table(spark, tables_dir, "point_lines").join(files.select("file_id"), "file_id", "left_semi"))
    path = workspace.fresh_dir(spark, "parsed-lines")
    P.parse_point_lines(lines, files).write.parquet(path)
    parsed = spark.read.parquet(path)
    write_rejects(parsed, quarantine_path or workspace.fresh_dir(spark, "point-rejects"))
    weights = _fit_files(spark, tables_dir, iterations, "random", files, P.valid_points(parsed))
    for file_id, last in weights.groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("feature_index", "weight"))).getField("weight")).toLocalIterator():
        print(f"File {file_id}\nInitial weights: {[2 * u - 1 for u in java_random_doubles(CLASSIC_SEED, 6)]}\nFinal weights: {last}")
    return weights


def train_csv_points_scaled(spark: SparkSession, tables_dir: str, file_id: int | None = None,
                            dim: int | None = None, iterations: int = 3, divisor: float = 1.0,
                            quarantine_path: str | None = None) -> DataFrame:
    """(feature_index, weight): one comma-separated file, zero start, step gradient / divisor.

    The file is parsed with ',' and ``dim`` features whatever its catalogue
    entry says. Without arguments it takes the comma-separated file with the
    smallest file_id and its declared feature count. A divisor of 0 is
    rejected. Invalid lines go to ``quarantine_path`` when given.
    """
    if divisor == 0:
        raise ValueError("divisor must not be 0")
    files = point_files(spark, tables_dir)
    if file_id is None or dim is None:
        first = files.where(F.col("delimiter") == ",").orderBy("file_id").select("file_id", "dim").first()
        if first is None:
            raise ValueError("no comma-separated point file in the catalogue")
        file_id = first["file_id"] if file_id is None else file_id
        dim = first["dim"] if dim is None else dim
    lines = P.current_point_lines(read_table(spark, tables_dir, "point_lines").where(F.col("file_id") == file_id))
    styles = files.select("file_id", "label_style")
    lines = lines.join(styles, "file_id", "left")
    parsed = P.parse_point_lines(lines, delimiter=",", dim=int(dim))
    parsed = parsed.withColumn(
        "y", F.when(F.col("label_style") == "binary", F.col("y") * 2.0 - 1.0).otherwise(F.col("y"))
    )
    if quarantine_path:
        write_rejects(parsed, quarantine_path)
    return _fit_one(spark, parsed, int(dim), iterations, divisor)


def train_point_file(spark: SparkSession, path: str, delimiter: str, dim: int, iterations: int = 3,
                     divisor: float = 1.0, label_style: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """(feature_index, weight): a delimited point file or folder at ``path``, zero start, step gradient / divisor.

    A divisor of 0 is rejected. Invalid lines are left out; they go to
    ``quarantine_path`` when given. A file without valid points keeps the zero
    start.
    """
    if divisor == 0:
        raise ValueError("divisor must not be 0")
    parsed = P.parse_point_file(spark, path, delimiter, dim, label_style)
    if quarantine_path:
        write_rejects(parsed, quarantine_path)
    return _fit_one(spark, parsed, dim, iterations, divisor)


def _fit_one(spark: SparkSession, parsed: DataFrame, dim: int, iterations: int, divisor: float) -> DataFrame:
    """(feature_index, weight): one model on all valid points of ``parsed``, from a zero start."""
    points = P.valid_points(parsed).select(F.lit(0).cast("bigint").alias("group_id"), "y", "x")
    models = spark.createDataFrame(
        [(0, 0, int(dim), int(iterations), float(divisor), [0.0] * int(dim))],
        "model_id BIGINT, group_id BIGINT, dim INT, iterations INT, divisor DOUBLE, w ARRAY<DOUBLE>",
    )
    result = LR.train(spark, points, models, int(dim), final_loss=False)
    return LR.explode_weights(LR.final_weights(spark, result), []).select("feature_index", "weight")
