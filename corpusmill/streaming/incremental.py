"""Batch-by-batch jobs over arriving lines: hourly windows, point validation, model upkeep.

Each class has ``merge(batch, batch_id)``, a Structured Streaming
``foreachBatch`` handler. Batches can bring deliveries in any order: the tables
end up the same as from one batch with all of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import logistic as LR
from corpusmill.operators import words as W
from corpusmill.sources import points as P
from corpusmill.streaming.changes import Changes
from corpusmill.streaming.current_counts import CurrentLines, changed_texts

KEY = ["file_id", "line_no"]
HOUR_US = 3_600_000_000


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / HOUR_US).cast("bigint") * HOUR_US)


class HourlyWordCounts:
    """Whitespace word counts per UTC hour written, accepting rows up to ``grace_hours`` after the hour ends.

    A distinct line (file_id, line_no, text) counts in the hour of its
    ``written_at`` when its earliest delivery arrived no later than the end
    of that hour plus the grace period. Lines arriving later, and lines
    without ``written_at``, are in the side table ``late`` instead.

    A window is emitted once deliveries have passed its deadline. Should a file
    that is read later hold deliveries from before it, the window's changed
    counts are emitted again, and the latest ones are valid.
    """

    LINE = ["file_id", "line_no", "line"]

    def __init__(self, spark: SparkSession, root: str, grace_hours: int = 2):
        self.grace_us = grace_hours * HOUR_US
        line = "file_id BIGINT, line_no BIGINT, line STRING, first_ingested TIMESTAMP, written_at TIMESTAMP"
        count = "window_start TIMESTAMP, word STRING, count BIGINT"
        self.lines = Changes(spark, f"{root}/lines", line, self._first)
        self.side = Changes(spark, f"{root}/late", f"{line}, rows BIGINT", self._still_late)
        self.counts = Changes(spark, f"{root}/counts", count, self._summed)
        self.seen = Changes(spark, f"{root}/seen", "latest TIMESTAMP", lambda rows: rows.agg(F.max("latest").alias("latest")))
        self.out = Changes(spark, f"{root}/emitted", f"{count}, emitted_by BIGINT", self._last_emitted)

    def _first(self, rows: DataFrame) -> DataFrame:
        # On a tie, a copy that knows its written_at wins.
        known = F.struct("first_ingested", F.col("written_at").isNull().alias("unknown"), "written_at")
        return rows.groupBy(*self.LINE).agg(F.min(known).alias("f")).select(*self.LINE, "f.first_ingested", "f.written_at")

    @staticmethod
    def _summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "word").agg(F.sum("count").alias("count")).where(F.col("count") != 0)

    @staticmethod
    def _last_emitted(rows: DataFrame) -> DataFrame:
        last = F.max(F.struct("emitted_by", "count")).alias("last")
        return rows.groupBy("window_start", "word").agg(last).select("window_start", "word", "last.count", "last.emitted_by")

    def _still_late(self, rows: DataFrame) -> DataFrame:
        columns = [*self.LINE, "first_ingested", "written_at"]
        return rows.groupBy(*columns).agg(F.sum("rows").alias("rows")).where(F.col("rows") > 0)

    def _deadline(self, window: Column) -> Column:
        return F.unix_micros(window) + F.lit(HOUR_US + self.grace_us)

    def _on_time(self, line: Column) -> Column:
        within = F.unix_micros(line["first_ingested"]) <= self._deadline(hour_start(line["written_at"]))
        return F.coalesce(within, F.lit(False))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self._first(batch.select(*self.LINE, F.col("ingested_at").alias("first_ingested"), "written_at"))
        arrival = F.struct("first_ingested", F.col("written_at").isNull().alias("unknown"), "written_at")
        same = [F.col(f"b.{c}").eqNullSafe(F.col(f"k.{c}")) for c in self.LINE]
        known = self._first(self.lines.rows(batch_id).alias("k").join(fresh.alias("b"), same, "left_semi"))
        both = fresh.select(*self.LINE, arrival.alias("new")).alias("b").join(
            known.select(*self.LINE, arrival.alias("old")).alias("k"), same, "left"
        )
        earlier = both.where("old IS NULL OR new < old").select("b.*", "old").persist()
        self.side.write(batch_id, self._late(earlier, "new", 1).unionByName(self._late(earlier, "old", -1)))
        change = self._summed(self._words(earlier, "new", 1).unionByName(self._words(earlier, "old", -1)))
        self.counts.write(batch_id, change)
        self._emit(batch_id, batch.agg(F.max("ingested_at").alias("latest")))
        self.lines.write(batch_id, earlier.select(*self.LINE, "new.first_ingested", "new.written_at"))
        earlier.unpersist()

    def _late(self, lines: DataFrame, state: str, rows: int) -> DataFrame:
        late = lines.where(F.col(state).isNotNull() & ~self._on_time(F.col(state)))
        return late.select(*self.LINE, f"{state}.first_ingested", f"{state}.written_at", F.lit(rows).cast("long").alias("rows"))

    def _words(self, lines: DataFrame, state: str, count: int) -> DataFrame:
        counted = lines.where(F.col(state).isNotNull() & self._on_time(F.col(state)))
        counted = counted.select("line", hour_start(F.col(state)["written_at"]).alias("window_start"))
        return W.tokenize(counted, ["window_start"], "whitespace", with_pos=False).withColumn("count", F.lit(count))

    def _emit(self, batch_id: int, latest: DataFrame) -> None:
        """Emit the windows that this batch closes, and the changed counts of those closed before."""
        closed_before = self.seen.read(batch_id).first()["latest"]
        self.seen.write(batch_id, latest)
        now = self.seen.read(batch_id + 1).first()["latest"]
        closed = lambda moment: F.coalesce(self._deadline(F.col("window_start")) < F.unix_micros(F.lit(moment).cast("timestamp")), F.lit(False))
        new = self.counts.read(batch_id + 1).where(closed(now))
        old = self.out.read(batch_id).select("window_start", "word", F.col("count").alias("emitted"))
        if closed_before is None:
            changed = new
        else:
            changed = new.join(old, ["window_start", "word"], "full_outer").where(~F.col("count").eqNullSafe(F.col("emitted")))
        self.out.write(batch_id, changed.select(
            "window_start", "word", F.coalesce("count", F.lit(0)).alias("count"), F.lit(batch_id).cast("long").alias("emitted_by")
        ))

    def windows(self) -> DataFrame:
        """All windows with the rows that have arrived so far, open ones too."""
        return self.counts.read()

    def emitted(self) -> DataFrame:
        return self.out.read().where(F.col("count") > 0).drop("emitted_by")

    def late(self) -> DataFrame:
        return self.side.read().drop("rows")


class FirstArrivalPoints:
    """Validates point lines as they arrive; each (file_id, line_no) counts with its first-arrived text.

    Valid lines become ``points``, invalid ones go to ``quarantine`` with their
    reason. Later deliveries of a line are dropped. Only if a file that is read
    later holds an earlier delivery does that one take the line's place.
    """

    def __init__(self, spark: SparkSession, root: str, files: DataFrame):
        self.files = files
        schema = "file_id BIGINT, line_no BIGINT, ingested_at TIMESTAMP, line STRING, reason STRING, y DOUBLE, x ARRAY<DOUBLE>"
        self.lines = Changes(spark, f"{root}/lines", schema, self._first)

    @staticmethod
    def _first(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in KEY]
        return rows.groupBy(*KEY).agg(F.min(F.struct(*others)).alias("f")).select(*KEY, "f.*")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self._first(batch.select(*KEY, "ingested_at", "line"))
        known = self.lines.rows(batch_id).groupBy(*KEY).agg(F.min(F.struct("ingested_at", "line")).alias("old"))
        earlier = fresh.join(known, KEY, "left").where(F.col("old").isNull() | (F.struct("ingested_at", "line") < F.col("old")))
        parsed = P.parse_point_lines(earlier.drop("old"), self.files)
        self.lines.write(batch_id, parsed.select(*KEY, "ingested_at", "line", "reason", "y", "x"))

    def arrived_with(self, batch_id: int) -> DataFrame:
        """The valid points among the lines that batch ``batch_id`` brought first."""
        known = self.lines.rows(batch_id).select(*KEY)
        return P.valid_points(self.lines.read(batch_id + 1).join(known, KEY, "left_anti"))

    def points(self) -> DataFrame:
        return P.valid_points(self.lines.read())

    def quarantine(self) -> DataFrame:
        return P.rejected_lines(self.lines.read())


def _latest_models(rows: DataFrame) -> DataFrame:
    """The last written row of each file."""
    others = [c for c in rows.columns if c not in ("file_id", "version")]
    last = F.max_by(F.struct(*others), "version").alias("m")
    return rows.groupBy("file_id").agg(F.max("version").alias("version"), last).select("file_id", "version", "m.*")


class OnlineLogistic:
    """One model per point file, moved by one gradient step per arriving batch.

    The points that are new in a batch give a summed gradient per file at the
    stored weights; the step divides it by the number of those points. Weights
    start at zero. The order of batches matters here.
    """

    def __init__(self, spark: SparkSession, root: str, files: DataFrame):
        self.files = files
        self.points = FirstArrivalPoints(spark, f"{root}/points", files)
        schema = "file_id BIGINT, version BIGINT, w ARRAY<DOUBLE>, n_points BIGINT, n_steps BIGINT"
        self.changes = Changes(spark, f"{root}/models", schema, _latest_models)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.points.merge(batch, batch_id)
        zero = F.array_repeat(F.lit(0.0), F.col("dim"))
        start = self.files.select("file_id", "dim").join(self.changes.read(batch_id), "file_id", "left").select(
            "file_id", "dim", F.coalesce("w", zero).alias("w"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_points", "n_steps")]
        )
        joined = self.points.arrived_with(batch_id).join(start, "file_id")
        scored = joined.select("file_id", "dim", "x", LR.coefficient(F.col("y"), LR.dot(F.col("w"), F.col("x"))).alias("c"))
        gradients = LR.summed_gradient(scored, ["file_id"], sums={"n": F.lit(1)})
        self.changes.write(batch_id, start.join(gradients, "file_id").select(
            "file_id", F.lit(batch_id).cast("long").alias("version"), F.zip_with("w", "gradient", lambda a, g: a - g / F.col("n")).alias("w"),
            (F.col("n_points") + F.col("n")).cast("long").alias("n_points"), (F.col("n_steps") + 1).alias("n_steps"),
        ))

    def models(self) -> DataFrame:
        return self.changes.read().drop("version")


class RetrainOnChange:
    """One model per point file, retrained whenever the file's valid points change.

    Lines are kept at their latest delivery. When a batch changes a line's
    text such that the file's set of valid points changes, the file is
    retrained from zero with ``iterations`` steps of gradient / (valid point
    count) over all its current valid points, and its stored weights are
    replaced. Re-deliveries of the same text never retrain.
    ``trained_through`` is the latest delivery time seen for the file.
    """

    def __init__(self, spark: SparkSession, root: str, files: DataFrame, max_dim: int, iterations: int = 3):
        self.spark, self.root, self.files = spark, root, files
        self.max_dim, self.iterations = max_dim, iterations
        self.lines = CurrentLines(spark, f"{root}/lines")
        self.changes = Changes(spark, f"{root}/models", "file_id BIGINT, version BIGINT, w ARRAY<DOUBLE>", _latest_models)

    def _points(self, lines: DataFrame) -> DataFrame:
        return P.valid_points(P.parse_point_lines(lines, self.files))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        newer = self.lines.newer(batch, batch_id).persist()
        changed = changed_texts(newer)
        new = self._points(changed.select(*KEY, "new.line")).select(*KEY, F.struct("y", "x").alias("new"))
        old = self._points(changed.where("old IS NOT NULL").select(*KEY, "old.line")).select(*KEY, F.struct("y", "x").alias("old"))
        moved = new.join(old, KEY, "full_outer").where(~F.col("new").eqNullSafe(F.col("old"))).select("file_id").distinct()
        self.lines.write(batch_id, newer)
        moved = moved.persist()
        if not moved.isEmpty():
            self.changes.write(batch_id, self._trained(moved, batch_id))
        moved.unpersist()
        newer.unpersist()

    def _trained(self, moved: DataFrame, batch_id: int) -> DataFrame:
        """(file_id, version, w): new weights for the files ``moved``; null for those without points."""
        latest = self.lines.changes.read(batch_id + 1).join(moved, "file_id", "left_semi")
        points = self._points(latest).select(F.col("file_id").alias("group_id"), "y", "x")

        def models(sizes: DataFrame) -> DataFrame:
            return sizes.join(self.files.select(F.col("file_id").alias("group_id"), "dim"), "group_id").select(
                F.col("group_id").alias("model_id"), "group_id", "dim", F.lit(self.iterations).alias("iterations"),
                F.col("n_points").cast("double").alias("divisor"), F.array_repeat(F.lit(0.0), F.col("dim")).alias("w"),
            )

        state = f"{self.root}/training-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        result = LR.train(self.spark, points, models, self.max_dim, state_dir=state, final_loss=False)
        fitted = LR.final_weights(self.spark, result).select(F.col("model_id").alias("file_id"), "w")
        return moved.join(fitted, "file_id", "left").select("file_id", F.lit(batch_id).cast("long").alias("version"), "w")

    def models(self) -> DataFrame:
        """(file_id, feature_index, weight, trained_through) as stored."""
        through = self.lines.changes.rows().groupBy("file_id").agg(F.max("ingested_at").alias("trained_through"))
        models = self.changes.read().where("w IS NOT NULL").join(through, "file_id")
        return LR.explode_weights(models, ["file_id", "trained_through"]).select(
            "file_id", "feature_index", "weight", "trained_through"
        )
