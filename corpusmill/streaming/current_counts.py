"""Counts derived from the current text of each line, maintained batch by batch.

A line's current text is its latest delivery (latest ``ingested_at``, ties
to the greatest text), in whatever order the deliveries are read. When a batch
brings a newer one with a different text, the counts of the old text are taken
back and those of the new one added; a re-delivery of the same text changes no
count. Counting is delegated to an ``emit`` function that maps lines to the keys
they contribute (words, matching term ids, ...), one row per contribution.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.streaming.changes import Changes

KEY = ["file_id", "line_no"]


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """(file_id, line_no, ingested_at, line): the current delivery of each line."""
    return rows.groupBy(*KEY).agg(F.max(F.struct("ingested_at", "line")).alias("w")).select(*KEY, "w.*")


class CurrentLines:
    """The current text of each line."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "file_id BIGINT, line_no BIGINT, ingested_at TIMESTAMP, line STRING"
        self.changes = Changes(spark, path, schema, latest_deliveries)

    def newer(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """(file_id, line_no, old, new): the lines that a batch brings a newer delivery of, which earlier batches don't have."""
        fresh = latest_deliveries(batch).select(*KEY, F.struct("ingested_at", "line").alias("new"))
        known = latest_deliveries(self.changes.rows(batch_id).join(fresh, KEY, "left_semi")).select(
            *KEY, F.struct("ingested_at", "line").alias("old")
        )
        return fresh.join(known, KEY, "left").where(F.col("old").isNull() | (F.col("new") > F.col("old")))

    def write(self, batch_id: int, newer: DataFrame) -> None:
        self.changes.write(batch_id, newer.select(*KEY, "new.*"))

    def read(self) -> DataFrame:
        return self.changes.read()


def changed_texts(newer: DataFrame) -> DataFrame:
    """The rows of ``CurrentLines.newer`` that bring another text."""
    return newer.where(F.col("old").isNull() | ~F.col("new.line").eqNullSafe(F.col("old.line")))


class CurrentLineCounts:
    """Counts of ``emit(lines)`` keys over the current lines, kept up to date per batch."""

    def __init__(self, spark: SparkSession, root: str, emit: Callable[[DataFrame], DataFrame],
                 count_keys: list[str], count_key_schema: str):
        self.emit, self.count_keys = emit, count_keys
        self.lines = CurrentLines(spark, f"{root}/lines")
        self.changes = Changes(spark, f"{root}/counts", f"{count_key_schema}, count BIGINT", self._summed)

    def _summed(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(*self.count_keys).agg(F.sum("count").alias("count")).where(F.col("count") != 0)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one batch of delivered rows (file_id, line_no, line, ingested_at, ...) into the counts."""
        newer = self.lines.newer(batch, batch_id).persist()
        changed = changed_texts(newer)
        plus = self.emit(changed.select(*KEY, "new.line")).withColumn("count", F.lit(1))
        minus = self.emit(changed.where("old IS NOT NULL").select(*KEY, "old.line")).withColumn("count", F.lit(-1))
        self.changes.write(batch_id, self._summed(plus.unionByName(minus)))
        self.lines.write(batch_id, newer)
        newer.unpersist()

    def counts(self) -> DataFrame:
        return self.changes.read()
