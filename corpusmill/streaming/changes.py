"""Tables that grow by the changes of each batch.

A stream's batch writes its changes to a Parquet partition named after the
batch id, so it costs what the batch brings and not what the table holds. If
Spark replays a batch after a failure, its partition is overwritten with the
same rows; which batches are done is known from the stream's own checkpoint.
The table itself is the changes put together, and every ``MERGE_EVERY`` batches
they are stored that way, so that readers never go far back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill import workspace

MERGE_EVERY = 50


class Changes:
    """Changes by batch under ``path``; ``merge`` puts changes together into fewer rows of the same columns."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge

    def write(self, batch_id: int, changes: DataFrame) -> None:
        self._write("changes", batch_id, changes)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            self._write("merged", batch_id, self.read(batch_id + 1))

    def read(self, before: int | None = None) -> DataFrame:
        """The table after all batches, or after those before batch ``before``."""
        return self.merge(self.rows(before))

    def rows(self, before: int | None = None) -> DataFrame:
        """The rows that ``read`` puts together."""
        merged = [b for b in self._batches("merged") if before is None or b < before]
        found = self._read("changes").where(F.col("batch") > max(merged, default=-1))
        if merged:
            found = found.unionByName(self._read("merged").where(F.col("batch") == max(merged)))
        return (found if before is None else found.where(F.col("batch") < before)).drop("batch")

    def _batches(self, part: str) -> list[int]:
        names = workspace.list_names(self.spark, f"{self.path}/{part}")
        return [int(name.split("=")[1]) for name in names if name.startswith("batch=")]

    def _read(self, part: str) -> DataFrame:
        schema = f"{self.schema}, batch BIGINT"
        if not self._batches(part):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{part}")

    def _write(self, part: str, batch_id: int, rows: DataFrame) -> None:
        rows.withColumn("batch", F.lit(batch_id)).write.partitionBy("batch").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(f"{self.path}/{part}")
