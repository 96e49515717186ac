"""Every text that a line position has had, and the corpus as of any moment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.operators.lines import LINE_KEY
from corpusmill.sources.tables import read_table
from corpusmill.workspace import fresh_dir


def line_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """(file_id, line_no, valid_from, valid_to, line): a row for each text of a line position.

    Repeated deliveries of the same text are one version; the latest has no
    ``valid_to``. The history is written to ``history_path`` (a new folder by
    default) and read back from there.
    """
    arrived = read_table(spark, tables_dir, "text_lines").repartition(*LINE_KEY)
    arrived = arrived.groupBy(*LINE_KEY, "ingested_at").agg(F.max("line").alias("line"))
    in_order = Window.partitionBy(*LINE_KEY).orderBy("ingested_at")
    # A struct tells a null text from no earlier row.
    changed = F.struct("line").eqNullSafe(F.lag(F.struct("line")).over(in_order))
    versions = arrived.withColumn("repeated", changed).where("NOT repeated")
    history = versions.select(
        *LINE_KEY, F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(in_order).alias("valid_to"), "line",
    )
    path = history_path or fresh_dir(spark, "line-history")
    history.write.mode("errorifexists").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def lines_as_of(history: DataFrame, moment: datetime | Column) -> DataFrame:
    """(file_id, line_no, line): the corpus as it was at ``moment``."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select(*LINE_KEY, "line")


LINE_HISTORY = """
WITH arrived AS (SELECT file_id, line_no, ingested_at, max(line) AS line FROM text_lines GROUP BY ALL),
compared AS (
  SELECT *, row_number() OVER w = 1 OR line IS DISTINCT FROM lag(line) OVER w AS begins
  FROM arrived WINDOW w AS (PARTITION BY file_id, line_no ORDER BY ingested_at))
SELECT file_id, line_no, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY file_id, line_no ORDER BY ingested_at) AS valid_to, line
FROM compared WHERE begins
"""
