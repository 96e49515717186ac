"""Ingestion checks over the raw deliveries of text lines and point lines.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
These jobs look at every delivered row, repeats included.

Re-deliveries and rewrites are both questions about rows sharing a
(file_id, line_no). The rows are hash-partitioned on that key once; the
groupings by the full row, by (key, text) and by key all reuse that
partitioning, so the raw table is shuffled a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill import workspace
from corpusmill.sources.tables import read_table

ROW_COLUMNS = ("file_id", "line_no", "line", "written_at", "ingested_at")
TEXT_REASONS = (
    "unknown_file", "null_line", "null_written_at", "ingested_before_written", "redelivered", "rewritten",
)


def _row_groups(text_lines: DataFrame) -> DataFrame:
    """Distinct delivered rows with ``n_copies`` and their key's ``n_texts``."""
    keyed = text_lines.repartition("file_id", "line_no")
    rows = keyed.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    texts = rows.groupBy("file_id", "line_no", "line").agg(F.lit(1).alias("one")).groupBy(
        "file_id", "line_no"
    ).agg(F.count(F.lit(1)).alias("n_texts"))
    return rows.join(texts, ["file_id", "line_no"])


def suspect_text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct suspect rows of text_lines with ``n_copies`` and the reasons that apply."""
    groups = _row_groups(read_table(spark, tables_dir, "text_lines"))
    known = read_table(spark, tables_dir, "corpus_files").select("file_id", F.lit(True).alias("known"))
    groups = groups.join(known, "file_id", "left")
    checks = [
        ("unknown_file", F.col("known").isNull()),
        ("null_line", F.col("line").isNull()),
        ("null_written_at", F.col("written_at").isNull()),
        ("ingested_before_written", F.coalesce(F.col("ingested_at") < F.col("written_at"), F.lit(False))),
        ("redelivered", F.col("n_copies") > 1),
        ("rewritten", F.col("n_texts") >= 2),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    flagged = groups.select(*ROW_COLUMNS, "n_copies", reasons.alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def text_line_ingest_check(spark: SparkSession, tables_dir: str, side_table: str | None = None) -> DataFrame:
    """(file_id, reason, n_rows): suspect rows of text_lines per file and reason.

    The suspect rows are first written with their reasons to ``side_table``
    (a new folder under the checkpoint folder by default); the counts are
    computed from that table.
    """
    side_table = side_table or workspace.fresh_dir(spark, "suspect-text-rows")
    suspect_text_rows(spark, tables_dir).write.mode("errorifexists").parquet(side_table)
    stored = spark.read.parquet(side_table)
    per_reason = stored.select("file_id", "n_copies", F.explode("reasons").alias("reason"))
    weight = F.when(F.col("reason") == "redelivered", F.col("n_copies") - 1).otherwise(F.col("n_copies"))
    return per_reason.groupBy("file_id", "reason").agg(F.sum(weight).cast("bigint").alias("n_rows"))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogued corpus file: rows, line positions, re-deliveries, rewrites, null current lines."""
    groups = _row_groups(read_table(spark, tables_dir, "text_lines"))
    current = F.max(F.struct("ingested_at", "line")).alias("cur")
    per_key = groups.groupBy("file_id", "line_no").agg(
        F.sum("n_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.max("n_texts").alias("n_texts"),
        current,
    )
    per_file = per_key.groupBy("file_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("n_rows") - F.sum("n_distinct_rows")).alias("n_redelivered"),
        F.count_if(F.col("n_texts") >= 2).alias("n_rewritten"),
        F.count_if(F.col("cur.line").isNull()).alias("n_null_lines"),
    )
    files = read_table(spark, tables_dir, "corpus_files").select("file_id")
    out = files.join(per_file, "file_id", "left")
    cols = ["n_rows", "n_lines", "n_redelivered", "n_rewritten", "n_null_lines"]
    return out.select("file_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def late_line_report(spark: SparkSession, tables_dir: str, late_after_s: float = 3600.0) -> DataFrame:
    """(file_id, n_rows, n_late, max_delay_s) over rows with a written_at, repeats included."""
    rows = read_table(spark, tables_dir, "text_lines").where(F.col("written_at").isNotNull())
    delay = (F.unix_micros("ingested_at") - F.unix_micros("written_at")) / F.lit(1_000_000.0)
    return rows.select("file_id", delay.alias("delay")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay") > late_after_s).alias("n_late"),
        F.max("delay").alias("max_delay_s"),
    )


def empty_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, file_id, problem, n_rows): catalogued files without lines, and lines without a file."""

    def side(source: str, catalogue: str, lines: str) -> DataFrame:
        cat = read_table(spark, tables_dir, catalogue).select("file_id", F.lit(True).alias("listed"))
        delivered = read_table(spark, tables_dir, lines).groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        both = cat.join(delivered, "file_id", "full_outer")
        problem = F.when(F.col("n_rows").isNull(), F.lit("no_lines")).when(
            F.col("listed").isNull(), F.lit("not_catalogued")
        )
        return both.select(
            F.lit(source).alias("source"), "file_id", problem.alias("problem"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        ).where(F.col("problem").isNotNull())

    return side("corpus", "corpus_files", "text_lines").unionByName(side("points", "point_files", "point_lines"))
