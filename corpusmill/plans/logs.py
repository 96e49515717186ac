"""Reports on log entries: incidents of errors, and messages that differ only in their numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.operators.entries import START
from corpusmill.plans.corpus import log_entries
from corpusmill.plans.corpus_sql import LOG_ENTRIES

GAP_SECONDS = 600


def log_incidents(spark: SparkSession, tables_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """(file_id, started_at, ended_at, n_errors, workers, first_line_no): runs of errors at most ``gap_seconds`` apart.

    Errors in the same stretch of ``gap_seconds`` always belong together, so
    they are summed up first. What is then put in order for each file grows with
    the time that it covers, not with its errors.
    """
    errors = log_entries(spark, tables_dir).where("level = 'ERROR'")
    gap = gap_seconds * 1_000_000
    stretches = errors.groupBy("file_id", F.floor(F.unix_micros("logged_at") / F.lit(gap)).alias("stretch")).agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"), F.count(F.lit(1)).alias("n"),
        F.collect_set("worker").alias("workers"), F.min(F.struct("logged_at", "line_no")).alias("first"),
    )
    in_order = Window.partitionBy("file_id").orderBy("stretch")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    begun = stretches.withColumn("begins", F.when(pause <= gap, 0).otherwise(1))
    return begun.withColumn("incident", F.sum("begins").over(in_order)).groupBy("file_id", "incident").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n_errors"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("workers")))).alias("workers"),
        F.min("first").getField("line_no").alias("first_line_no"),
    ).drop("incident")


def log_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(level, pattern, n_entries, n_files, n_workers, first_at, last_at): messages with each number as ``#``."""
    message = F.regexp_replace(F.substring_index("text", "\n", 1), START, "")
    trimmed = F.regexp_replace(message, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    entries = log_entries(spark, tables_dir).where("level IS NOT NULL")
    return entries.groupBy("level", F.regexp_replace(trimmed, "[0-9]+", "#").alias("pattern")).agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_distinct("file_id").alias("n_files"), F.count_distinct("worker").alias("n_workers"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"),
    )


LOG_INCIDENTS = f"""
WITH entries AS ({LOG_ENTRIES}),
errors AS (
  SELECT *, CASE WHEN logged_at - lag(logged_at) OVER w <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS begins
  FROM entries WHERE level = 'ERROR' WINDOW w AS (PARTITION BY file_id ORDER BY logged_at, line_no)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY file_id ORDER BY logged_at, line_no) AS incident FROM errors)
SELECT file_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*)::BIGINT AS n_errors,
       list_sort(list(DISTINCT worker)) AS workers, first(line_no ORDER BY logged_at, line_no) AS first_line_no
FROM numbered GROUP BY file_id, incident
"""

LOG_MESSAGE_PATTERNS = f"""
WITH entries AS ({LOG_ENTRIES}),
messages AS (
  SELECT *, regexp_replace(string_split(text, chr(10))[1], '^[^\\]]*\\]', '') AS message FROM entries WHERE level IS NOT NULL)
SELECT level, regexp_replace(regexp_replace(message, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[0-9]+', '#', 'g') AS pattern,
       count(*)::BIGINT AS n_entries, count(DISTINCT file_id)::BIGINT AS n_files, count(DISTINCT worker)::BIGINT AS n_workers,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM messages GROUP BY ALL
"""
