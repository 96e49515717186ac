"""Log entries: a line with a time stamp and the lines that continue it.

A line belongs to the last entry that starts at it or before it. That line is
found in two steps, so no task gets a whole file: first within blocks of line
numbers, then over one row per block for lines whose entry starts in an earlier
block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 10_000
#: Time stamp, level and worker at the start of a line.
START = r"^ *([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) ([A-Z]+) \[([^\]]+)\]"


def log_entries(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, logged_at, level, worker, n_lines, text) from (file_id, line_no, line).

    ``line_no`` is that of the entry's first line, ``logged_at`` is read as UTC
    and ``text`` joins the lines that aren't null. Lines before a file's first
    time stamp form an entry without one.
    """
    part = lambda i: F.regexp_extract("line", START, i)
    stamp = F.try_to_timestamp(F.concat(part(1), F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss,SSS XXX"))
    marked = lines.select(
        "file_id", "line_no", "line", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"),
        F.when(F.col("line").rlike(START), stamp).alias("logged_at"),
    )
    start = F.when(F.col("logged_at").isNotNull(), F.col("line_no"))
    in_block = Window.partitionBy("file_id", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = marked.groupBy("file_id", "block").agg(F.max(start).alias("last")).select("file_id", "block", F.max("last").over(before).alias("carried"))
    placed = marked.withColumn("start", F.max(start).over(in_block)).join(blocks, ["file_id", "block"])
    entries = placed.groupBy("file_id", F.coalesce("start", "carried").alias("start")).agg(
        F.min("line_no").alias("line_no"), F.min_by("logged_at", "line_no").alias("logged_at"),
        F.min_by("line", "line_no").alias("line"), F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_list(F.when(F.col("line").isNotNull(), F.struct("line_no", "line")))).alias("parts"),
    )
    dated = F.col("logged_at").isNotNull()
    return entries.select(
        "file_id", "line_no", "logged_at", F.when(dated, part(2)).alias("level"), F.when(dated, part(3)).alias("worker"),
        "n_lines", F.when(F.size("parts") > 0, F.array_join("parts.line", "\n")).alias("text"),
    )
