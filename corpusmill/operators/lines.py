"""Line-level views of the inputs.

``current_lines`` resolves re-deliveries and rewrites of the delivered text
lines: one row per (file_id, line_no), the row with the latest ``ingested_at``
winning, ties going to the greatest text (by code point, null lowest).

It is one hash-partitioned aggregation on (file_id, line_no): the key is
fine-grained, so a file holding a large share of the rows is spread over many
tasks. Downstream per-line work (token maps, per-line distinct words) keeps
that partitioning, so it adds no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("file_id", "line_no")
#: Lines that one task sorts, about.
LINES_PER_TASK = 250_000


def line_tasks(lines: DataFrame) -> int:
    """Among how many tasks to deal stored ``lines``: more of them for more lines, so that a task's memory stays the same."""
    count, cores = lines.count(), lines.sparkSession.sparkContext.defaultParallelism
    return max(1 + count // LINES_PER_TASK, min(cores, 1 + count // 10_000))


def current_lines(text_lines: DataFrame) -> DataFrame:
    """(file_id, line_no, line, written_at, ingested_at): the current text of each line.

    ``max`` over a struct compares field by field, nulls lowest, which is the
    winning rule: latest ``ingested_at``, then greatest ``line``.
    """
    winner = F.max(F.struct("ingested_at", "line", "written_at")).alias("w")
    # Dealt by key first, the rows are sorted once for the aggregation instead of before and after the shuffle.
    return text_lines.repartition(line_tasks(text_lines), *LINE_KEY).groupBy(*LINE_KEY).agg(winner).select(
        "file_id", "line_no", "w.line", "w.written_at", "w.ingested_at"
    )


def split_text_lines(frame: DataFrame, text: str, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """(keys..., line_no, line): each non-null ``text`` cut at every LF.

    A text ending in LF yields an empty last line, and ``line_no`` counts
    from 0 within the text.
    """
    pieces = F.posexplode(F.split(F.col(text), "\n", -1)).alias("line_no", "line")
    return frame.select(*keys, pieces).withColumn("line_no", F.col("line_no").cast("bigint"))


def document_lines(documents: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, extra..., line_no, line) for every row of the documents table."""
    return split_text_lines(documents, "text", ["doc_id", *extra])


def messy_line(doc_id: Column, line_no: Column, line: Column) -> Column:
    """Inject whitespace variants into a line, chosen by (doc_id + line_no) mod 8.

    0: leading space; 1: two trailing spaces; 2: each space doubled; 3: each
    space turned into a tab; 4: empty; 5: two spaces; otherwise unchanged.
    This exposes the differences between the two tokenizers.
    """
    sel = (doc_id + line_no) % 8
    return (
        F.when(sel == 0, F.concat(F.lit(" "), line))
        .when(sel == 1, F.concat(line, F.lit("  ")))
        .when(sel == 2, F.replace(line, F.lit(" "), F.lit("  ")))
        .when(sel == 3, F.replace(line, F.lit(" "), F.lit("\t")))
        .when(sel == 4, F.lit(""))
        .when(sel == 5, F.lit("  "))
        .otherwise(line)
    )


def messy_document_lines(documents: DataFrame) -> DataFrame:
    """Documents lines with whitespace variants injected (see ``messy_line``)."""
    lines = document_lines(documents)
    return lines.withColumn("line", messy_line(F.col("doc_id"), F.col("line_no"), F.col("line")))
