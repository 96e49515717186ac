"""Loading delimited labeled-point lines into (y, x) rows.

A point line holds a label and ``dim`` features joined by the file's
delimiter, with no header or quoting. Parsing follows Java's
``String.split``: empty fields at the end are dropped, empty fields elsewhere
are kept (and rejected). Each field is trimmed of characters up to U+0020 and
must be a finite decimal number.

Parsing is a projection: no shuffle, and the per-file delimiter and feature
count come from joining the small file catalogue. Invalid lines are not
dropped silently; ``parse_point_lines`` returns the reason each one fails,
so callers can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.numbers import finite_decimal, is_blank, trim_control

REASONS = ("blank", "field_count", "empty_field", "not_a_number")


def current_point_lines(point_lines: DataFrame) -> DataFrame:
    """(file_id, line_no, line, ingested_at): latest delivery of each line, ties to the greatest text."""
    winner = F.max(F.struct("ingested_at", "line")).alias("w")
    return point_lines.groupBy("file_id", "line_no").agg(winner).select(
        "file_id", "line_no", "w.line", "w.ingested_at"
    )


def _fields(line: Column, delimiter: Column) -> Column:
    stripped = F.rtrim(line, delimiter)
    quoted = F.concat(F.lit("\\Q"), delimiter, F.lit("\\E"))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, quoted, -1))


def _once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """``frame`` with the column ``name``, worked out once per row however often it is used.

    Spark copies the expression of a plain column into each filter and column that uses it.
    """
    return frame.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def parse_point_lines(lines: DataFrame, files: DataFrame | None = None,
                      delimiter: str | None = None, dim: int | None = None,
                      label_style: str | None = None) -> DataFrame:
    """Parse ``lines`` (file_id, line_no, line, ...) into points and reasons.

    The delimiter, feature count and label style come from ``files``
    (file_id, delimiter, dim, label_style) or, when given, from the
    ``delimiter``/``dim``/``label_style`` arguments, which override the
    catalogue. Returns the input columns plus ``reason`` (null when valid),
    ``y`` and ``x`` (null when invalid). With ``label_style`` 'binary' the
    label is mapped to ``2y - 1``.
    """
    frame = lines
    if files is not None:
        cat = files.select(
            "file_id",
            F.col("delimiter").alias("_delim"),
            F.col("dim").alias("_dim"),
            F.col("label_style").alias("_style"),
        )
        frame = frame.join(cat, "file_id", "left")
    else:
        frame = frame.select("*", F.lit(None).cast("string").alias("_delim"),
                             F.lit(None).cast("int").alias("_dim"), F.lit(None).cast("string").alias("_style"))
    if delimiter is not None:
        frame = frame.withColumn("_delim", F.lit(delimiter))
    if dim is not None:
        frame = frame.withColumn("_dim", F.lit(int(dim)))
    if label_style is not None:
        frame = frame.withColumn("_style", F.lit(label_style))

    line = F.col("line")
    frame = _once(frame, "_fields", F.transform(_fields(line, F.col("_delim")), trim_control))
    frame = _once(frame, "_values", F.transform("_fields", finite_decimal))
    fields, values = F.col("_fields"), F.col("_values")
    reason = (
        F.when(F.col("_delim").isNull() | F.col("_dim").isNull(), F.lit("unknown_file"))
        .when(line.isNull() | (F.size(fields) == 0) | is_blank(line), F.lit("blank"))
        .when(F.size(fields) != F.col("_dim") + 1, F.lit("field_count"))
        .when(F.array_contains(fields, ""), F.lit("empty_field"))
        .when(F.exists(values, lambda v: v.isNull()), F.lit("not_a_number"))
    )
    raw_y = F.get(values, 0)
    y = F.when(F.col("_style") == "binary", raw_y * 2.0 - 1.0).otherwise(raw_y)
    x = F.slice(values, 2, F.greatest(F.col("_dim"), F.lit(1)))
    frame = frame.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    frame = frame.withColumn("y", F.when(valid, y)).withColumn("x", F.when(valid, x))
    return frame.drop("_delim", "_dim", "_style", "_fields", "_values")


def valid_points(parsed: DataFrame, keys: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """(keys..., y, x) of the valid rows of ``parse_point_lines``."""
    return parsed.where(F.col("reason").isNull()).select(*keys, "y", "x")


def rejected_lines(parsed: DataFrame, keys: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """(keys..., line, reason) of the invalid rows of ``parse_point_lines``."""
    return parsed.where(F.col("reason").isNotNull()).select(*keys, "line", "reason")


def parse_point_file(spark, path: str, delimiter: str, dim: int, label_style: str | None = None) -> DataFrame:
    """All lines of a headerless delimited point file (or folder), parsed as by ``parse_point_lines``.

    Lines end at LF, CR or CRLF. ``line_no`` grows in the order in which Spark
    reads the lines, with gaps; ``file_id`` is 0.
    """
    text = spark.read.text(path).withColumnRenamed("value", "line")
    text = text.select(F.lit(0).cast("bigint").alias("file_id"),
                       F.monotonically_increasing_id().alias("line_no"), "line")
    return parse_point_lines(text, delimiter=delimiter, dim=dim, label_style=label_style)


def read_points_delimited(spark, path: str, delimiter: str, dim: int, label_style: str | None = None,
                          strict: bool = True) -> DataFrame:
    """Load a headerless delimited point file (or folder) into (line_no, y, x).

    With ``strict`` the first invalid line fails the job, as a plain text
    loader would; otherwise invalid lines are dropped here and can be listed
    with ``parse_point_file``.
    """
    parsed = parse_point_file(spark, path, delimiter, dim, label_style)
    if strict:
        # The check is a filter, which runs whatever columns the caller
        # later selects (a projection could be pruned away by a count).
        failing = F.raise_error(F.concat(F.lit("invalid point line ("), F.col("reason"), F.lit("): "), F.col("line")))
        checked = parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failing.cast("boolean")))
        return checked.select("line_no", "y", "x")
    return valid_points(parsed, ("line_no",))
