"""Incremental and streaming jobs over arriving text lines and point lines.

Each public function takes ``(spark, tables_dir)`` and returns the table the
job maintains, read once all input has been processed.
Without an explicit ``state_dir`` the job's state folder is named after the
path of its inputs, so running it again takes in what has arrived since (and
changes nothing if nothing has).

Structured Streaming reads the input tables (a Parquet file source); every
micro-batch goes through ``foreachBatch`` into a partition of its own, and the
stream's checkpoint records which files were consumed. Files can come in any
order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill import workspace
from corpusmill.operators import matching as M
from corpusmill.operators import words as W
from corpusmill.plans.points import max_dim, point_files
from corpusmill.sources.tables import read_table, table_path
from corpusmill.streaming.current_counts import CurrentLineCounts
from corpusmill.streaming.incremental import FirstArrivalPoints, HourlyWordCounts, OnlineLogistic, RetrainOnChange
from corpusmill.streaming.sources import run_to_end, stream_table


def _state(spark: SparkSession, tables_dir: str, job: str, names: list[str], state_dir: str | None) -> str:
    if state_dir:
        return state_dir
    key = hashlib.sha1("\n".join(table_path(tables_dir, n) for n in names).encode()).hexdigest()[:16]
    return workspace.keyed_dir(spark, job, key)


def space_words(lines: DataFrame) -> DataFrame:
    return W.tokenize(lines, [], "space", with_pos=False)


def _take_in(spark: SparkSession, tables_dir: str, name: str, root: str, merge, max_files_per_trigger: int | None) -> None:
    """Run ``merge`` over the files of table ``name`` that have arrived since the last run."""
    workspace.check_unchanged(spark, root, [table_path(tables_dir, name)])
    run_to_end(stream_table(spark, tables_dir, name, max_files_per_trigger), merge, f"{root}/checkpoint")


def word_count_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """(word, count): a stored single-space word count into which each run merges all that has arrived since the last one."""
    root = _state(spark, tables_dir, "word-count-upsert", ["text_lines"], state_dir)
    return _kept_word_counts(spark, tables_dir, root, None)


def word_count_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """(word, count): single-space word counts kept current while text lines stream in."""
    root = _state(spark, tables_dir, "word-count-stream", ["text_lines"], state_dir)
    return _kept_word_counts(spark, tables_dir, root, max_files_per_trigger)


def _kept_word_counts(spark: SparkSession, tables_dir: str, root: str, max_files_per_trigger: int | None) -> DataFrame:
    counter = CurrentLineCounts(spark, f"{root}/tables", space_words, ["word"], "word STRING")
    _take_in(spark, tables_dir, "text_lines", root, counter.merge, max_files_per_trigger)
    return counter.counts()


def match_counts_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """(term_id, term, n_lines): current lines containing each match term, kept up to date."""
    root = _state(spark, tables_dir, "match-counts-stream", ["text_lines", "search_terms"], state_dir)
    terms_df = read_table(spark, tables_dir, "search_terms").where(F.col("term_use") == "match").select(
        "term_id", "term"
    )
    terms = [t for t in M.collect_terms(terms_df) if t[1] is not None]

    def emit(lines: DataFrame) -> DataFrame:
        return M.matching_pairs(lines, terms, [])

    counter = CurrentLineCounts(spark, f"{root}/tables", emit, ["term_id"], "term_id BIGINT")
    _take_in(spark, tables_dir, "text_lines", root, counter.merge, max_files_per_trigger)
    counts = counter.counts()
    return terms_df.join(counts, "term_id", "left").select(
        "term_id", "term", F.coalesce("count", F.lit(0)).cast("bigint").alias("n_lines")
    )


def hourly_word_count_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """(window_start, word, count): whitespace words per UTC hour written, late rows set aside."""
    root = _state(spark, tables_dir, "hourly-word-count-stream", ["text_lines"], state_dir)
    hourly = HourlyWordCounts(spark, f"{root}/tables")
    _take_in(spark, tables_dir, "text_lines", root, hourly.merge, max_files_per_trigger)
    return hourly.windows().where(F.col("count") > 0)


def hourly_late_rows(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The side table of lines that arrived too late for their hour (run the stream first)."""
    root = _state(spark, tables_dir, "hourly-word-count-stream", ["text_lines"], state_dir)
    return HourlyWordCounts(spark, f"{root}/tables").late()


def point_lines_stream_validate(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """(file_id, line_no, y, x): valid points appended as point lines stream in, each key once."""
    root = _state(spark, tables_dir, "point-lines-stream", ["point_lines", "point_files"], state_dir)
    validator = FirstArrivalPoints(spark, f"{root}/tables", point_files(spark, tables_dir))
    _take_in(spark, tables_dir, "point_lines", root, validator.merge, max_files_per_trigger)
    return validator.points()


def online_logistic_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """(file_id, feature_index, weight, n_points, n_steps): per-file weights after one step per batch."""
    root = _state(spark, tables_dir, "online-logistic-stream", ["point_lines", "point_files"], state_dir)
    files = point_files(spark, tables_dir)
    online = OnlineLogistic(spark, f"{root}/tables", files)
    _take_in(spark, tables_dir, "point_lines", root, online.merge, max_files_per_trigger)
    models = online.models()
    return models.select("file_id", "n_points", "n_steps", F.posexplode("w").alias("feature_index", "weight")).select(
        "file_id", F.col("feature_index").cast("int"), "weight", "n_points", "n_steps"
    )


def retrain_on_new_points(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """(file_id, feature_index, weight, trained_through): per-file models retrained as points change."""
    root = _state(spark, tables_dir, "retrain-on-new-points", ["point_lines", "point_files"], state_dir)
    files = point_files(spark, tables_dir)
    keeper = RetrainOnChange(spark, f"{root}/tables", files, max_dim(files))
    _take_in(spark, tables_dir, "point_lines", root, keeper.merge, max_files_per_trigger)
    return keeper.models()
