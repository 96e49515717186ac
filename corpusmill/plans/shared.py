"""Jobs over the shared tables: ``documents``, ``conversations`` and ``embeddings``.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Texts are cut into lines at every LF; the line and word operators are the
same ones the corpus jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.jrandom import random_start_weights
from corpusmill.operators import lines as L
from corpusmill.operators import logistic as LR
from corpusmill.operators import matching as M
from corpusmill.operators import words as W
from corpusmill.sources.tables import read_table

EMBEDDING_DIM = 64
CLASSIC_SEED = 42
SCALED_DIVISORS = (1.0, 500.0)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count) of single-space tokens over all documents lines."""
    return W.word_count(L.document_lines(_documents(spark, tables_dir)), "space")


def documents_word_count_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(lang, word, count) of single-space tokens, per document language."""
    lines = L.document_lines(_documents(spark, tables_dir), extra=("lang",))
    return W.word_count(lines, "space", by=["lang"])


def conversations_word_count_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(role, word, count) of single-space tokens over every conversation turn, per role."""
    turns = read_table(spark, tables_dir, "conversations")
    lines = L.split_text_lines(turns, "text", ["role"])
    return W.word_count(lines, "space", by=["role"])


def documents_lines_with_a_and_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(needle, n_lines, n_total): documents lines containing 'a' and 'b'."""
    lines = L.document_lines(_documents(spark, tables_dir))
    counts = M.match_counts(lines, [(0, "a"), (1, "b")])
    needle = F.when(F.col("term_id") == 0, F.lit("a")).otherwise(F.lit("b"))
    return counts.select(needle.alias("needle"), "n_lines", "n_total")


def messy_lines_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tokenizer, word, count) under both tokenizers over whitespace-injected lines."""
    lines = L.messy_document_lines(_documents(spark, tables_dir))
    space = W.word_count(lines, "space").select(F.lit("space").alias("tokenizer"), "word", "count")
    white = W.word_count(lines, "whitespace").select(F.lit("whitespace").alias("tokenizer"), "word", "count")
    return space.unionByName(white)


def messy_line_term_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, line_no, counts): whitespace bag of words of each whitespace-injected line."""
    lines = L.messy_document_lines(_documents(spark, tables_dir))
    return W.gathered_term_counts(lines, ["doc_id", "line_no"], "whitespace")


def embedding_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(group_id, vec_id, y, x): the embeddings as labelled points, y = -1 for even labels.

    A null label or embedding, or an embedding whose length is not 64,
    fails the job.
    """
    emb = read_table(spark, tables_dir, "embeddings")
    bad = F.col("label").isNull() | F.col("embedding").isNull() | (F.size("embedding") != EMBEDDING_DIM)
    x = F.when(~bad, F.col("embedding").cast("array<double>")).otherwise(
        F.raise_error(F.concat(F.lit("bad embedding row vec_id="), F.col("vec_id").cast("string")))
    )
    y = F.when(F.col("label") % 2 == 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    return emb.select(F.lit(0).cast("bigint").alias("group_id"), "vec_id", y.alias("y"), x.alias("x"))


def _fit_embeddings(spark: SparkSession, tables_dir: str, models: DataFrame, iterations: int) -> DataFrame:
    pts = embedding_points(spark, tables_dir).select("group_id", "y", "x")
    result = LR.train(spark, pts, models, EMBEDDING_DIM, final_loss=False)
    return LR.final_weights(spark, result)


def embeddings_fit_scaled(spark: SparkSession, tables_dir: str, iterations: int = 3) -> DataFrame:
    """(divisor, feature_index, weight): zero start, step gradient / S for S in 1 and 500."""
    models = spark.createDataFrame(
        [(i, 0, EMBEDDING_DIM, iterations, d, [0.0] * EMBEDDING_DIM) for i, d in enumerate(SCALED_DIVISORS)],
        "model_id BIGINT, group_id BIGINT, dim INT, iterations INT, divisor DOUBLE, w ARRAY<DOUBLE>",
    )
    final = _fit_embeddings(spark, tables_dir, models, iterations)
    divisors = spark.createDataFrame(list(enumerate(SCALED_DIVISORS)), "model_id BIGINT, divisor DOUBLE")
    weights = LR.explode_weights(final.join(divisors, "model_id"), ["divisor"])
    return weights.select("divisor", "feature_index", "weight")


def embeddings_fit_logistic(spark: SparkSession, tables_dir: str, iterations: int = 3) -> DataFrame:
    """(feature_index, weight): unit steps from the seed-42 random start."""
    base = spark.range(1).select(
        F.lit(0).cast("bigint").alias("model_id"), F.lit(0).cast("bigint").alias("group_id"),
        F.lit(EMBEDDING_DIM).alias("dim"), F.lit(iterations).alias("iterations"),
        F.lit(1.0).alias("divisor"),
        random_start_weights(F.lit(CLASSIC_SEED), F.lit(EMBEDDING_DIM), EMBEDDING_DIM).alias("w"),
    )
    final = _fit_embeddings(spark, tables_dir, base, iterations)
    return LR.explode_weights(final, []).select("feature_index", "weight")
