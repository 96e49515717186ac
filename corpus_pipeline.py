"""From raw documents to encoded training data, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run``
stores what a stage returns as Parquet in the shared checkpoint folder, and the
next one reads it from there, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm import boilerplate, bpe, mixing, quality, simhash
from corpusmill.llm.jobs import vocabulary_path
from corpusmill.llm.tables import packed, unpacked, written
from corpusmill.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    measured = written(docs.select("doc_id", quality.measure(F.col("text")).alias("counts")), "rule-counts")
    rules = quality.fit(measured, read_table(spark, tables_dir, "labels"))
    judged = packed(docs, counts=quality.measure(F.col("text")))
    return unpacked(judged.where(quality.judge(F.col("counts"), rules)), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many sources share; ``n_chars`` follows the text."""
    cleaned = boilerplate.drop_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mixed = mixing.mix(docs).where("copies > 0")
    repeated = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the token ids of their text."""
    return bpe.encode(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
