"""The corpus operators over the tables of a folder; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm import boilerplate, bpe, embeddings, licenses, mixing, passages, quality, search, simhash, suffix_tree, warc
from corpusmill.llm.tables import written
from corpusmill.sources.tables import read_table
from corpusmill.workspace import fresh_dir

VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list the records as they are read back."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return warc.read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem",
    )


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and licence texts in each document."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", licenses.find_licences(F.col("text")).alias("found"))
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")
    phrases, spans = F.col("found.phrases"), F.col("found.spans")
    return found.select(
        "doc_id", "found.n_words", F.aggregate(phrases.places, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
        F.array_min(phrases.first_word).alias("first_word"), F.array_max(phrases.last_word).alias("last_word"),
        labels(phrases.label).alias("base_labels"), labels(phrases.label, spans.label).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max(spans.covered), F.lit(0.0))).alias("score"),
    )


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near copies each vector has, its group, and whether it is the one to keep."""
    linked = embeddings.link_vectors(read_table(spark, tables_dir, "embeddings"))
    return linked.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with hashes of its token ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = vocabulary_path()
    coded = bpe.decode(bpe.encode(docs, path).drop("text"), path)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def remove_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that many sources share, and how many lines each one lost."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.drop_shared_lines(docs)


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id in its group of near copies."""
    grouped = simhash.group_documents(read_table(spark, tables_dir, "documents"))
    return grouped.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id",
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule counts of each document and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    measured = written(docs.select("doc_id", quality.measure(F.col("text")).alias("counts")), "rule-counts")
    rules = quality.fit(measured, read_table(spark, tables_dir, "labels"))
    return measured.select(
        "doc_id", *[F.col("counts").getField(c).alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality.failed(F.col("counts")).alias("base_failed"), quality.judge(F.col("counts"), rules).alias("kept"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources to their target weights takes."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 chance of each document under a suffix tree, learned from six sevenths of the documents."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return suffix_tree.score_texts(read_table(spark, tables_dir, "documents"), held_out).withColumnRenamed("id", "doc_id")


def score_quality(spark: SparkSession, tables_dir: str, least: float = 0.3) -> DataFrame:
    """How likely each document is of good quality, by a model that never saw the labels of a fifth of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = passages.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), passages.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return search.search(docs, items).withColumnRenamed("id", "doc_id")
