"""Removing lines that many sites share.

A line that stands on ``min_sites`` different sites or more is boilerplate. One
document keeps it, that with the smallest id, and it goes from all others.

How many sites a line has comes from one HyperLogLog sketch per line, merged by
the aggregation, so a line on a million pages sends one small sketch per task
to the shuffle. Where the estimate is too near the threshold to decide, the
sites are counted exactly.

The few lines that may be shared are stored before they meet the documents
again. Spark then sees the size of both sides of each join and can split the
rows of a very frequent line between tasks.

Odd input: lines are compared as whole strings; lines without a word are never
boilerplate. Documents without a site count as one site together. A null text
stays null and a text may become empty. Ids may be null (they come last) and
may repeat: rows equal in id and text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.tables import packed, unpacked, written

MIN_SITES = 5
SKETCH_BITS = 12
#: Relative error of a sketch: five standard deviations.
SKETCH_ERROR = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_key(line: Column) -> Column:
    return F.unhex(F.md5(line))


def _lines(docs: DataFrame, text: str, site: str, doc_id: str) -> DataFrame:
    """A row for each line with a word, with its place ``at`` in its document."""
    return (
        docs.select(
            # Null ids sort after all others.
            F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key")).alias("doc"),
            F.coalesce(F.concat(F.lit("site "), F.col(site).cast("string")), F.lit("none")).alias("site"),
            F.posexplode(F.split(text, "\n", -1)).alias("at", "line"),
        )
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .select("doc", "site", "at", _line_key(F.col("line")).alias("line_key"))
    )


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text", site: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``line_key`` of each line on ``min_sites`` sites or more, with the document that keeps it."""
    lines = _lines(docs, text, site, doc_id)
    sketched = lines.groupBy("line_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("doc").alias("keeper"),
    )
    sketched = written(sketched.where(F.col("sites") >= min_sites * (1 - SKETCH_ERROR) - 0.5), "line-sites")
    clear = F.col("sites") > min_sites * (1 + SKETCH_ERROR) + 0.5
    near = sketched.where(~clear)
    exact = (
        lines.join(near.select("line_key"), "line_key", "left_semi")
        # Grouped as one value, the pairs are dealt anew after a first aggregation in each task.
        .select(F.struct("line_key", "site").alias("pair")).distinct()
        .groupBy("pair.line_key").agg(F.count(F.lit(1)).alias("exact_sites"))
        .where(F.col("exact_sites") >= min_sites)
    )
    return (
        sketched.join(exact, "line_key", "left")
        .where(clear | F.col("exact_sites").isNotNull())
        .select("line_key", "keeper")
    )


def drop_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text", site: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and ``removed_lines``, how many went."""
    lines = _lines(docs, text, site, doc_id)
    shared = written(shared_lines(docs, min_sites, text, site, doc_id), "shared-lines")
    removed = (
        lines.join(shared, "line_key")
        .where(F.col("doc") != F.col("keeper"))
        .groupBy("doc").agg(F.collect_set("at").alias("gone"))
        .select(F.col("doc.id").alias("gone_id"), F.col("doc.text_key").alias("gone_key"), "gone")
    )
    whole = packed(docs, doc=F.col(doc_id), text_key=F.xxhash64(text), text=F.col(text))
    joined = whole.join(removed, F.col("doc").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_key")), "left")
    # Lines are picked by place: the time for a text grows with its lines, not with their square.
    split = joined.withColumn("parts", F.when(F.col("gone").isNotNull(), F.split("text", "\n", -1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "gone")
    changed = split.withColumn("left", F.when(F.col("gone").isNotNull(), F.transform(kept, lambda at: F.get("parts", at))))
    return unpacked(
        changed, docs.columns,
        **{
            text: F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")),
            "removed_lines": F.coalesce(F.array_size("gone"), F.lit(0)).cast("long"),
        },
    )
