"""Helpers shared by the corpus operators: written tables, column packing, split groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.workspace import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet in a new shared folder and read back.

    This computes an expensive input once and cuts its lineage: after the loss
    of an executor, later steps read the files again instead of recomputing.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """All columns of ``df`` in one struct column ``row``, beside ``columns``.

    Working columns can then never clash with columns of the input.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(k) for k, c in columns.items()])


def unpacked(df: DataFrame, names: list[str], **columns: Column) -> DataFrame:
    """The columns ``names`` out of ``row``, then ``columns``; a new column replaces one of its own name."""
    kept = [F.col("row").getField(c).alias(c) for c in names if c not in columns]
    return df.select(*kept, *[c.alias(k) for k, c in columns.items()])


def met_in_parts(items: DataFrame, keys: list[str], identity: str, limit: int) -> DataFrame:
    """Deal groups out to tasks so that each pair of a group's items meets in just one task.

    A group of up to ``limit`` items stays whole. A larger one is cut into
    slices of about ``limit`` items by a hash of ``identity``, and a task gets
    two slices. Adds ``slice`` (of the item) and ``first`` and ``second`` (of
    the task): a task with ``first == second`` compares all its items, any
    other compares items of one slice with those of the other only.
    """
    large = (
        items.groupBy(*keys).agg(F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > limit)
        .select(*keys, F.ceil(F.col("members") / limit).cast("int").alias("slices"))
    )
    dealt = items.join(large, keys, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    dealt = dealt.withColumn("slice", F.pmod(F.xxhash64(F.lit("slice"), identity), F.col("slices")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return dealt.select(
        *items.columns, "slice",
        F.least("slice", "other").alias("first"), F.greatest("slice", "other").alias("second"),
    )
