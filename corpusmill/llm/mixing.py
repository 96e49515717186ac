"""Mixing sources to target weights by pivotal rounding.

A source's target says how many of its words the mix takes. Each of its
documents should then be taken ``target / source size`` times, which is seldom
a whole number. Pivotal rounding settles two documents at a time: words move at
random from one to the other until one of them is taken a whole number of
times, and the other one goes on with what is left. Every such step keeps the
source's number of words, so a source misses its target by no more than part
of one document.

Documents are settled in small blocks; the one that each block leaves over
goes to the next level, where 64 blocks meet, until one is left per source.
All randomness comes from hashes, so a rerun takes the same documents.

Odd input: null texts and texts without words have size 0; they are taken
as often as the whole part of their source's rate says. Null sources are one
source, the last. Rows that agree in id, source and text are taken alike.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.tables import packed, unpacked, written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0
BLOCK = 64
SEED = 11


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    begun = F.ltrim(text, F.lit(" \t\n\u000b\f\r"))
    # A letter for each word and the space after it.
    marks = F.regexp_replace(begun, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Adds ``target`` to ``sizes`` (source, source_size).

    Sources in code point order, null last, get the weights in turn and share
    ``share`` of all words. A source stops at ``most`` times its size and the
    others share the rest. That is a common level: a source's target is its
    weight times the level, or its bound if that is less.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    at = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), at + 1))
    ranked = ranked.withColumn("bound", F.col("source_size") * most).withColumn("full_at", F.col("bound") / F.col("weight"))
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(every) * share
    level = (total - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = ranked.withColumn("level", level)
    # The first source, by the level that fills it, which the level of the rest doesn't fill.
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(every)
    return levels.withColumn("common", common).select(
        "source", "source_size",
        F.coalesce(F.least("bound", F.col("weight") * F.col("common.level")), F.col("bound")).alias("target"),
    )


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _settle(units: Column, unit_type: str) -> Column:
    """Fold the fractional units of a block: ``done`` has those with 0 or 1 more copies, ``left`` at most one."""
    start = F.struct(
        F.lit(None).cast(unit_type).alias("left"),
        F.array().cast("array<struct<key:bigint,more:int>>").alias("done"),
    )

    def decided(unit: Column, more: Column) -> Column:
        return F.struct(unit["key"].alias("key"), more.cast("int").alias("more"))

    def moved(unit: Column, part: Column) -> Column:
        return F.struct(unit["key"].alias("key"), unit["size"].alias("size"), part.alias("part"))

    def step(state: Column, new: Column) -> Column:
        old = state["left"]
        to_old = F.least((1 - old["part"]) * old["size"], new["part"] * new["size"])
        to_new = F.least(old["part"] * old["size"], (1 - new["part"]) * new["size"])
        draw = F.pmod(F.xxhash64(F.lit(SEED), old["key"], new["key"]), F.lit(1 << 52)) / float(1 << 52)

        def move(m: Column) -> Column:
            up = m["draw"] * (m["to_old"] + m["to_new"]) < m["to_new"]
            return _let(F.struct(up.alias("up"), F.when(up, m["to_old"]).otherwise(-m["to_new"]).alias("gain")), moved_by)

        def moved_by(g: Column) -> Column:
            # The unit whose own room set the amount ends at 0 or 1 exactly.
            old_whole = F.when(g["up"], (1 - old["part"]) * old["size"] <= new["part"] * new["size"]).otherwise(
                old["part"] * old["size"] <= (1 - new["part"]) * new["size"]
            )
            return F.when(
                old_whole, settled(moved(new, new["part"] - g["gain"] / new["size"]), decided(old, g["up"]))
            ).otherwise(settled(moved(old, old["part"] + g["gain"] / old["size"]), decided(new, ~g["up"])))

        def settled(rest: Column, whole: Column) -> Column:
            """The state after ``whole`` is decided; so is ``rest`` if its part came out whole, too."""
            return _let(rest, lambda r: F.when(
                (r["part"] > 0) & (r["part"] < 1), F.struct(r.alias("left"), F.concat(state["done"], F.array(whole)).alias("done"))
            ).otherwise(
                F.struct(F.lit(None).cast(unit_type).alias("left"), F.concat(state["done"], F.array(whole, decided(r, r["part"] >= 1))).alias("done"))
            ))

        both = _let(F.struct(to_old.alias("to_old"), to_new.alias("to_new"), draw.alias("draw")), move)
        return F.when(old.isNull(), F.struct(new.alias("left"), state["done"].alias("done"))).otherwise(both)

    return F.aggregate(units, start, step)


def round_copies(units: DataFrame) -> DataFrame:
    """``key`` and ``more`` (0 or 1) for units (``key``, ``source``, ``size`` > 0, 0 < ``part`` < 1)."""
    unit_type = "struct<key:bigint,size:double,part:double>"
    levels = max(1, ceil(log(max(2, units.count()), BLOCK)))
    now = units.select(
        "source", F.pmod(F.xxhash64(F.lit(SEED), "key"), F.lit(BLOCK ** (levels - 1))).alias("block"),
        F.struct("key", F.col("size").cast("double").alias("size"), F.col("part").cast("double").alias("part")).alias("unit"),
    )
    done = []
    for _ in range(levels):
        folded = now.groupBy("source", "block").agg(_settle(F.sort_array(F.collect_list("unit")), unit_type).alias("state"))
        folded = written(folded, "mixed-blocks")
        done.append(folded.select(F.explode("state.done").alias("d")).select("d.*"))
        now = folded.where("state.left IS NOT NULL").select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("state.left").alias("unit"))
    draw = F.pmod(F.xxhash64(F.lit(SEED), "unit.key"), F.lit(1 << 52)) / float(1 << 52)
    out = now.select("unit.key", (draw < F.col("unit.part")).cast("int").alias("more"))
    for part in done:
        out = out.unionByName(part)
    return out


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the document."""
    sized = packed(docs, source=F.col(source), size=count_words(F.col(text)), key=F.xxhash64(doc_id, source, text, F.lit(SEED)))
    units = written(sized.groupBy("source", "key").agg(F.sum("size").alias("size")), "mixed-units")
    targets = written(source_targets(units.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "mixed-sources")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(F.lit(0.0))
    rates = targets.select(F.col("source").alias("of_source"), "source_size", "target", rate.alias("rate"))

    def rated(df: DataFrame) -> DataFrame:
        return df.join(rates, F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")

    fractional = rated(units).withColumn("part", F.col("rate") - F.floor("rate")).where("size > 0 AND part > 0")
    more = round_copies(fractional.select("key", "source", "size", "part"))
    taken = rated(sized).join(more, "key", "left")
    return unpacked(
        taken, docs.columns, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"),
        copies=(F.floor("rate") + F.coalesce("more", F.lit(0))).cast("long"),
    )
