"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Vectors are scaled to length one, centred and turned by a learned rotation whose signs give balanced
bits: alternating between the signs and the best rotation towards them shrinks
the quantisation error. The codes of ``ROTATIONS`` rotations are cut into
pieces of ``PIECE_BITS`` bits, one Hamming table for each piece. Vectors that
agree in a piece are candidates, and their cosine is then computed from the
original vectors in double precision.

The rotations are learned from at most ``SAMPLE_ROWS`` vectors, those with the
smallest hash of their id; all vectors are indexed and compared.

Equal vectors are compared once for all. In a table, a pair is looked at only if
no earlier table holds it, so each link counts once without listing pairs. Each
task returns numbers of links and a spanning forest. Large buckets are split
between tasks.

Odd input: vectors that are null, empty, zero or have null or non-finite
components link with nothing, nor do rows without a label. Vectors of different
lengths aren't compared. Repeated ids stay separate rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.components import components
from corpusmill.llm.tables import met_in_parts, written

LEAST_COSINE = 0.93
SAMPLE_ROWS = 10_000
ROTATIONS = 2
PIECE_BITS = 8
STEPS = 30
BUCKET_ROWS = 4_096
BLOCK = 1_024
#: Links that a task holds before it adds them up.
MOST_PAIRS = 2_000_000


def learn_rotations(vectors: np.ndarray, rotations: int = ROTATIONS, steps: int = STEPS) -> list[tuple[np.ndarray, np.ndarray]]:
    """(mean, rotation) pairs; each rotation starts at random and is fitted to the signs that it gives."""
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    found = []
    for seed in range(rotations):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2))[0]
        for _ in range(steps):
            signs = np.where(centred @ turn >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(centred.T @ signs)
            turn = left @ right
        found.append((mean, turn))
    return found


def codes(vectors: np.ndarray, rotations: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The pieces of each vector's code, one column for each table."""
    bits = np.concatenate([(vectors - mean) @ turn >= 0 for mean, turn in rotations], axis=1)
    size = min(PIECE_BITS, bits.shape[1])
    bits = bits[:, :bits.shape[1] // size * size].reshape(len(vectors), -1, size)
    return bits @ (1 << np.arange(size))


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.array(vectors.tolist(), dtype=np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _pieces(rotations: dict[int, list[tuple[np.ndarray, np.ndarray]]]):
    @F.pandas_udf("array<int>")
    def pieces(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for length, same in vectors.groupby(vectors.map(len)):
            turns = rotations.get(length) or learn_rotations(np.zeros((1, length)), steps=0)
            out[same.index] = list(codes(_unit(same), turns).astype(np.int32))
        return out

    return pieces


def _united(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups after linking ``a`` with ``b``; a group is named by its first member."""
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low < high
        np.minimum.at(group, high[apart], low[apart])
        while (further := group[group]).tobytes() != group.tobytes():
            group = further
        a, b = a[apart], b[apart]
    return group


def _links_of_buckets(least: float):
    """For one task with many buckets: how many vectors each one newly meets, and the first vector of its group."""

    def links(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["bucket", "first", "second"], ignore_index=True)
        unit, pieces = _unit(part["vector"]), np.array(part["pieces"].tolist())
        rows, cut, node, table = (part[c].to_numpy() for c in ("rows", "slice", "node", "table"))
        across = (part["first"] != part["second"]).to_numpy()
        linked, group, found, held = np.zeros(len(part)), np.arange(len(part)), [], 0
        keys = part[["bucket", "first", "second"]].to_numpy()
        starts = np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(part)]))

        def settle() -> None:
            nonlocal group
            a, b = (np.concatenate(x) for x in zip(*found))
            np.add(linked, np.bincount(a, rows[b], len(part)) + np.bincount(b, rows[a], len(part)), out=linked)
            group = _united(group, a, b)
            found.clear()

        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            for at in range(start, end, BLOCK):
                for other in range(at, end, BLOCK):
                    here, there = slice(at, min(at + BLOCK, end)), slice(other, min(other + BLOCK, end))
                    a, b = np.nonzero(unit[here] @ unit[there].T >= least)
                    a, b = a + at, b + other
                    fresh = a < b
                    if across[start]:
                        fresh &= cut[a] != cut[b]
                    a, b = a[fresh], b[fresh]
                    if len(a):
                        fresh = ~(pieces[a, :table[start]] == pieces[b, :table[start]]).any(axis=1)
                        found.append((a[fresh], b[fresh]))
                        held += len(a)
                    if held > MOST_PAIRS:
                        settle()
                        held = 0
        if found:
            settle()
        some = linked > 0
        return pd.DataFrame({"node": node[some], "links": linked[some].astype(np.int64), "near": node[group[some]]})

    return links


def link_vectors(df: DataFrame, least: float = LEAST_COSINE, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` (the smallest id in reach) of each vector, by cosine within a label."""
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = df.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), numbers.alias("vector"))
    rows = rows.withColumn("node", F.when(sound, F.xxhash64("label", "vector")))
    classes = written(
        rows.where("node IS NOT NULL").groupBy("node", "label", "vector").agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("least_id")),
        "vectors",
    )
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    rotations = {n: learn_rotations(_unit(same)) for n, same in sample.groupby(sample.map(len))} if len(sample) else {}
    coded = classes.select("node", "label", "rows", "vector", _pieces(rotations)(F.col("vector")).alias("pieces"))
    items = coded.select("*", F.posexplode("pieces").alias("table", "piece"))
    items = items.withColumn("bucket", F.xxhash64("label", F.size("vector"), "table", "piece")).drop("label", "piece")
    dealt = met_in_parts(items, ["bucket"], "node", BUCKET_ROWS)
    tasks = 1 + classes.count() // BUCKET_ROWS * 4
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("bucket", "first", "second"), F.lit(tasks))).withColumn("length", F.size("vector"))
    found = written(
        dealt.groupBy("length", "task").applyInPandas(_links_of_buckets(least), "node long, links long, near long"), "vector-links"
    )
    groups = components(found.select("node", "near")).withColumnRenamed("component", "group")
    each = (
        classes.select("node", "rows", "least_id")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
        .select("node", (F.col("rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "least_id", F.coalesce("group", "node").alias("group"))
    )
    least_ids = each.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return rows.select("id", "node").join(each.join(least_ids, "group"), "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
    )
