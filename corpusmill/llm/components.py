"""Connected components of a graph whose links don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.tables import written


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link a node's neighbours to the smallest of them and of the node itself.

    ``links`` has ``u`` > ``v``. With ``both_ways`` a node's larger neighbours
    move, else the node and its smaller ones. Each step keeps all nodes that
    were connected connected.
    """
    if both_ways:
        near = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = links
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    moved = near.join(least, "u")
    if both_ways:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            least.select("u", F.col("least").alias("v"))
        )
    return moved.where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of ``links`` (two columns of type long).

    Alternates two star-forming steps until each node links to the smallest
    node of its component only. The number of steps grows with the logarithm
    of the number of links; each one's result is stored, and only two numbers
    reach the driver. Nodes that have no link to another node aren't returned.
    """
    a, b = links.columns
    now = written(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links"
    )
    before = None
    while True:
        state = now.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        now = written(_to_smallest(_to_smallest(now, True), False), "links")
