"""Connected components of a link table, with joins and grouped minimums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hook(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them.

    With ``both_ways`` the larger neighbours move to that node; without, the node
    and its smaller neighbours do. A node of any degree costs one minimum.
    """
    near = links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    if both_ways:
        near = near.union(links.select("a", "b"))
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = near.join(least, "u").select("u", "v", "m")
    if both_ways:
        pairs = moved.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        pairs = moved.select(F.col("m").alias("a"), F.col("v").alias("b")).union(
            least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return pairs.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has two id columns; direction, loops, repeats and NULLs don't
    matter. Returns ``id`` and ``component``. Each round is checkpointed, so a
    lost executor costs at most one round.
    """
    first, second = links.columns[:2]
    links = links.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
    links = links.where("a < b").distinct().checkpoint()
    seen = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
        links = _hook(_hook(links, both_ways=True), both_ways=False).checkpoint()
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
        links.select("a", "a").distinct())
