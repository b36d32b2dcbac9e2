"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesheet.llm.common import saved


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (else the smaller) neighbours of each node to its least neighbour.

    Links are (a, b) with a > b. The least neighbour comes from an aggregate and a
    join, so a node with very many neighbours needs no task of its own.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    near = both.join(least, "a")
    if larger:
        near = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        near = near.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("x")).select("x.*")
    return near.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node, as (node, root), for ``links`` (a, b) of numbers.

    Alternates between linking larger and smaller neighbours to the least one
    until every component is a star; that takes a few rounds, growing with the
    logarithm of the longest path. Each round is written to the shared checkpoint
    folder. Nodes without links, and links of a node to itself, return no row.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") > F.col("b")).distinct()
    seen = None
    while True:
        now = saved(_stars(_stars(now, larger=True), larger=False), "components")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
