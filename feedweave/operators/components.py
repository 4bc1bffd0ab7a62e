"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.session import checkpointed


def _rewire(links: DataFrame, towards_larger: bool) -> DataFrame:
    """One star step over links ``(a, b)`` with ``a > b``: every node's chosen
    neighbours are linked to the smallest node of its neighbourhood.

    The large step moves all larger neighbours of every node, the small step
    all smaller ones and the node itself.
    """
    if towards_larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = around.join(smallest, "a")
    if towards_larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(smallest.select("a", F.col("low").alias("b"))))
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is
    its smallest node.

    Large-star and small-star steps alternate until nothing changes, which
    takes about the logarithm of the longest path.  A node's neighbourhood is
    only aggregated and joined, never gathered.  Every round is checkpointed,
    so lineage stays short and a lost executor costs one round.
    """
    current = checkpointed(links.where(F.col("a") != F.col("b"))
                           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        check = current.agg(F.count(F.lit(1)).alias("n"),
                            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if check == state or not check["n"]:
            break
        state = check
        current = checkpointed(_rewire(_rewire(current, towards_larger=True), towards_larger=False))
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
