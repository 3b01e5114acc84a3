"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast import storage


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """The smallest member of the component of each linked node.

    `links` has the columns a and b; the result has node and root, with one row
    per node.  Rounds of two steps hang each node below the smallest one it
    knows of until nothing changes, which takes a number of rounds that grows
    with the logarithm of the longest path.  Each round is written to
    `work_dir`, so a lost executor costs one round at most.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges = storage.save_and_read(edges, work_dir, "links-0")
    before, step = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())
        before, step = state, step + 1
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        hung = storage.save_and_read(_hung(both, F.col("root") > F.col("node")), work_dir, f"hung-{step}")
        edges = storage.save_and_read(_hung(hung, F.lit(True)).distinct(), work_dir, f"links-{step}")


def _hung(pairs: DataFrame, moved) -> DataFrame:
    """Link the neighbours for which `moved` holds, and the node itself, to the smallest of them all."""
    least = pairs.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    neighbours = pairs.where(moved).join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    own = least.select("node", F.col("least").alias("root"))
    return neighbours.unionByName(own).where("node != root")
