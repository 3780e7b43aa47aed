"""Connected components of a link table by repeated contraction.

Every node joins its first neighbour, or rather the node that this one joins;
links between joined nodes vanish, and the rest is contracted again until no
link is left. The first pass orders nodes by id, which settles stars around
their smallest node at once; later passes order them by a new hash each time,
so long chains shrink by a constant share a pass. Links and steps stay in
tables on shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.session import write_and_reread


def _follow(nodes: DataFrame, later: DataFrame) -> DataFrame:
    """``nodes`` (node, root) with each root replaced by its own root in ``later``, if it has one there."""
    ends = later.select(F.col("node").alias("root"), F.col("root").alias("_later"))
    return nodes.join(ends, "root", "left").select("node", F.coalesce("_later", "root").alias("root"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b): two nodes share a root if links connect them.

    A root is one of its component's nodes. Repeated links, links from a node
    to itself and an empty table are fine; null ends are ignored.
    """
    left = write_and_reread(links.select("a", "b").where("a is not null and b is not null").distinct(), "links")
    steps: list[DataFrame] = []
    while not left.isEmpty():
        step = len(steps)

        def ranked(c: str) -> Column:
            return F.struct(F.xxhash64(F.lit(step), c).alias("k") if step else F.lit(0).alias("k"), F.col(c).alias("v"))

        both = left.select("a", ranked("b").alias("r")).union(left.select(F.col("b").alias("a"), ranked("a").alias("r")))
        first = both.groupBy("a").agg(F.min("r").alias("r"))
        chosen = write_and_reread(
            first.select(F.col("a").alias("node"), F.least(ranked("a"), "r")["v"].alias("root")), "component_choice")
        steps.append(write_and_reread(_follow(chosen, chosen), "component_step"))
        ends = [steps[-1].select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b")]
        left = write_and_reread(left.join(ends[0], "a").join(ends[1], "b").where("a_root != b_root")
                                .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "links")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    out = steps.pop()
    while steps:
        out = _follow(steps.pop(), out)
    return out
