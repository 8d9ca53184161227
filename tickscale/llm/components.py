"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscale.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: equal roots mean one component.

    Each round, every node follows the neighbour (or itself) of smallest hash,
    links are redrawn between the followed nodes, and links inside one node
    vanish. The graph shrinks by a constant factor a round, whatever its shape;
    a hub's links are reduced on the map side, and every table is written to
    the checkpoint folder. Links of a node with itself, and repeated links, are
    allowed. A table without links gives no rows.
    """
    steps = []
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), "b")).alias("near"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b"))
        step = stored(nearest.select(F.col("a").alias("node"), F.least("near", own)["b"].alias("root")), "roots")
        steps.append(step)
        a, b = (step.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab")
        redrawn = links.join(a, "a").join(b, "b").where("a_root <> b_root")
        links = stored(redrawn.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
