"""Connected components of a large link table, by alternating star contractions.

Links point from a larger to a smaller node.  Each round hooks all smaller
neighbours of a node to its smallest one, then moves links up to their target's
own smallest neighbour.  Components shrink to stars around their smallest node
in a number of rounds that grows with the logarithm of their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import pin


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("_low"))


def _hook(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    with_low = links.join(_lowest(links), "node")
    ends = F.array(F.struct("node", F.col("_low").alias("root")), F.struct(F.col("root").alias("node"), F.col("_low").alias("root")))
    return with_low.select(F.inline(ends)).where("node != root").distinct()


def _lift(links: DataFrame) -> DataFrame:
    """Replace each link's target by that target's own smallest neighbour."""
    up = _lowest(links).withColumnRenamed("node", "root")
    return links.join(up, "root", "left").select("node", F.coalesce("_low", "root").alias("root")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node that is linked to a smaller one in its component.

    ``links`` has columns node and root, in any direction and with repeats.
    The root is the component's smallest node; roots themselves and nodes
    without links have no row.  Every round is checkpointed, so a lost executor
    costs at most one round.
    """
    state = pin(links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
                .where("node != root").distinct())
    before = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return state
        before = now
        state = pin(_lift(_hook(state)))
