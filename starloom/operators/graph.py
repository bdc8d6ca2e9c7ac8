"""Connected components of an undirected graph held as an edge DataFrame.

Every node starts as its own parent. Each round, a node and its parent learn
the smallest grandparent among the node's neighbours, then every node jumps to
its parent's parent. Because parents move along with their children, a chain of
a thousand nodes settles in about a dozen rounds. Rounds run until no parent
changes; the only thing brought to the driver is the count of changes. Parents
are checkpointed to the reliable checkpoint folder every round, so the plan
does not grow and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)``, ``edges(src, dst)`` to ``(id, component)`` with the
    smallest id reachable from each node as its component."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    adjacency = cut_lineage(both.filter(F.col("src") != F.col("dst")).distinct())
    first = adjacency.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("near"))
    parents = cut_lineage(
        nodes.select("id").distinct().join(first, "id", "left").select("id", F.least("id", F.coalesce("near", "id")).alias("parent"))
    )
    while True:
        step = parents.select(F.col("id").alias("parent"), F.col("parent").alias("above"))
        seen = parents.join(step, "parent").select("id", "parent", "above")
        offered = adjacency.join(seen.select(F.col("id").alias("dst"), F.col("above").alias("offer")), "dst").groupBy("src").agg(F.min("offer").alias("offer"))
        hooked = seen.join(offered, seen["id"] == offered["src"], "left").select("id", "parent", "above", F.least("above", F.coalesce("offer", "above")).alias("low"))
        lowest = hooked.select("id", "low").unionByName(hooked.select(F.col("parent").alias("id"), "low")).groupBy("id").agg(F.min("low").alias("low"))
        new = cut_lineage(parents.join(lowest, "id").select("id", F.least("parent", "low").alias("parent"), (F.col("low") < F.col("parent")).alias("changed")))
        parents = new.select("id", "parent")
        if new.filter("changed").isEmpty():
            return parents.select("id", F.col("parent").alias("component"))
