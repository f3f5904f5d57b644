"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.tables import stored


def _to_smallest(edges: DataFrame, include_self: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the smallest node around ``a``."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    linked = edges.join(smallest, "a")
    moved = linked.where("b > a" if not include_self else "b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(smallest.where("a != root").select("a", F.col("root").alias("b"))) if include_self else moved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected with: (node, root).

    ``links`` has the columns a and b, in any order and number. In turn, larger and smaller
    neighbours of every node are linked to the smallest one, which flattens any shape to
    stars in few rounds. Only a minimum is gathered for each node, so hubs do no harm.
    Roots themselves are included; no links give no rows.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, False).distinct()
        edges = stored(_to_smallest(large, True).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
