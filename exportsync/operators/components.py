"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportsync.operators.joins import joined_to_groups
from exportsync.session import cut_lineage


def _to_smallest(links: DataFrame, larger_only: bool, hubs: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    With ``larger_only`` the neighbours above the node are moved, otherwise
    those below it and the node itself.  Both keep the components as they are.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        both = both.where("b < a")
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("n"))
    if hubs:
        smallest = cut_lineage(smallest)
        moved = joined_to_groups(both, smallest, "a")
    else:
        moved = both.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smallest.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, hubs: bool = False) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node but the smallest ones.

    ``links`` has the columns ``a`` and ``b`` of one type that can be ordered.
    Alternating the two steps shrinks the longest path by a constant factor,
    so few rounds are needed; a round never gathers the neighbours of a node,
    only their minimum.  Set ``hubs`` where one node may have a large share of
    all links: they are then spread over the tasks, which takes more jobs.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
                         ).where("a > b").distinct()
    before = None
    while True:
        links = cut_lineage(_to_smallest(_to_smallest(links, True, hubs), False, hubs))
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
