"""Connected components of a link table, by repeated joins instead of one big group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.session import reliable_checkpoint


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    """Rows (a, b) with ``low``: the smallest of a and all its b."""
    low = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return pairs.join(low, "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's lowest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_lowest_neighbour(both).where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the lowest of them."""
    lowest = _lowest_neighbour(links)
    return (lowest.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has bigint columns ``a`` and ``b``; direction, repeats and self-links do not
    matter, rows with a null end are ignored. Returns (node, root) for every linked node but the
    roots themselves. The number of passes grows with the logarithm of a component's
    size; each pass is stored, so a lost executor costs at most one pass.
    """
    current = reliable_checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state or found[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = tuple(found)
        current = reliable_checkpoint(_small_star(_large_star(current)))
