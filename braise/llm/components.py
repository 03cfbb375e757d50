"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braise.llm.storage import StoredTable


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours to the smallest of them; ``a`` is the larger end of each link."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    lower = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.union(smallest).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of steps.

    ``links`` has two columns of node ids.  Nodes without links to others are
    absent.  Each round is written to the shared folder, and neither a round
    nor a group of links is ever held by one task or the driver.
    """
    a, b = links.columns
    current = StoredTable(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                          .distinct(), "links")
    state = None
    while True:
        after = StoredTable(_small_star(_large_star(current.rows)), "links")
        seen = after.rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        current.drop()
        current = after
        if seen == state:
            return current.rows.toDF("node", "component")
        state = seen
