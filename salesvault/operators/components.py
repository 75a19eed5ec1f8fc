"""Connected components of a graph given as links, for graphs of any size.

Alternates two rewrites of the link set until it stops changing.  The large
star links every larger neighbour of a node to the node's smallest neighbour;
the small star does the same with the smaller neighbours and the node itself.
What remains links every node straight to the smallest node of its component.
The number of rounds grows with the logarithm of the longest path, so a chain
of a thousand nodes settles in a handful of rounds.

Each rewrite is one partial aggregate (a node's smallest neighbour), which is
written, and one equi-join with it.  Two written sides let adaptive execution
split the join when one node has very many links.  Each rewrite is written to
the shared checkpoint folder too, so a lost executor repeats one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvault.plans.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "smallest")
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` hold the larger node in ``a``."""
    smallest = stored(links.groupBy("a").agg(F.min("b").alias("m")), "smallest")
    moved = links.join(smallest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smallest.select("a", F.col("m").alias("b")).unionByName(moved).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link; component is its smallest node.

    Links with a null end and links from a node to itself are ignored.
    """
    current = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        current = stored(_small_star(stored(_large_star(current), "links")), "links")
