"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.plans.storage import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node that links lead to, for every node with a link to another one.

    `links` has a and b. Each round points the larger neighbours of every node,
    then its smaller ones and itself, to the smallest of them, until each node
    points straight at its root. The number of rounds grows with the logarithm
    of the number of nodes, also for long chains, and no round has more links
    than the graph.
    """
    links = write_and_read(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = links.filter("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        down = links.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = write_and_read(down.unionByName(least.withColumnRenamed("root", "b")).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
