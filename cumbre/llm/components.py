"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, root: the smallest node reachable from each node that has a link.

    `links` has two columns of one type, in any order and with repeats; a link between a node
    and itself counts for nothing. Each pass first hangs the larger neighbours of every node on
    its smallest neighbour, then does the same for the smaller ones, until only stars are left;
    the number of passes grows with the logarithm of the size. Links are checkpointed after
    each pass, so a lost executor costs one pass at most.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi != lo").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy("hi").agg(F.least(F.min("lo"), "hi").alias("least"))
        large = both.where("lo > hi").join(nearest, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        large = large.where("hi != lo").distinct()
        nearest = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(nearest, "hi")
        edges = (
            small.select("hi", F.col("least").alias("lo"))
            .unionByName(small.select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
            .where("hi != lo").distinct().checkpoint()
        )
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    )
