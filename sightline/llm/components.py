"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.storage import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Rows ``(node, component)`` for every node of an edge; ``component`` is the smallest node reachable.

    In each step every node joins the neighbour (or itself) that comes first in
    a hashed order, and edges are carried over to the joined nodes. The random
    order makes even long chains shrink by a constant factor a step, so the
    number of steps grows with the logarithm of the longest path. Only counts
    reach the driver. Null ends and self-loops are ignored.
    """
    edges = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x <> y")
    levels = []
    while True:
        both = stored(edges.union(edges.select("y", "x")).distinct(), "edges")
        if both.isEmpty():
            break
        first = F.min(F.struct(F.xxhash64("y", F.lit(len(levels))).alias("order"), F.col("y").alias("node")))
        own = F.struct(F.xxhash64("x", F.lit(len(levels))).alias("order"), F.col("x").alias("node"))
        joined = stored(both.groupBy("x").agg(first.alias("first"))
                        .select("x", F.least("first", own)["node"].alias("to")), "contraction")
        levels.append(joined)
        half = both.where("x < y")
        edges = (half.join(joined.withColumnRenamed("to", "tx"), "x")
                 .join(joined.select(F.col("x").alias("y"), F.col("to").alias("ty")), "y")
                 .select(F.col("tx").alias("x"), F.col("ty").alias("y")).where("x <> y"))
    if not levels:
        return both.select(F.col("x").alias("node"), F.col("y").alias("component"))

    def resolve(later: DataFrame, level: DataFrame) -> DataFrame:
        """Follow each node's step to where the later steps took it."""
        return (level.join(later.select(F.col("x").alias("to"), F.col("to").alias("end")), "to", "left")
                .select("x", F.coalesce("end", "to").alias("to")))

    roots = stored(reduce(resolve, reversed(levels[:-1]), levels[-1]), "roots")
    smallest = roots.groupBy("to").agg(F.min("x").alias("component"))
    return roots.join(smallest, "to").select(F.col("x").alias("node"), "component")
