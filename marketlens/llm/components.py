"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of the edges ``(a, b)``; components are named by one of their nodes.

    Every round each node joins the first node of its neighbourhood and the edges
    are drawn anew between the joined nodes, until none is left.  The order of the
    nodes is by number in the first round, which settles stars around their smallest
    node, and random in later ones, which makes long chains shrink by a constant
    factor.  All tables stay distributed; only their emptiness is asked for.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        order = (lambda c: F.col(c)) if not rounds else (lambda c, n=len(rounds): F.xxhash64(c, F.lit(n)))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
        joined = stored(first.select(F.col("a").alias("id"),
                                     F.when(order("b") < order("a"), F.col("b")).otherwise(F.col("a")).alias("component")), "joined")
        rounds.append(joined)
        edges = stored(edges.join(joined.toDF("a", "a2"), "a").join(joined.toDF("b", "b2"), "b")
                       .where("a2 <> b2").select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), "edges")
    if not rounds:
        return edges.toDF("id", "component")
    found = rounds.pop()
    while rounds:
        found = (rounds.pop().join(found.toDF("component", "later"), "component", "left")
                 .select("id", F.coalesce("later", "component").alias("component")))
    return found
