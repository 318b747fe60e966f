"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """``node, root``: each node of ``edges (a, b)`` other than its component's least,
    with that least node.

    Alternates two steps until nothing changes: every node hands its larger,
    then its smaller neighbours to the least node it knows.  Edges never grow in
    number, and each round is written to the shared checkpoint folder.
    """
    edges = materialize(_downward(edges))
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        edges = _downward(both.join(least, "a").filter("b > a").select("b", "m"))
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        found = edges.join(least, "a")
        edges = materialize(_downward(
            found.select("b", "m").union(least.select("a", "m"))))
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges (a, b) from the larger to the smaller node."""
    x, y = (F.col(c) for c in edges.columns)
    return (edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
            .filter("a != b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
