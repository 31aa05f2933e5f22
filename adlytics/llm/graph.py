"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.session import checkpoint_root


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(id, component)`` for every node of ``edges (a, b)``; the component is its smallest id.

    Edges are rewired in rounds: each node first links its larger neighbours to
    the smallest node it knows, then its smaller ones, until every component is
    a star around its smallest node.  The number of rounds grows with the
    logarithm of a component's size, and every round is grouping and joining,
    so a node with very many neighbours is never gathered in one task.
    """
    checkpoint_root(edges.sparkSession)
    edges = (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b").distinct().checkpoint()
    )
    state = _state(edges)
    for _ in range(max_rounds):
        if not state[0]:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (
            both.where("b > a").join(nearest, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        )
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = (
            large.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct().checkpoint()
        )
        before, state = state, _state(edges)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    stars = edges.groupBy("a").agg(F.min("b").alias("component"))
    return stars.select(F.col("a").alias("id"), "component").unionByName(
        stars.select(F.col("component").alias("id"), "component").distinct()
    )


def _state(edges: DataFrame) -> tuple[int, int]:
    """Equal for equal sets of edges: their number and a sum of their hashes."""
    row = edges.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.lit(0))
    ).first()
    return int(row[0]), int(row[1])
