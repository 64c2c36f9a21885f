"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node it can reach: ``(node, root)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each step is
    an aggregate and a join, so a node with very many links is combined before
    the shuffle and split by adaptive execution.  The link table is written
    after each round, so a lost executor costs a re-read.  Links to a node
    itself and links with a null end are ignored.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.select("high", "low").union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        larger = (
            both.where("low > high")
            .join(smallest, "high")
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
        )
        larger = larger.where("high <> low").distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("root"))
        joined = larger.join(smallest, "high")
        smaller = joined.select(F.col("low").alias("high"), F.col("root").alias("low")).union(
            smallest.select("high", F.col("root").alias("low"))
        )
        edges = materialize(smaller.where("high <> low").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.union(edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Link count and an order-free digest, equal only when a round changed nothing."""
    digest = F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
