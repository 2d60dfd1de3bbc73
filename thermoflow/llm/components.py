"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.session import checkpoint_root

LINKS_PER_TASK = 200_000


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node it
    reaches, itself included.

    Links are rewritten to point at the least neighbour, in turn from larger
    and from smaller nodes, until they form stars.  Each step takes minima per
    node and joins them back, so a node with very many links is split like any
    skewed join.  An empty table gives an empty one; null ends are ignored.
    """
    edges = kept(links.where("a != b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        # Steps over few links get few tasks, whatever the session plans with.
        tasks = max(8, state[0] // LINKS_PER_TASK)
        edges = edges.coalesce(tasks)
        both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).coalesce(tasks)
        outer = (both.where("v > u").join(least, "u")
                 .selectExpr("v AS u", "m AS v").where("u != v").coalesce(tasks).distinct().coalesce(tasks))
        least = outer.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
        inner = outer.join(least, "u").coalesce(tasks)
        edges = kept(inner.selectExpr("v AS u", "m AS v").where("u != v")
                     .unionByName(inner.selectExpr("u", "m AS v")).distinct())
    return edges.selectExpr("u AS node", "v AS component").unionByName(
        edges.selectExpr("v AS node", "v AS component").distinct())
