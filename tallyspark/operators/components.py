"""Connected components of a graph by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node
around it; a small-star step does so for the smaller neighbours. Chains shrink
by a constant factor or more in each round, so the number of rounds grows with
the logarithm of the longest chain, and no node's neighbours are ever gathered
in one row. See Kiveris et al., "Connected Components in MapReduce and Beyond".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyspark.session import checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and go on from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def component_stars(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another, the smallest node itself excepted.

    ``edges`` has the columns ``a`` and ``b`` of any ordered type. Repeated
    links, links from a node to itself and nulls change nothing.
    """
    links = cut_lineage(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    before = None
    while True:
        either = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        links = _star(either, F.col("near") > F.col("node"))
        links = cut_lineage(_star(links, F.lit(True)))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            return links.select("node", F.col("near").alias("component"))
        before = state


def _star(links: DataFrame, linked) -> DataFrame:
    """Link each node and those of its neighbours that ``linked`` picks to the smallest of them all."""
    centre = links.groupBy("node").agg(F.min("near").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    moved = links.join(centre, "node").where(linked).select(F.col("near").alias("node"), F.col("low").alias("near"))
    own = centre.select("node", F.col("low").alias("near"))
    return moved.unionByName(own).where(F.col("node") != F.col("near")).select(
        F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for all ``nodes``; the component is its smallest node."""
    return nodes.select("node").join(component_stars(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
