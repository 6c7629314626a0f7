"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.joins import join_to_groups
from gridflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the component's smallest node) of every node in ``links`` (a, b) that isn't a root.

    Each pass hangs the larger neighbours of every node, then the node and its
    smaller neighbours, under the smallest neighbour. Paths shorten by about
    half each time, until only stars are left.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if not state[0] or state == seen:
            return edges
        seen = state
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("low"), F.count("*").alias("members"))
        larger = stored(join_to_groups(both, lowest, ["node"], 2 * state[0]).where("root > node").select(
            F.col("root").alias("node"), F.col("low").alias("root")), "links")
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"), F.count("*").alias("members"))
        smaller = join_to_groups(larger, lowest, ["node"], state[0]).select(
            F.explode(F.array(F.struct("node", "low"), F.struct(F.col("root").alias("node"), "low"))).alias("edge"))
        edges = stored(smaller.select("edge.node", F.col("edge.low").alias("root")).where("node != root").distinct(), "links")
