"""Connected components of a graph that is larger than one machine.

Rounds of two steps shrink every component to a star around its smallest node:
first each node hands its larger neighbours to the smallest one it sees, then
it hands over the smaller ones.  Every round is written to the shared
checkpoint folder, so the plan stays short and a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import cut_lineage


def _turn(edges: DataFrame, both: bool) -> DataFrame:
    """Connect the larger (``both``) or smaller neighbours of each node, with
    the node itself, to the smallest of them. Edges run from high to low."""
    seen = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if both:
        seen = seen.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = seen.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    kept = seen.join(least, "node")
    kept = kept.where(F.col("near") > F.col("node")) if both else kept
    moved = kept.select(F.col("near").alias("high"), F.col("least").alias("low"))
    if not both:
        moved = moved.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high <> low").distinct()


def components(edges: DataFrame, one: str, two: str) -> DataFrame:
    """``node, component`` for every node with an edge; the component is named
    by its smallest node. Repeated edges, edges in both directions and loops
    are allowed; rows with NULL are not."""
    edges = cut_lineage(edges.select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
                        .where("high <> low").distinct())
    mark = None
    while True:
        edges = cut_lineage(_turn(_turn(edges, both=True), both=False))
        row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("x")).first()
        if (row["n"], row["x"]) == mark:
            break
        mark = row["n"], row["x"]
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
