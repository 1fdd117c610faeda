"""Connected components of a large graph by alternating large-star and small-star steps.

Both steps only ever send edges to the neighbourhood of one node and reduce it to its smallest member,
so a node with very many neighbours costs one aggregation with partial sums, not one large group. The
edge list never grows and ends as one star for each component, its centre being the smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.llm.stored import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("u").alias("node"), F.col("v").alias("near")),
                F.struct(F.col("v").alias("node"), F.col("u").alias("near")),
            )
        ).alias("e")
    ).select("e.*")


def _linked_to_least(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Every neighbour of a node is linked to the smallest member of the node's neighbourhood."""
    least = neighbours.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("least"))
    joined = neighbours.join(least, "node")
    if larger_only:
        return joined.where("near > node").select(F.col("near").alias("u"), F.col("least").alias("v"))
    own = least.select(F.col("node").alias("u"), F.col("least").alias("v"))
    return joined.select(F.col("near").alias("u"), F.col("least").alias("v")).union(own)


def _sum_of(edges: DataFrame) -> tuple:
    """A fingerprint of an edge list, to see whether a step changed it."""
    both = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(both)).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has an edge to another node.

    ``edges`` holds pairs of BIGINT nodes; loops, repeated edges and edges with a null end are
    allowed and mean nothing. Returns ``node`` and ``component``, the smallest node that can be reached.
    An edge list without edges gives no rows.
    """
    now = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    now = stored(now.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v"))).distinct(), "components")
    before = _sum_of(now)
    while before[0]:
        large = _linked_to_least(_both_ways(now), larger_only=True).distinct()
        small = _linked_to_least(large.select(F.col("u").alias("node"), F.col("v").alias("near")), larger_only=False)
        now = stored(small.where("u != v").distinct(), "components")
        after = _sum_of(now)
        if after == before:
            break
        before = after
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
