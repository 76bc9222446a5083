"""Connected components of a graph held as an edge table.

Two steps alternate until nothing moves: every node's larger neighbours are
tied to its smallest neighbour, then its smaller ones are. Both keep the
components and never gather a node's neighbours in one place: the smallest
neighbour is an ordinary aggregate that is joined back, so a hub with a third
of all edges is combined before the shuffle and split by the skew join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import pinned


def _tie(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges (hi, lo) with hi > lo."""
    if larger:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        moved = edges.select(F.col("lo").alias("node"), "hi").join(least, "node").select("hi", F.col("least").alias("lo"))
    else:
        least = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        moved = (edges.select(F.col("hi").alias("node"), "lo").join(least, "node")
                 .select(F.explode(F.array(F.struct(F.col("node").alias("hi"), F.col("least").alias("lo")),
                                           F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("e"))
                 .select("e.*"))
    return moved.where("hi > lo").distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that an edge joins to another.

    ``component`` is the smallest node reachable. Nulls, loops and repeated
    edges are ignored; without edges the result is empty.
    """
    edges = pinned(edges.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    state = _state(edges)
    while state[0]:
        edges = pinned(_tie(_tie(edges, larger=True), larger=False))
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component"))).distinct())
