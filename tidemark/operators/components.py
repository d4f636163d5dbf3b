"""Connected components of a graph given as links between numbers or texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour (or itself), then every node's smaller
    neighbours are.  Both keep the components and shorten all paths, so the links
    end as stars around the smallest nodes after about log(n) repeats, each
    checkpointed.  Only minima are kept for each node, never its list of
    neighbours, so a node with very many links is combined before the shuffle and
    its rows may be spread over tasks.  Links with a null end and links of a node
    to itself are ignored; an empty table gives no rows.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges, before = cut_lineage(edges.distinct()), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _relink(both, F.col("v") > F.col("u"))
        edges = cut_lineage(_relink(large, F.lit(True)))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state


def _relink(edges: DataFrame, kept) -> DataFrame:
    """Links each node's ``kept`` neighbours, and the node itself, to the smallest of them all; larger end first."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = edges.where(kept).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where("u != v").distinct()
