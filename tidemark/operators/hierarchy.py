"""Walking parent links (such as employee to manager) with iterated joins.

Every node starts a walk that follows its parent link one step per
iteration, remembering the nodes it has visited.  A walk stops at a node whose
parent is NULL or unknown (a root) or when the next node was already visited
(a cycle).  Each iteration is one distributed join of the still-active walks
with the link table, so the number of iterations is the length of the longest
chain, and the finished walks are written out as they stop.  The active set
is checkpointed to the shared checkpoint folder each iteration, which keeps
the plan small and lets a lost executor resume from the last iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import cut_lineage, scratch_path

WALK_COLUMNS = ["start", "cur", "visited", "steps", "ended", "repeat"]


def links(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """One row per node with its parent when the parent is itself a node, else NULL."""
    known = nodes.select(F.col(node).alias("_parent_node"))
    return (
        nodes.select(F.col(node).alias("node"), F.col(parent).alias("_parent"))
        .join(known, F.col("_parent") == F.col("_parent_node"), "left")
        .select("node", F.col("_parent_node").alias("next"))
    )


def walk(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Walks every node's chain of parent links to its end.

    Returns one row per node: ``start``; ``cur``, the last node reached;
    ``visited``, the distinct nodes on the walk in order (``start`` first);
    ``steps``, links followed; ``ended``, ``'root'`` or ``'cycle'``; and
    ``repeat``, the already-visited node the walk would have returned to.
    """
    spark = nodes.sparkSession
    link = cut_lineage(links(nodes, node, parent))
    active = cut_lineage(
        link.select(
            F.col("node").alias("start"), F.col("node").alias("cur"), F.array(F.col("node")).alias("visited"),
            F.lit(0).alias("steps"),
        )
    )
    finished_at = scratch_path(spark, "walk")
    while True:
        stepped = active.join(link, F.col("cur") == F.col("node"), "left").select(
            "start", "cur", "visited", "steps", "next"
        )
        ended = F.when(F.col("next").isNull(), F.lit("root")).when(
            F.array_contains("visited", F.col("next")), F.lit("cycle")
        )
        marked = stepped.withColumn("ended", ended)
        marked.where(F.col("ended").isNotNull()).select(
            "start", "cur", "visited", "steps", "ended", F.col("next").alias("repeat")
        ).write.mode("append").parquet(finished_at)
        active = cut_lineage(
            marked.where(F.col("ended").isNull()).select(
                "start", F.col("next").alias("cur"), F.array_append("visited", F.col("next")).alias("visited"),
                (F.col("steps") + 1).alias("steps"),
            )
        )
        if active.isEmpty():
            break
    return spark.read.parquet(finished_at).select(*WALK_COLUMNS)


def chain_summary(walks: DataFrame) -> DataFrame:
    """Per start: depth and top node when the chain reaches a root; ``in_cycle`` when it loops."""
    root = F.col("ended") == "root"
    return walks.select(
        F.col("start").alias("node"),
        F.when(root, F.col("steps")).cast("int").alias("depth"),
        F.when(root, F.col("cur")).alias("top"),
        (F.col("ended") == "cycle").alias("in_cycle"),
    )


def cycles(walks: DataFrame) -> DataFrame:
    """Nodes lying on a cycle, with the cycle's smallest node as its id and its length.

    A node is on a cycle exactly when its own walk returns to it; that walk
    has then visited every node of the cycle and nothing else.
    """
    return walks.where((F.col("ended") == "cycle") & (F.col("repeat") == F.col("start"))).select(
        F.col("start").alias("node"),
        F.array_min("visited").alias("cycle_id"),
        F.size("visited").cast("int").alias("cycle_length"),
    )


def subtree_members(walks: DataFrame) -> DataFrame:
    """(ancestor, member) pairs: a member belongs to the tree of every node its walk visits, itself included."""
    return walks.select(F.explode("visited").alias("ancestor"), F.col("start").alias("member"))
