"""Identity clusters: analytics user ids linked through shared CRM leads.

The graph has a node per stripped user id and per non-empty crm_id, and an
edge for every clean CRM row.  Connected components are found with the
alternating large-star / small-star rounds of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014): every round is a group-by
and a join, the number of rounds grows with the logarithm of the graph size,
and a node of very high degree is handled by partial aggregation instead of
being collected in one task.  Each round's edges are checkpointed to the
shared checkpoint folder, which keeps the lineage short and survives the loss
of executors.

User nodes are prefixed so that they sort before every lead node; the
smallest node of a component is then its smallest user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.session import checkpoint_root

_USER, _LEAD = "0", "1"


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    nbrs = _both_ways(edges)
    low = nbrs.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = nbrs.where(F.col("dst") > F.col("src")).join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nbrs = _both_ways(edges).where(F.col("dst") < F.col("src"))
    low = nbrs.groupBy("src").agg(F.min("dst").alias("m"))
    linked = nbrs.join(low, "src")
    out = linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        linked.select("src", F.col("m").alias("dst"))
    )
    return out.where(F.col("src") != F.col("dst")).distinct()


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge sets are equal (one full outer join)."""
    joined = a.withColumn("_a", F.lit(True)).join(b.withColumn("_b", F.lit(True)), ["src", "dst"], "full_outer")
    return joined.where(F.col("_a").isNull() | F.col("_b").isNull()).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``(src, dst)``
    edges: ``root`` is the smallest node of its component."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint()
    for _ in range(max_rounds):
        star = _small_star(_large_star(current)).checkpoint()
        unchanged = _same_edges(star, current)
        current = star
        if unchanged:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # After convergence every non-root node points at its component's root.
    pointers = current.groupBy("src").agg(F.min("dst").alias("root"))
    roots = current.select(F.col("dst").alias("src")).distinct().join(pointers, "src", "left_anti")
    return pointers.select(F.col("src").alias("node"), "root").unionByName(
        roots.select(F.col("src").alias("node"), F.col("src").alias("root"))
    )


def identity_clusters(clean_rows: DataFrame) -> DataFrame:
    """Per user id: the smallest user id of its cluster, and the numbers of
    user ids and leads in the cluster.  ``clean_rows`` are normalized CRM
    rows of any snapshots (duplicates and second leads included)."""
    users = clean_rows.select(F.concat(F.lit(_USER), "analytics_user_id").alias("node")).distinct()
    edges = clean_rows.where(F.col("crm_id") != "").select(
        F.concat(F.lit(_USER), "analytics_user_id").alias("src"), F.concat(F.lit(_LEAD), "crm_id").alias("dst")
    )
    roots = connected_components(edges)
    nodes = (
        users.unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    sizes = nodes.groupBy("root").agg(
        F.count_if(F.col("node").startswith(_USER)).alias("users"),
        F.count_if(F.col("node").startswith(_LEAD)).alias("leads"),
    )
    return (
        nodes.where(F.col("node").startswith(_USER))
        .join(sizes, "root")
        .select(
            F.substring("node", 2, 1 << 30).alias("analytics_user_id"),
            F.substring("root", 2, 1 << 30).alias("cluster_id"),
            "users",
            "leads",
        )
    )
