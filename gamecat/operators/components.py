"""Connected components of an undirected graph given as an edge table.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Every round is
two aggregations and two joins on the node key, so a node of very high
degree is handled by partial aggregation and AQE's skew-join splitting, and
no node's neighbour list is ever gathered into one row. The edge table is
checkpointed after every round to keep lineage short. Rounds repeat until
the edges form one star per component around its smallest node; that
happens after O(log n) rounds in practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamecat.session import ensure_checkpoint_dir


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edge set as distinct ordered pairs ``a < b``."""
    return (
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = e.join(m, e["a"] == m["u"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _normalise(out)


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    m = e.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
    leaves = e.join(m, e["b"] == m["u"]).select(F.col("a"), F.col("m").alias("b"))
    centres = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalise(leaves.unionByName(centres))


def _is_star_forest(e: DataFrame) -> bool:
    """True when no node has two smaller neighbours and no centre is also a leaf (one job)."""
    roles = e.select(F.col("a").alias("x"), F.lit(0).alias("as_leaf")).unionByName(
        e.select(F.col("b").alias("x"), F.lit(1).alias("as_leaf"))
    )
    per_node = roles.groupBy("x").agg(
        F.sum("as_leaf").alias("leaf_edges"), F.count_if(F.col("as_leaf") == 0).alias("centre_edges")
    )
    broken = per_node.where((F.col("leaf_edges") > 1) | ((F.col("leaf_edges") >= 1) & (F.col("centre_edges") >= 1)))
    return broken.limit(1).count() == 0


def connected_components(
    edges: DataFrame, nodes: DataFrame | None = None, src: str = "src", dst: str = "dst", max_rounds: int = 200
) -> DataFrame:
    """Component of every node: the smallest node id connected to it.

    ``edges`` has columns ``src`` and ``dst`` (any orderable type, no nulls);
    ``nodes`` (column ``id``) adds nodes without edges, which form their own
    component. Returns ``id`` and ``component``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _normalise(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))).checkpoint(eager=True)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    leaves = e.select(F.col("b").alias("id"), F.col("a").alias("component"))
    centres = e.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    linked = leaves.unionByName(centres)
    if nodes is None:
        return linked
    lone = nodes.select("id").distinct().join(linked.select("id"), "id", "left_anti")
    return linked.unionByName(lone.select("id", F.col("id").alias("component")))
