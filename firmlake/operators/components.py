"""Connected components by iterative graph contraction.

In each iteration, every node finds a leader by following minimum-hash neighbours for two hops, and
the edges are rewritten to connect leaders. This shrinks the graph severalfold, so the iteration
count grows with the logarithm of a component's size rather than with its diameter. Compare
Boegeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import salted_join
from firmlake.sources.scratch import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node id) and component ``size``.

    The ``src``-``dst`` edges are undirected. Nodes with only self-loops are omitted. Edges of
    high-degree nodes combine map-side, and every join is between materialized tables, where
    adaptive query execution can split a hot key.
    """
    edges = truncate_lineage(_simple(edges))
    levels = []
    while not edges.isEmpty():
        neighbours = truncate_lineage(_min_hash_neighbours(edges))
        leaders = truncate_lineage(_compose_leader_mappings(neighbours, neighbours))
        levels.append(leaders)
        contracted = (
            edges.join(leaders.toDF("src", "src_leader"), "src")
            .join(leaders.toDF("dst", "dst_leader"), "dst")
            .selectExpr("src_leader AS src", "dst_leader AS dst")
        )
        edges = truncate_lineage(_simple(contracted))

    # Compose the mappings starting from the smallest level, so each level is joined only once.
    final_leaders = levels.pop() if levels else edges.toDF("node", "leader")
    while levels:
        final_leaders = _compose_leader_mappings(levels.pop(), final_leaders)
    return label_components(final_leaders)


def label_components(members: DataFrame) -> DataFrame:
    """Replace the arbitrary ``leader`` of each ``node`` with its ``component`` id and ``size``."""
    members = truncate_lineage(members)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(members, components, "leader").drop("leader")


def _simple(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return canonical_edges.filter("src != dst").distinct()


def _min_hash_neighbours(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``leader``: the minimum-hash node among itself and its neighbours."""
    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node",
        "IF(xxhash64(src) <= xxhash64(dst), src, dst) AS offer",
    )
    leader = F.expr("min(struct(xxhash64(offer), offer)).offer AS leader")
    return candidates.groupBy("node").agg(leader)


def _compose_leader_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Remap the leaders in ``first`` through ``second``, leaving unmatched leaders unchanged."""
    joined = first.join(second.toDF("leader", "next"), "leader", "left")
    return joined.selectExpr("node", "coalesce(next, leader) AS leader")
