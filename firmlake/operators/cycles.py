"""Strongly connected components of a directed graph with edges ``src`` -> ``dst``.

Every node gets a hash label and is coloured with the minimum label among its ancestors and among
its descendants. If the two match, it belongs to the component of the node with that label. An edge
between different colours cannot be on a cycle and is dropped, and the remaining graph is recoloured
with a new seed. Space is linear in the edge count, even when one component spans most of the graph.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.components import label_components
from firmlake.operators.paths import find_intermediate_nodes, propagate_nearest_labels
from firmlake.operators.skew import with_shuffle_hint
from firmlake.sources.scratch import cut_and_count, truncate_lineage

# Keep trimming while an iteration retains less than this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.8


def cyclic_components(links: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (smallest node id) and ``size`` for multi-node components."""
    links, num_links = _trim_dangling_links(links.filter("src != dst").distinct())
    assignments = [links.toDF("node", "leader").limit(0)]
    while num_links:
        colours = truncate_lineage(_colour_by_min_hash(links, seed=len(assignments)))
        resolved = colours.filter("colour.up = colour.down")
        assignments.append(resolved.selectExpr("node", "colour.up.id AS leader"))
        unresolved = with_shuffle_hint(colours.filter("colour.up != colour.down"))
        links, num_links = _trim_dangling_links(
            links.join(unresolved.toDF("src", "colour"), "src")
            .join(unresolved.toDF("dst", "colour"), ["dst", "colour"])
            .select("src", "dst")
        )
    return label_components(reduce(DataFrame.unionByName, assignments)).filter(
        "size > 1"
    )


def _trim_dangling_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Trim the edges of source and sink nodes, and return the remaining edges and their count."""
    links, num_links = cut_and_count(links)
    previous_count = float("inf")
    while 0 < num_links < _TRIM_RATIO_THRESHOLD * previous_count:
        previous_count = num_links
        inner_nodes = with_shuffle_hint(
            truncate_lineage(find_intermediate_nodes(links).select("node"))
        )
        links, num_links = cut_and_count(
            links.join(inner_nodes.toDF("src"), "src")
            .join(inner_nodes.toDF("dst"), "dst")
            .select("src", "dst")
        )
    return cut_and_count(_prune_trees(links)) if num_links else (links, 0)


def _prune_trees(links: DataFrame) -> DataFrame:
    """Drop chains and trees of any depth that are rooted at a node with no incoming edges.

    Uses pointer jumping: for a node with in-degree 1, the ``up`` pointer doubles its distance each
    iteration until it reaches an ancestor whose in-degree is not 1.
    """
    endpoints = links.selectExpr("stack(2, src, NULL, dst, src) AS (node, up)")
    state, num_active = cut_and_count(
        endpoints.groupBy("node").agg(
            F.expr("IF(count(up) = 1, min(up), NULL) AS up"),
            F.expr("count(up) = 0 AS is_tree"),
        ),
        "up IS NOT NULL",
    )
    previous_count = float("inf")
    while 0 < num_active < previous_count:
        previous_count = num_active
        ancestors = with_shuffle_hint(state.withColumnRenamed("node", "via"))
        advanced = state.selectExpr("node", "up AS via").join(ancestors, "via")
        resolved = state.filter("up IS NULL").repartition("node")
        state, num_active = cut_and_count(
            resolved.union(advanced.drop("via")), "up IS NOT NULL"
        )
    return with_shuffle_hint(links).join(
        state.filter("NOT is_tree").selectExpr("node AS src"), "src"
    )


def _colour_by_min_hash(links: DataFrame, seed: int) -> DataFrame:
    """Compute each node's ``colour`` (up, down) in one traversal of the graph and its reverse."""
    combined_links = links.selectExpr(
        """stack(2, struct(src AS id, false AS is_mirror), struct(dst AS id, false AS is_mirror),
                    struct(dst AS id, true AS is_mirror), struct(src AS id, true AS is_mirror))
           AS (src, dst)"""
    )
    nodes = combined_links.selectExpr("explode(array(src, dst)) AS node")
    initial_labels = nodes.selectExpr(
        "node", f"struct(xxhash64({seed}, node.id), node.id) AS label"
    )
    colour_expr = """struct(min(IF(node.is_mirror, NULL, label)) AS up,
                       min(IF(node.is_mirror, label, NULL)) AS down) AS colour"""
    min_labels = propagate_nearest_labels(combined_links, initial_labels, link_length=0)
    return min_labels.groupBy(F.expr("node.id AS node")).agg(F.expr(colour_expr))
