"""Aggregate over each node's distinct descendants in a graph with edges ``src`` -> ``dst``.

A node with in-degree 1 is reachable only through its parent, so such nodes form trees whose totals
are additive. Each tree starts at a *head*: a node whose in-degree is not 1, or that lies on a
cycle. A node's descendants are its own subtree plus the full trees of some heads, all disjoint.
Only these (node, head) pairs are enumerated, so chains and trees cost O(n log n) rows, not O(n^2).

External co-owners would make every member of a chain a head, so two kinds of *root* (a node with no
incoming edges) are split off first. A root with a single child inherits that child's totals. A root
with high fan-out, such as a holding company with a stake in each member, is traversed separately.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.cycles import cyclic_components
from firmlake.operators.paths import propagate_nearest_labels
from firmlake.operators.skew import salted_join, with_shuffle_hint
from firmlake.sources.scratch import cut_and_count, truncate_lineage


def aggregate_descendants(links: DataFrame, values: DataFrame) -> DataFrame:
    """For each ``node`` with descendants, return their count ``reached``, their ``max_distance``
    and the sum of each column of ``values``, which must have at most one row per ``node``.
    """
    links = links.filter("src != dst")
    sum_columns = [name for name in values.columns if name != "node"]
    single_child_roots = truncate_lineage(
        _find_roots(links).filter("node IS NOT NULL").select("src", "node")
    )
    remaining_links = links.distinct().join(single_child_roots, "src", "left_anti")
    remaining_totals = truncate_lineage(
        _merge_partial_totals(remaining_links, values, sum_columns)
    )
    direct = salted_join(single_child_roots, values, "node", "left").selectExpr(
        "src AS node", "1L AS reached", "1 AS depth", *sum_columns
    )
    inherited = single_child_roots.join(remaining_totals, "node").selectExpr(
        "src AS node", "reached", "depth + 1 AS depth", *sum_columns
    )
    root_totals = (
        direct.unionByName(inherited)
        .groupBy("node")
        .agg(*_rollup_aggregates(sum_columns))
    )
    return remaining_totals.unionByName(root_totals).withColumnRenamed(
        "depth", "max_distance"
    )


def _find_roots(links: DataFrame) -> DataFrame:
    """Return each root ``src``, its out-degree ``links_out`` and its only child ``node`` or null."""
    endpoints = links.selectExpr("stack(2, src, dst, dst, NULL) AS (src, node)")
    degrees = endpoints.groupBy("src").agg(
        F.expr("count(node) = count(*) AS is_top"),
        F.count("node").alias("links_out"),
        F.expr("IF(min(node) = max(node), min(node), NULL) AS node"),
    )
    return degrees.filter("is_top").drop("is_top")


def _merge_partial_totals(
    links: DataFrame, values: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    """Compute and merge partial totals per node, traversing high fan-out roots separately.

    A root has high fan-out if its out-degree exceeds the square root of the edge count, which also
    bounds the number of such roots.
    """
    links, link_count = cut_and_count(links)
    has_high_fanout = F.col("links_out") > math.isqrt(link_count)
    high_fanout_roots, high_fanout_count = cut_and_count(
        _find_roots(links).filter(has_high_fanout).select("src")
    )
    if high_fanout_count:
        remaining_links = truncate_lineage(
            links.join(F.broadcast(high_fanout_roots), "src", "left_anti")
        )
        traversal_totals = _partial_totals_by_traversal(
            links, high_fanout_roots, values, sum_columns
        )
        partial_totals = _partial_totals_by_subtree(
            remaining_links, values, sum_columns
        ).unionByName(traversal_totals)
    else:
        partial_totals = _partial_totals_by_subtree(links, values, sum_columns)
    return partial_totals.groupBy("node").agg(*_rollup_aggregates(sum_columns))


def _partial_totals_by_traversal(
    links: DataFrame, roots: DataFrame, values: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    """Return one row of partial totals per descendant of each of the ``roots``."""
    seeds = roots.selectExpr("src AS node", "src AS top", "0 AS label")
    descendants = propagate_nearest_labels(links, seeds, per=["top"]).filter(
        "node != top"
    )
    return descendants.join(values, "node", "left").selectExpr(
        "top AS node", "1L AS reached", "distance AS depth", *sum_columns
    )


def _partial_totals_by_subtree(
    links: DataFrame, values: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    """Return partial totals per node: one row for its own subtree and one per reachable head."""
    endpoints = links.selectExpr("stack(2, src, NULL, dst, src) AS (node, owner)")
    cycle_nodes = cyclic_components(links).selectExpr("node", "true AS on_cycle")
    nodes = truncate_lineage(
        endpoints.groupBy("node")
        .agg(F.count("owner").alias("owners"), F.min("owner").alias("owner"))
        .join(cycle_nodes, "node", "left")
        .join(values, "node", "left")
        .withColumn(
            "parent", F.expr("IF(owners = 1 AND on_cycle IS NULL, owner, NULL)")
        )
    )
    subtrees = _subtree_totals(nodes, sum_columns)

    heads = nodes.filter("parent IS NULL AND owners > 0")
    heads = heads.selectExpr("node", "1L AS reached", "0 AS depth", *sum_columns)
    head_subtrees = subtrees.join(heads.select("node"), "node")
    tree_totals = truncate_lineage(
        heads.unionByName(head_subtrees)
        .groupBy("node")
        .agg(*_rollup_aggregates(sum_columns))
    )
    seeds = heads.selectExpr("node", "node AS head", "0 AS label")
    head_distances = propagate_nearest_labels(
        links.selectExpr("dst AS src", "src AS dst"), seeds, per=["head"]
    )
    reachable_trees = (
        head_distances.filter("node != head")
        .join(tree_totals.withColumnRenamed("node", "head"), "head")
        .selectExpr("node", "reached", "distance + depth AS depth", *sum_columns)
    )
    return subtrees.unionByName(reachable_trees)


def _rollup_aggregates(sum_columns: Sequence[str]) -> list[Column]:
    sum_exprs = [F.sum(name).alias(name) for name in ["reached", *sum_columns]]
    return [F.max("depth").alias("depth"), *sum_exprs]


def _subtree_totals(nodes: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Aggregate each node's descendants in the ``parent`` hierarchy using pointer jumping.

    On each iteration, a node adds its totals to those of ``up``, its ancestor exactly ``span``
    edges away, and then the span doubles.
    """
    children = nodes.filter("parent IS NOT NULL")
    pointers = children.selectExpr("node", "parent AS up")
    partial_totals = children.selectExpr(
        "parent AS node", "1L AS reached", "1 AS depth", *sum_columns
    )
    span = 1
    while True:
        grouped = partial_totals.unionByName(
            pointers, allowMissingColumns=True
        ).groupBy("node")
        state, active_count = cut_and_count(
            grouped.agg(F.min("up").alias("up"), *_rollup_aggregates(sum_columns)),
            "up IS NOT NULL AND reached > 0",
        )
        totals = state.filter("reached > 0")
        with_ancestor = state.filter("up IS NOT NULL")
        if not active_count:
            return totals.drop("up")
        propagated = with_ancestor.filter("reached > 0").selectExpr(
            "up AS node", "reached", f"depth + {span} AS depth", *sum_columns
        )
        partial_totals = totals.drop("up").unionByName(propagated)
        next_pointers = with_ancestor.selectExpr("node AS up", "up AS further")
        pointers = with_ancestor.join(
            with_shuffle_hint(next_pointers), "up"
        ).selectExpr("node", "further AS up")
        span *= 2
