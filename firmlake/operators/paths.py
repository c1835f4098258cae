"""Reachability over a directed graph with edges ``src`` -> ``dst``.

The loop runs to convergence regardless of path length and truncates lineage on each iteration. It
joins materialized tables, which lets adaptive query execution split the skewed partition of a
high-degree node across tasks. Only small frontiers are broadcast through the driver, and their
total row count is bounded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.skew import broadcast_if_small, with_shuffle_hint
from firmlake.sources.scratch import cut_and_count, cut_and_measure, truncate_lineage

# Broadcast a frontier only if it avoids shuffling at least this many edges per broadcast row.
_LINKS_PER_BROADCAST_ROW = 100


def find_intermediate_nodes(links: DataFrame) -> DataFrame:
    """Return each ``node`` with incoming and outgoing edges, and its out-degree ``links_out``."""
    endpoints = links.selectExpr("stack(2, src, true, dst, false) AS (node, is_src)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("count_if(is_src) AS links_out"),
        F.expr("bool_or(NOT is_src) AS is_reached"),
    )
    return degrees.filter("links_out > 0 AND is_reached").drop("is_reached")


def propagate_nearest_labels(
    links: DataFrame,
    seeds: DataFrame,
    *,
    link_length: int = 1,
    per: Sequence[str] = (),
    labels: int = 1,
) -> DataFrame:
    """Return the minimum (``distance``, ``label``) for each ``node`` reachable from a seed.

    ``seeds`` has ``node`` and ``label`` columns; a seed reaches itself at distance 0. Labels
    propagate independently within each ``per`` group, and each node keeps its top ``labels``
    labels. With ``link_length`` 0, the smallest label is chosen regardless of distance. With -1,
    the longest path is chosen, and the graph must be acyclic.

    The state is bounded by the result size plus one *shortcut* (ancestor pointer) per node. Only
    nodes updated in the last iteration send candidates along edges. Shortcuts double in length on
    each iteration (pointer jumping), so a chain of n edges takes about log2(n) iterations. Each
    shortcut represents a real path, so it speeds up convergence without changing the result.
    """
    links, link_count = cut_and_count(links.filter("src != dst").select("src", "dst"))
    intermediates = with_shuffle_hint(
        truncate_lineage(find_intermediate_nodes(links)).toDF("src", "links_out")
    )
    parents, max_hops = cut_and_count(
        links.withColumnRenamed("dst", "node").join(intermediates, "src")
    )
    direct_paths = links.selectExpr("src", "dst AS node", "1L AS hops")

    def propagate(paths: DataFrame, senders: DataFrame) -> DataFrame:
        candidate_expr = (
            f"struct(int(best.distance + {link_length} * hops) AS distance, best.label)"
        )
        joined = with_shuffle_hint(paths).join(
            senders.withColumnRenamed("node", "src"), "src"
        )
        return joined.selectExpr(
            "node", *per, f"{candidate_expr} AS best", "true AS is_new"
        )

    seed_expr = "struct(0 AS distance, label) AS best"
    candidates = seeds.selectExpr("node", *per, seed_expr, "true AS is_new")
    shortcuts = _init_shortcuts(parents.withColumn("height", F.lit(0)))
    broadcast_rows = 0
    while True:
        state, (updated_count, active_shortcut_count) = cut_and_measure(
            _select_best_candidates(candidates, per, labels).unionByName(
                shortcuts, allowMissingColumns=True
            ),
            "count_if(is_new)",
            "count(src)",
        )
        reached = state.filter("best IS NOT NULL").select(
            "node", *per, "best", "is_new"
        )
        if not updated_count:
            return reached.select("node", *per, "best.*")
        frontier = reached.filter("is_new")
        if updated_count * _LINKS_PER_BROADCAST_ROW <= link_count:
            broadcast_rows += updated_count
            frontier = broadcast_if_small(frontier, broadcast_rows)
        candidates = reached.withColumn("is_new", F.lit(False)).union(
            propagate(direct_paths, frontier)
        )
        shortcuts = state.filter("best IS NULL").select("node", "src", "hops")
        if active_shortcut_count:
            candidates = candidates.union(propagate(shortcuts, reached))
            shortcuts = _double_shortcuts(shortcuts, max_hops)
        else:
            heights = shortcuts.selectExpr("node AS src", "hops AS height")
            shortcuts = _init_shortcuts(
                parents.join(with_shuffle_hint(heights), "src", "left")
            )


def _select_best_candidates(
    candidates: DataFrame, per: Sequence[str], labels: int
) -> DataFrame:
    """Select the top ``labels`` candidates for each node and ``per`` group.

    Ties go to the existing value, so ``is_new`` is true only for a strict improvement.
    """
    keys = ["node", *per]
    group_keys = keys if labels == 1 else [*keys, "best.label"]
    minimums = candidates.groupBy(group_keys).agg(
        F.min(F.struct("best", "is_new")).alias("least")
    )
    best = minimums.select(*keys, "least.*")
    if labels == 1:
        return best
    rank = F.row_number().over(Window.partitionBy(keys).orderBy("best"))
    return best.withColumn("place", rank).filter(F.col("place") <= labels).drop("place")


def _init_shortcuts(parents: DataFrame) -> DataFrame:
    """Point each node at the parent with the longest known ancestor path.

    Ties go to the lowest out-degree: a holding company that co-owns every member of a chain has
    many edges but does not help traverse the chain.
    """
    best_parent = F.expr("min(struct(-coalesce(height, 0), links_out, src)).src AS src")
    return parents.groupBy("node").agg(best_parent, F.expr("1L AS hops"))


def _double_shortcuts(shortcuts: DataFrame, max_hops: int) -> DataFrame:
    """Extend each active shortcut by one pointer-jumping step.

    A shortcut becomes inactive at a dead end, or past ``max_hops`` in a cycle, but keeps its hop
    count.
    """
    next_shortcuts = shortcuts.toDF("via", "further", "more_hops")
    active = shortcuts.filter("src IS NOT NULL").withColumnRenamed("src", "via")
    extended = active.join(with_shuffle_hint(next_shortcuts), "via", "left").selectExpr(
        "node",
        f"IF(hops + more_hops <= {max_hops}, further, NULL) AS src",
        "hops + coalesce(more_hops, 0) AS hops",
    )
    # Repartition inactive shortcuts, or their partitions (one task each) accumulate every iteration.
    return extended.union(shortcuts.filter("src IS NULL").repartition("node"))
