"""PageRank with a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import HotKeys
from firmlake.sources.scratch import truncate_lineage, materialize

_CHECKPOINT_INTERVAL = 5


def page_rank(edges: DataFrame, passes: int, damping: float = 0.85) -> DataFrame:
    """Return the ``score`` of each ``node`` after ``passes`` iterations, starting from 1.

    Expects distinct ``src`` -> ``dst`` edges. A node splits its score evenly over its outgoing
    edges, and scores are not normalised. A node without incoming edges has a known score in every
    iteration, so the edges from such nodes (usually the majority) are aggregated once and only the
    rest are joined in the loop.
    """
    if passes < 1:
        raise ValueError("at least one pass is needed")
    base_score = f"{1 - damping:.15g}D"
    edges = materialize(edges)
    hot_keys = HotKeys.find(edges, "src")
    endpoints = edges.selectExpr("stack(2, src, 1, dst, 0) AS (src, outgoing)")
    degrees = endpoints.groupBy("src").agg(
        F.expr("sum(outgoing) AS outgoing"), F.expr("min(outgoing) = 0 AS receives")
    )
    weighted_edges = materialize(
        hot_keys.join(edges, degrees)
        .groupBy(F.expr("IF(receives, src, NULL) AS src"), "dst")
        .agg(F.expr("sum(1 / outgoing) AS share"))
    )
    static_contribs = weighted_edges.filter("src IS NULL").selectExpr(
        "dst", f"share * {base_score} AS inflow"
    )
    dynamic_edges = weighted_edges.filter("src IS NOT NULL")

    def compute_scores(contribs: DataFrame) -> DataFrame:
        score = F.expr(f"{base_score} + {damping}D * sum(inflow) AS score")
        return contribs.groupBy(F.expr("dst AS src")).agg(score)

    scores = compute_scores(weighted_edges.selectExpr("dst", "share AS inflow"))
    for iteration in range(1, passes):
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = truncate_lineage(scores)
        dynamic_contribs = hot_keys.join(dynamic_edges, scores).selectExpr(
            "dst", "share * score AS inflow"
        )
        scores = compute_scores(dynamic_contribs.unionByName(static_contribs))
    source_scores = degrees.filter("NOT receives").selectExpr(
        "src", f"{base_score} AS score"
    )
    return scores.unionByName(source_scores).toDF("node", "score")
