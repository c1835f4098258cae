"""Risk scoring to prioritize possible shell companies for inspection.

The score is a weighted mean of five signals in [0, 1]. Each signal is returned with the score so
that inspectors can see why a company was flagged. The score only sets review priority; it does not
prove that a company is a shell.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.fields import finite_or_null
from firmlake.history.partners import compute_turnover
from firmlake.network.ownership import ownership_links, find_ownership_cycles
from firmlake.operators.companies import distinct_memberships, deduplicate_by_cnpj
from firmlake.operators.paths import propagate_nearest_labels
from firmlake.operators.skew import salted_join
from firmlake.schemas import CORPORATE_PARTNER
from firmlake.sources.register import read_silver, read_table
from firmlake.sources.scratch import materialize

DEFAULT_WEIGHTS = {
    "capital_sign": 0.2,
    "nominee_sign": 0.3,
    "layering_sign": 0.15,
    "ring_sign": 0.1,
    "turnover_sign": 0.25,
}

# Scaling bounds: each signal is 0 at the lower bound and reaches 1 at the upper bound.
_CAPITAL_DEVIATIONS = (2, 5)
_NOMINEE_COMPANIES = (4, 40)
_PARTNER_TURNOVER_RANGE = (0, 1.5)

# Ownership depth at which the layering signal is 0.5. Each extra layer adds a diminishing amount.
_SUSPICIOUS_LAYER_COUNT = 2
_SELF_OWNED_SIGNAL = 0.5

_SCORE_DECIMALS = 4


def score_shell_companies(
    companies: DataFrame,
    partners: DataFrame,
    partner_versions: DataFrame,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return each company's ``score``, signals and ``rank``. Tied scores share a rank."""
    signals = [
        _score_capital_outliers(companies),
        _score_nominee_partners(partners),
        _score_layered_ownership(partners),
        _score_partner_turnover(partner_versions),
    ]
    weighted_mean = sum(
        F.col(signal) * weight for signal, weight in weights.items()
    ) / sum(weights.values())
    scored = materialize(
        reduce(lambda acc, signal_df: acc.join(signal_df, "cnpj", "left"), signals)
        .fillna(0.0)
        .withColumn("score", F.round(weighted_mean, _SCORE_DECIMALS))
    )
    # Scores have four decimals, so there are at most 10,001 distinct values to sort and broadcast.
    higher_count = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    ranks = (
        scored.groupBy("score")
        .count()
        .select("score", (higher_count + 1).alias("rank"))
    )
    ranked = scored.join(F.broadcast(ranks), "score")
    return ranked.select("cnpj", "rank", "score", *DEFAULT_WEIGHTS)


def backtest(
    scores: DataFrame, inspections: DataFrame, num_bins: int = 20
) -> DataFrame:
    """Evaluate scores against inspection results at each score threshold (``least_score``).

    Each company is labelled by its latest conclusive inspection, with ties resolved as a shell.
    ``hit_rate`` is the precision among inspected companies at or above the threshold, and
    ``recall`` is the fraction of all known shells that they include.
    """
    conclusive = inspections.filter("is_shell IS NOT NULL").groupBy("cnpj")
    labels = conclusive.agg(
        F.expr("max(struct(inspected_at, is_shell)).is_shell AS is_shell")
    )
    count_exprs = dict(
        companies="count(*)", inspected="count(is_shell)", shells="count_if(is_shell)"
    )
    bin_counts = (
        scores.join(labels, "cnpj", "left")
        .groupBy((F.floor(F.col("score") * num_bins) / num_bins).alias("least_score"))
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
    )
    score_window = Window.orderBy(F.desc("least_score"))
    cumulative = bin_counts.withColumns(
        {name: F.sum(name).over(score_window) for name in count_exprs}
    )
    return cumulative.selectExpr(
        "*",
        "try_divide(shells, inspected) AS hit_rate",
        "try_divide(shells, max(shells) OVER ()) AS recall",
    )


def _min_max_scale(value: str, ends: tuple) -> str:
    low, high = ends
    return (
        f"greatest(0D, least(1D, coalesce((({value}) - {low}) / ({high} - {low}), 0D)))"
    )


def _score_capital_outliers(companies: DataFrame) -> DataFrame:
    """Score capital that is negative or a log-scale outlier for its legal form and size code."""
    company_capital = materialize(
        deduplicate_by_cnpj(companies).select(
            "cnpj",
            F.struct("natureza_juridica", "cod_porte").alias("peers"),
            finite_or_null(F.col("capital_social")).alias("capital"),
        )
    )
    peer_stats = company_capital.groupBy("peers").agg(
        F.expr("avg(ln(capital)) AS usual"),
        F.expr("greatest(stddev(ln(capital)), 0.5D) AS spread"),
    )
    scaled_z_score = _min_max_scale(
        "abs(ln(capital) - usual) / spread", _CAPITAL_DEVIATIONS
    )
    return salted_join(company_capital, peer_stats, "peers").selectExpr(
        "cnpj", f"IF(capital < 0, 1D, round({scaled_z_score}, 6)) AS capital_sign"
    )


def _score_nominee_partners(partners: DataFrame) -> DataFrame:
    """Score companies whose individual partners hold memberships in many companies.

    The signal reaches 1 when half of a company's individual partners have the maximum score.
    """
    individuals = partners.filter(~F.col("tipo_socio").eqNullSafe(CORPORATE_PARTNER))
    memberships = materialize(
        distinct_memberships(individuals).selectExpr(
            "cnpj", "xxhash64(documento_socio, nome_socio) AS person"
        )
    )
    low, high = _NOMINEE_COMPANIES
    frequent_partners = memberships.groupBy("person").count().filter(f"count > {low}")
    nominee_score = _min_max_scale("ln(count)", (f"ln({low})", f"ln({high})"))
    return (
        salted_join(memberships, frequent_partners, "person", "left")
        .groupBy("cnpj")
        .agg(F.expr(f"round(least(1D, 2 * avg({nominee_score})), 6) AS nominee_sign"))
    )


def _score_layered_ownership(partners: DataFrame) -> DataFrame:
    """Score each company's longest upstream ownership chain and whether it is part of a cycle.

    Cycles have a separate signal and are collapsed to a single node when measuring chain depth.
    """
    cycles = materialize(
        find_ownership_cycles(partners).select("cnpj", "ring_id", "ring_size")
    )
    edges = ownership_links(partners)
    for endpoint in ("src", "dst"):
        joined = materialize(edges).join(
            cycles.withColumnRenamed("cnpj", endpoint), endpoint, "left"
        )
        edges = joined.withColumn(endpoint, F.coalesce("ring_id", endpoint)).select(
            "src", "dst"
        )
    edges = materialize(edges)
    depths = propagate_nearest_labels(
        edges, edges.selectExpr("src AS node", "0 AS label"), link_length=-1
    )
    return depths.join(
        cycles.withColumnRenamed("ring_id", "node"), "node", "left"
    ).selectExpr(
        "coalesce(cnpj, node) AS cnpj",
        f"round(-distance / ({_SUSPICIOUS_LAYER_COUNT} - distance), 6) AS layering_sign",
        f"IF(ring_size > 1, 1D, ring_size * {_SELF_OWNED_SIGNAL}D) AS ring_sign",
    )


def _score_partner_turnover(partner_versions: DataFrame) -> DataFrame:
    """Score partner turnover between loads. Before scaling, replacing all counts 1 and half 0.25."""
    replaced = "least(partners_left, partners_joined)"
    turnover = f"sum(pow({replaced} / ({replaced} + partners_stayed), 2))"
    signal = F.expr(
        f"round({_min_max_scale(turnover, _PARTNER_TURNOVER_RANGE)}, 6) AS turnover_sign"
    )
    return compute_turnover(partner_versions).groupBy("cnpj").agg(signal)


def shell_company_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by shell company risk score."""
    versions = read_table(spark, data_dir, "socio_versions")
    return score_shell_companies(*read_silver(spark, data_dir), versions)


def shell_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the scores against confirmed shell companies to help choose a score threshold."""
    inspections = read_table(spark, data_dir, "company_inspections")
    return backtest(shell_company_scores(spark, data_dir), inspections)
