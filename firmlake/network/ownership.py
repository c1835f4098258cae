"""Ownership graph analysis. A corporate partner's document identifies the owning company."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.identifiers import extract_company_id, is_company_document
from firmlake.operators.companies import build_company_facts, drop_null_keys
from firmlake.operators.cycles import cyclic_components
from firmlake.operators.page_rank import page_rank
from firmlake.operators.paths import propagate_nearest_labels
from firmlake.operators.profile import DEFAULT_RULE, ProfileRule
from firmlake.operators.rollup import aggregate_descendants
from firmlake.operators.skew import salted_join
from firmlake.schemas import (
    CORPORATE_PARTNER,
    FOREIGN_PARTNER,
    PARTNER_KEY_COLUMNS,
    PERSON_PARTNER,
)
from firmlake.sources.register import read_silver, read_table
from firmlake.sources.scratch import truncate_lineage, materialize


def is_ownership_link() -> Column:
    """Return whether a partner row is a corporate partner with a company document; never null."""
    is_corporate = F.col("tipo_socio").eqNullSafe(CORPORATE_PARTNER)
    return is_corporate & is_company_document(F.col("documento_socio"))


def ownership_links(partners: DataFrame) -> DataFrame:
    """Return the distinct edges from an owner ``src`` to each company ``dst`` it is a partner of."""
    owner_id = extract_company_id(F.col("documento_socio"))
    edges = (
        drop_null_keys(partners).filter(is_ownership_link()).select(owner_id, "cnpj")
    )
    return edges.toDF("src", "dst").distinct()


def find_beneficial_owners(partners: DataFrame) -> DataFrame:
    """Find the individual and foreign partners of each company's direct and indirect owners.

    ``via_cnpj`` is the nearest owner the person is a partner of, with ties broken by smallest id.
    Traversal runs downstream from those owners, so only the paths the result needs are stored.
    """
    is_holder = F.col("tipo_socio").isin(PERSON_PARTNER, FOREIGN_PARTNER)
    people = drop_null_keys(partners).filter(
        is_holder & F.col("nome_socio").isNotNull()
    )
    edges = materialize(ownership_links(partners))
    owners = edges.selectExpr("src AS cnpj").distinct()
    memberships = people.select("cnpj", F.struct(*PARTNER_KEY_COLUMNS).alias("holder"))
    memberships = materialize(salted_join(memberships, owners, "cnpj").distinct())

    # Holders with a stake in only one owner share a party key per owner, which is propagated once.
    holders = memberships.groupBy("holder").agg(
        F.expr("IF(count(*) = 1, min(cnpj), NULL) AS only_owner")
    )
    party_expr = (
        "struct(only_owner, IF(only_owner IS NULL, holder, NULL) AS person) AS party"
    )
    party_keys = materialize(holders.selectExpr("holder", party_expr))
    sources = memberships.join(party_keys, "holder").selectExpr(
        "cnpj AS node", "party", "cnpj AS label"
    )

    # A company is not its own owner, so keep two labels in case the nearest is the company itself.
    return (
        propagate_nearest_labels(edges, sources, per=["party"], labels=2)
        .filter("label != node")
        .groupBy(F.expr("node AS cnpj"), "party")
        .agg(F.expr("min(struct(distance, label AS via_cnpj)) AS nearest"))
        .join(party_keys, "party")
        .select("cnpj", "holder.*", "nearest.*")
    )


def trace_foreign_influence(
    partners: DataFrame, rule: ProfileRule = DEFAULT_RULE
) -> DataFrame:
    """Find companies with a foreign partner and their descendants, each with its nearest source."""
    sources = (
        drop_null_keys(partners)
        .filter(rule.is_foreign())
        .selectExpr("cnpj AS node", "cnpj AS label")
    )
    reachable = propagate_nearest_labels(ownership_links(partners), sources)
    return reachable.toDF("cnpj", "distance", "source_cnpj")


def find_ownership_cycles(partners: DataFrame) -> DataFrame:
    """Find directly or indirectly self-owned companies, grouped by strongly connected component."""
    edges = truncate_lineage(ownership_links(partners))
    self_owned = edges.filter("src = dst").selectExpr(
        "src AS node", "true AS owns_itself"
    )
    return (
        cyclic_components(edges)
        .join(self_owned, "node", "full")
        .selectExpr(
            "node AS cnpj",
            "coalesce(component, node) AS ring_id",
            "coalesce(size, 1) AS ring_size",
            "owns_itself IS NOT NULL AS owns_itself",
        )
    )


def compute_holding_totals(
    companies: DataFrame, partners: DataFrame, rule: ProfileRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate each owner's descendants, counting each once even if several paths reach it."""
    edges = materialize(ownership_links(partners).filter("src != dst"))
    facts = build_company_facts(companies, partners, rule).selectExpr(
        "cnpj AS node", "bigint(is_target) AS targets", "capital"
    )
    owned_facts = materialize(
        facts.join(edges.selectExpr("dst AS node").distinct(), "node")
    )
    direct_counts = edges.groupBy(F.expr("src AS node")).agg(
        F.count("*").alias("direct_holdings")
    )
    return direct_counts.join(
        aggregate_descendants(edges, owned_facts), "node"
    ).selectExpr(
        "node AS owner_cnpj",
        "direct_holdings",
        "reached AS all_holdings",
        "max_distance",
        "coalesce(targets, 0) AS target_holdings",
        "capital AS total_capital",
    )


def rank_owners(partners: DataFrame, passes: int = 20) -> DataFrame:
    """Run PageRank on the reversed graph, splitting each company's score evenly among its owners."""
    reversed_edges = (
        ownership_links(partners)
        .filter("src != dst")
        .selectExpr("dst AS src", "src AS dst")
    )
    return page_rank(reversed_edges, passes).toDF("cnpj", "score")


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual and foreign beneficial owners of each company's corporate partners."""
    return find_beneficial_owners(read_table(spark, data_dir, "socios"))


def indirect_foreign_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the gold layer's foreign partner flag down the ownership chains."""
    return trace_foreign_influence(read_table(spark, data_dir, "socios"))


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies involved in circular ownership."""
    return find_ownership_cycles(read_table(spark, data_dir, "socios"))


def holding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's holding counts, maximum depth, target count and total capital."""
    return compute_holding_totals(*read_silver(spark, data_dir))


def ownership_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's PageRank in the ownership graph; owners of owners rank high."""
    return rank_owners(read_table(spark, data_dir, "socios"))
