"""Companies with several partners in common, and partners with several companies in common."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators.companies import distinct_memberships
from firmlake.operators.pairs import find_cooccurring_pairs
from firmlake.sources.register import read_table
from firmlake.sources.scratch import materialize

_PARTNER_KEY_EXPR = "struct(documento_socio, nome_socio)"


def find_related_companies(partners: DataFrame) -> DataFrame:
    """Find company pairs sharing at least two partners; ``overlap`` is their Jaccard similarity."""
    memberships = materialize(
        distinct_memberships(partners).selectExpr(
            "cnpj AS item", f"{_PARTNER_KEY_EXPR} AS group"
        )
    )
    # Materialize so Spark can split skewed join partitions when a company has very many pairs.
    partner_counts = materialize(
        memberships.groupBy("item").count().filter("count > 1")
    )
    return (
        find_cooccurring_pairs(memberships)
        .join(partner_counts.toDF("a", "size_a"), "a")
        .join(partner_counts.toDF("b", "size_b"), "b")
        .selectExpr(
            "a AS cnpj_a",
            "b AS cnpj_b",
            "shared AS shared_partners",
            "shared / (size_a + size_b - shared) AS overlap",
        )
    )


def find_business_associates(partners: DataFrame) -> DataFrame:
    """Find partner pairs sharing at least two companies."""
    memberships = materialize(
        distinct_memberships(partners).selectExpr(
            f"{_PARTNER_KEY_EXPR} AS item", "cnpj AS group"
        )
    )
    return find_cooccurring_pairs(memberships).selectExpr(
        "a.documento_socio AS document_a",
        "a.nome_socio AS name_a",
        "b.documento_socio AS document_b",
        "b.nome_socio AS name_b",
        "shared AS shared_companies",
    )


def shared_partner_company_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company pairs that share multiple partners."""
    return find_related_companies(read_table(spark, data_dir, "socios"))


def recurring_partner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner pairs that share multiple companies."""
    return find_business_associates(read_table(spark, data_dir, "socios"))
