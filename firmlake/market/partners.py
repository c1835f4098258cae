"""Partner reports: portfolio per partner, and partner type and role mix per legal form."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.operators.companies import (
    build_company_facts,
    drop_null_keys,
    distinct_memberships,
)
from firmlake.operators.profile import DEFAULT_RULE, ProfileRule
from firmlake.operators.skew import HotKeys
from firmlake.schemas import PARTNER_KEY_COLUMNS
from firmlake.sources.register import read_silver


def build_portfolios(
    companies: DataFrame, partners: DataFrame, rule: ProfileRule = DEFAULT_RULE
) -> DataFrame:
    """Count each partner's distinct, known and target companies, and sum their capital.

    One shuffle of the partner rows by company serves both deduplication and the join. Rows with
    hot keys are instead deduplicated first and then spread over several tasks to avoid skew.
    """
    facts = build_company_facts(companies, partners, rule)
    hot_keys = HotKeys.find(partners, "cnpj")
    regular_memberships = distinct_memberships(
        partners.filter(~hot_keys.is_hot()), by_company=True
    )
    skewed_memberships = distinct_memberships(partners.filter(hot_keys.is_hot()))
    holdings = regular_memberships.join(facts, "cnpj", "left").unionByName(
        hot_keys.join(skewed_memberships, facts.filter(hot_keys.is_hot()), "left")
    )
    return holdings.groupBy(PARTNER_KEY_COLUMNS).agg(
        F.count("*").alias("companies"),
        F.count("is_target").alias("known_companies"),
        F.count_if("is_target").alias("target_companies"),
        F.sum("capital").alias("total_capital"),
    )


def compute_role_mix(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Count partner rows by legal form, partner type and role, with their share of the form total.

    Rows are pre-aggregated by company, type and role, so even a very large company contributes
    only a few rows to the join.
    """
    role_cols = ["tipo_socio", "codigo_qualificacao_socio"]
    legal_form = F.max("natureza_juridica").alias("natureza_juridica")
    legal_forms = drop_null_keys(companies).groupBy("cnpj").agg(legal_form)
    role_counts = (
        partners.groupBy("cnpj", *role_cols)
        .count()
        .join(legal_forms, "cnpj", "left")
        .groupBy("natureza_juridica", *role_cols)
        .agg(F.sum("count").alias("partner_rows"), F.count("cnpj").alias("companies"))
    )
    form_total = F.sum("partner_rows").over(Window.partitionBy("natureza_juridica"))
    return role_counts.withColumn("share_of_form", F.col("partner_rows") / form_total)


def partner_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the company count, target count and total capital for each partner."""
    return build_portfolios(*read_silver(spark, data_dir))


def partner_role_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of partner types and roles for each legal form."""
    return compute_role_mix(*read_silver(spark, data_dir))
