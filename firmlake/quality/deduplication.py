"""Deduplication of companies and partners, with statistics on the merged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import normalize_name, with_unaccented_column
from firmlake.operators.companies import max_company_row, drop_null_keys
from firmlake.operators.profile import DEFAULT_RULE, ProfileRule
from firmlake.schemas import COMPANY_SCHEMA, PARTNER_KEY_COLUMNS
from firmlake.sources.register import read_table


def deduplicate_companies(
    companies: DataFrame, rule: ProfileRule = DEFAULT_RULE
) -> DataFrame:
    """Keep the maximum row per key, with total (``copies``) and distinct (``variants``) row counts.

    ``size_conflict`` flags keys where only some rows have the target size, which leads to
    conflicting rows in Gold.
    """
    has_target_size = rule.has_target_size()
    variants = drop_null_keys(companies).groupBy(COMPANY_SCHEMA.names).count()
    deduplicated = variants.groupBy("cnpj").agg(
        max_company_row().alias("kept"),
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
        (F.bool_or(has_target_size) & F.bool_or(~has_target_size)).alias(
            "size_conflict"
        ),
    )
    return deduplicated.select("cnpj", "kept.*", "copies", "variants", "size_conflict")


def deduplicate_partners(partners: DataFrame) -> DataFrame:
    """Deduplicate each company's partners, ignoring role, case, accents and spacing.

    ``nome_socio`` is the most frequent spelling; ties go to the first in sort order. Rows are first
    counted per spelling with map-side aggregation, so heavy duplication does not cause skew.
    """
    spelling_counts = (
        drop_null_keys(partners)
        .groupBy("cnpj", *PARTNER_KEY_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.collect_set("codigo_qualificacao_socio").alias("roles"),
        )
    )
    return (
        with_unaccented_column(spelling_counts, "nome_socio", "plain_name")
        .groupBy(
            "cnpj",
            "documento_socio",
            normalize_name(F.col("plain_name")).alias("name_key"),
        )
        .agg(
            F.expr("min(struct(-copies, nome_socio)).nome_socio AS nome_socio"),
            F.expr("sum(copies) AS copies"),
            F.expr(
                "bigint(size(array_distinct(flatten(collect_set(roles))))) AS role_count"
            ),
        )
    )


def company_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Silver companies by key."""
    return deduplicate_companies(read_table(spark, data_dir, "empresas"))


def partner_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Silver partners by company, document and normalized name."""
    return deduplicate_partners(read_table(spark, data_dir, "socios"))
