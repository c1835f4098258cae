"""Build one row per company from tables with duplicate or null keys.

By default, all aggregations here combine map-side and all joins have one row per key on each side,
so a skewed key cannot overload a task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.fields import finite_or_null
from firmlake.operators.profile import DEFAULT_RULE, ProfileRule, summarize_partners
from firmlake.schemas import COMPANY_VALUE_COLUMNS, PARTNER_KEY_COLUMNS


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``cnpj``."""
    return df.filter("cnpj IS NOT NULL")


def max_company_row(condition: Column | None = None) -> Column:
    """Aggregate to the maximum struct of company values, optionally filtered by ``condition``.

    Columns compare in table order with nulls lowest. This is the single tie-breaker for duplicate
    keys, chosen because it does not depend on input order.
    """
    values = F.struct(*COMPANY_VALUE_COLUMNS)
    return F.max(values if condition is None else F.when(condition, values))


def deduplicate_by_cnpj(
    companies: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep the maximum row for each non-null ``cnpj`` within ``group_columns``."""
    deduplicated = (
        drop_null_keys(companies)
        .groupBy(*group_columns, "cnpj")
        .agg(max_company_row().alias("kept"))
    )
    return deduplicated.select(*group_columns, "cnpj", "kept.*")


def count_partners(partners: DataFrame) -> DataFrame:
    """Count partner rows per non-null ``cnpj`` as ``qtde_socios``, including duplicates."""
    return summarize_partners(drop_null_keys(partners)).select("cnpj", "qtde_socios")


def with_partner_count(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Add ``qtde_socios`` (0 if there are no partners). Expects at most a few rows per company."""
    return companies.join(count_partners(partners), "cnpj", "left").fillna(
        {"qtde_socios": 0}
    )


def build_company_facts(
    companies: DataFrame, partners: DataFrame, rule: ProfileRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per company with ``qtde_socios``, ``is_target`` (true if any of its rows
    qualifies) and ``capital`` (its maximum finite share capital, as a double)."""
    facts = (
        drop_null_keys(companies)
        .groupBy("cnpj")
        .agg(
            F.bool_or(rule.has_target_size()).alias("has_target_size"),
            F.max(finite_or_null(F.col("capital_social")))
            .cast("double")
            .alias("capital"),
        )
    )
    is_target = F.col("has_target_size") & rule.has_enough_partners()
    return with_partner_count(facts, partners).select(
        "cnpj", "qtde_socios", is_target.alias("is_target"), "capital"
    )


def filter_identified_partners(partners: DataFrame) -> DataFrame:
    """Keep partner rows with a non-null ``cnpj``, document and name."""
    return drop_null_keys(partners).filter(
        "documento_socio IS NOT NULL AND nome_socio IS NOT NULL"
    )


def distinct_memberships(partners: DataFrame, by_company: bool = False) -> DataFrame:
    """Return the distinct company-partner pairs, with partners keyed by document and name.

    With ``by_company``, deduplication uses a shuffle and sort that a join on ``cnpj`` can reuse.
    This puts all of a company's rows in one partition, so avoid it when ``cnpj`` is heavily skewed.
    """
    memberships = filter_identified_partners(partners).select(
        "cnpj", *PARTNER_KEY_COLUMNS
    )
    if not by_company:
        return memberships.distinct()
    row_number = F.row_number().over(
        Window.partitionBy(memberships.columns).orderBy("cnpj")
    )
    return (
        memberships.repartition("cnpj")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .drop("copy")
    )
