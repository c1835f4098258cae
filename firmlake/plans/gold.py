"""The Gold job, its individual steps, and publishing of the Silver and Gold tables."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators.profile import (
    DEFAULT_RULE,
    ProfileRule,
    join_companies,
    build_company_profile,
    summarize_partners,
)
from firmlake.operators.timeline import Timeline
from firmlake.plans.lake import Lake
from firmlake.session import run_concurrently
from firmlake.sources.register import read_silver, read_table, read_versions
from firmlake.sources.tables import new_batch_id


def build_gold(
    lake: Lake, batch_id: str, rule: ProfileRule = DEFAULT_RULE
) -> DataFrame:
    """Rebuild Gold from the current Silver tables, which must exist, and return the stored rows."""
    profile = build_company_profile(lake.companies.read(), lake.partners.read(), rule)
    return lake.gold.replace(profile, batch_id)


def replace_silver(
    lake: Lake, companies: DataFrame, partners: DataFrame, batch_id: str
) -> None:
    """Stage both Silver tables concurrently and commit them only if both writes succeed."""
    company_version, partner_version = run_concurrently(
        lake.spark,
        lambda: lake.companies.stage(companies, batch_id),
        lambda: lake.partners.stage(partners, batch_id),
    )
    lake.companies.commit(company_version)
    lake.partners.commit(partner_version)


def replace_and_publish(
    lake: Lake,
    companies: DataFrame,
    partners: DataFrame,
    batch_id: str,
    rule: ProfileRule = DEFAULT_RULE,
) -> None:
    """Replace both Silver tables, rebuild Gold, then publish all three.

    Any failure raises immediately, so SQL users keep the last complete set of tables and Gold is
    never built from one fresh and one stale input.
    """
    replace_silver(lake, companies, partners, batch_id)
    build_gold(lake, batch_id, rule)
    lake.publish()


def gold_company_profile(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build company profiles from current Silver, then write and publish ``gold_empresas``."""
    lake = Lake(spark, root)
    gold = lake.gold.replace(
        build_company_profile(*read_silver(spark, data_dir)), new_batch_id()
    )
    lake.publish("gold_empresas")
    return gold


def partner_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count partner rows per company."""
    return summarize_partners(read_table(spark, data_dir, "socios")).select(
        "cnpj", "qtde_socios"
    )


def foreign_partner_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag companies that have a partner whose role marks them as foreign."""
    return summarize_partners(read_table(spark, data_dir, "socios")).drop("qtde_socios")


def company_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each partner summary with company columns, which are null if no company matches."""
    companies, partners = read_silver(spark, data_dir)
    return join_companies(summarize_partners(partners), companies)


def target_company_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target flag with the two columns it is derived from."""
    return company_enrich(spark, data_dir).select(
        "cnpj", "cod_porte", "qtde_socios", DEFAULT_RULE.is_target().alias("doc_alvo")
    )


def serving_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the latest historical versions, then the current tables; return published counts."""
    lake = Lake(spark, root)
    previous_silver = [
        Timeline.of(df).version(df) for df in read_versions(spark, data_dir)
    ]
    replace_and_publish(lake, *previous_silver, new_batch_id())
    replace_and_publish(lake, *read_silver(spark, data_dir), new_batch_id())
    return lake.served_counts()
