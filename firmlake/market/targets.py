"""Target company reports: lead list export, ranking by capital and target rule sensitivity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.fields import finite_or_null
from firmlake.operators.companies import (
    drop_null_keys,
    deduplicate_by_cnpj,
    with_partner_count,
)
from firmlake.operators.profile import DEFAULT_RULE, ProfileRule, summarize_partners
from firmlake.operators.skew import salted_join
from firmlake.sources.register import read_silver
from firmlake.sources.scratch import truncate_lineage, materialize, scratch_path
from firmlake.sources.tables import VersionedTable, new_batch_id

_LEAD_COLUMNS = [
    "cnpj",
    "razao_social",
    "capital_social",
    "qtde_socios",
    "flag_socio_estrangeiro",
]


def target_companies(
    companies: DataFrame, partners: DataFrame, rule: ProfileRule = DEFAULT_RULE
) -> DataFrame:
    """Return each target's greatest company row of the target size, with its partner summary."""
    summary = summarize_partners(drop_null_keys(partners), rule).filter(
        rule.has_enough_partners()
    )
    return deduplicate_by_cnpj(companies.filter(rule.has_target_size())).join(
        summary, "cnpj"
    )


def build_lead_pages(
    companies: DataFrame,
    partners: DataFrame,
    rule: ProfileRule = DEFAULT_RULE,
    names_per_page: int = 10_000,
) -> DataFrame:
    """Return the targets with their distinct partner names, paginated to bound the row size.

    Most companies have one row, with ``page`` 0 and ``pages`` 1. The names of a very large company,
    such as a cooperative, are hash-partitioned across pages so that no task has to hold them all.
    """
    n_pages = F.ceil(F.col("qtde_socios") / names_per_page).cast("int").alias("pages")
    leads = truncate_lineage(
        target_companies(companies, partners, rule).select(*_LEAD_COLUMNS, n_pages)
    )
    page_counts = leads.select("cnpj", "pages")
    names = salted_join(partners.select("cnpj", "nome_socio"), page_counts, "cnpj")
    names_by_page = names.groupBy(
        "cnpj", F.expr("pmod(hash(nome_socio), pages) AS page")
    ).agg(F.sort_array(F.collect_set("nome_socio")).alias("partner_names"))
    return leads.withColumn("page", F.expr("explode(sequence(0, pages - 1))")).join(
        names_by_page, ["cnpj", "page"]
    )


def merge_lead_pages(pages: DataFrame) -> DataFrame:
    """Merge the output of :func:`build_lead_pages` into one row per target.

    Consumers must handle rows of unbounded size. Only companies with multiple pages are shuffled.
    """
    merged = (
        pages.filter("pages > 1")
        .groupBy(_LEAD_COLUMNS)
        .agg(
            F.sort_array(F.flatten(F.collect_list("partner_names"))).alias(
                "partner_names"
            )
        )
    )
    return pages.filter("pages = 1").select(merged.columns).unionByName(merged)


def rank_targets_by_capital(
    companies: DataFrame,
    partners: DataFrame,
    rule: ProfileRule = DEFAULT_RULE,
    top_n: int = 10,
) -> DataFrame:
    """Return the top targets by capital per legal form, breaking ties by most partners, then id.

    Spark applies the limit within each task before the shuffle, so a dominant form causes no skew.
    """
    with_capital = companies.filter(finite_or_null(F.col("capital_social")).isNotNull())
    rank_window = Window.partitionBy("natureza_juridica").orderBy(
        F.desc("capital_social"), F.desc("qtde_socios"), "cnpj"
    )
    return (
        target_companies(with_capital, partners, rule)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "natureza_juridica",
            "place",
            "cnpj",
            "razao_social",
            "capital_social",
            "qtde_socios",
        )
    )


def compute_rule_sensitivity(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Count the companies that would be targets for each size code and partner count threshold.

    The windows run over distinct partner counts, and n rows yield fewer than sqrt(2n) of those.
    """
    company_sizes = companies.select("cnpj", "cod_porte").dropna().distinct()
    histogram = (
        with_partner_count(company_sizes, partners)
        .groupBy("cod_porte", F.col("qtde_socios").alias("threshold"))
        .agg(F.count("*").alias("companies_at"))
    )
    size_window = Window.partitionBy("cod_porte")
    total = F.sum("companies_at").over(size_window)
    count_above = total - F.sum("companies_at").over(size_window.orderBy("threshold"))
    return histogram.withColumns(
        {"companies_above": count_above, "share_above": count_above / total}
    )


def target_company_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the exported lead list with one row per target and return the stored data."""
    leads = merge_lead_pages(
        materialize(build_lead_pages(*read_silver(spark, data_dir)))
    )
    export_table = VersionedTable(
        spark, root or scratch_path(spark, "leads"), leads.schema
    )
    return export_table.replace(leads, new_batch_id())


def top_targets_by_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten targets by share capital for each legal form."""
    return rank_targets_by_capital(*read_silver(spark, data_dir))


def target_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many companies the target rule selects per size code and partner threshold."""
    return compute_rule_sensitivity(*read_silver(spark, data_dir))
