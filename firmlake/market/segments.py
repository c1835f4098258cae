"""Market-wide reports: a wide company table, segment totals and share capital distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.fields import finite_or_null
from firmlake.operators.companies import drop_null_keys, deduplicate_by_cnpj
from firmlake.operators.profile import DEFAULT_RULE, ProfileRule, summarize_partners
from firmlake.operators.ranking import running_total, with_band_offsets
from firmlake.schemas import (
    COMPANY_SCHEMA,
    CORPORATE_PARTNER,
    FOREIGN_PARTNER,
    PERSON_PARTNER,
)
from firmlake.sources.register import read_silver, read_table

_PERCENTILES = (25, 50, 75, 99)

# Each power-of-two range has 2**23 float32 values, so a band always has under 200,000 of them.
_BANDS_PER_OCTAVE = 64


def build_wide_companies(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return one row per company id in either table, with partner row counts by type.

    Unlike Gold, this keeps companies without partners; ``found_in`` gives each id's source tables.
    """
    partner_type = F.col("tipo_socio")
    counts = {
        "qtde_socios": F.count("*"),
        "corporate_rows": F.count_if(partner_type == CORPORATE_PARTNER),
        "person_rows": F.count_if(partner_type == PERSON_PARTNER),
        "foreigner_rows": F.count_if(partner_type == FOREIGN_PARTNER),
    }
    summary = (
        drop_null_keys(partners)
        .groupBy("cnpj")
        .agg(*(expr.alias(name) for name, expr in counts.items()))
    )
    found_in = """CASE WHEN is_company IS NULL THEN 'socios'
                       WHEN qtde_socios IS NULL THEN 'empresas' ELSE 'both' END AS found_in"""
    return (
        deduplicate_by_cnpj(companies)
        .withColumn("is_company", F.lit(True))
        .join(summary, "cnpj", "full")
        .selectExpr(*COMPANY_SCHEMA.names, *counts, found_in)
        .fillna(0, list(counts))
    )


def aggregate_size_segments(
    companies: DataFrame, partners: DataFrame, rule: ProfileRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate a cube over size code and legal form, with the grouping level in ``grouped_by``.

    The data is pre-aggregated at the finest grain, so the cube expands one row per segment rather
    than one per company.
    """
    measures = {
        "companies": F.count("*"),
        "partner_rows": F.coalesce(F.sum("qtde_socios"), F.lit(0)),
        "target_companies": F.count_if(rule.is_target()),
        "foreign_companies": F.count_if("flag_socio_estrangeiro"),
        "total_capital": F.sum(finite_or_null(F.col("capital_social"))),
    }
    segment_cols = ["cod_porte", "natureza_juridica"]
    level = F.get(
        F.lit(["size_form", "size", "form", "total"]), F.grouping_id().cast("int")
    )
    return (
        deduplicate_by_cnpj(companies)
        .join(summarize_partners(drop_null_keys(partners), rule), "cnpj", "left")
        .groupBy(segment_cols)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube(segment_cols)
        .agg(level.alias("grouped_by"), *(F.sum(name).alias(name) for name in measures))
        .select("grouped_by", *segment_cols, *measures)
    )


def compute_capital_quantiles(companies: DataFrame) -> DataFrame:
    """Compute exact share capital quantiles and the top 1% share of capital per size code.

    Companies are first counted per distinct capital value. Each value then covers the ranks in
    ``(last_position - holders, last_position]`` within its group, in ascending order.
    """
    capital = F.col("capital")
    value_counts = (
        deduplicate_by_cnpj(companies)
        .select(
            "cod_porte",
            finite_or_null(F.col("capital_social")).cast("double").alias("capital"),
        )
        .filter(capital >= 0)
        .groupBy("cod_porte", "capital")
        .agg(F.count("*").alias("holders"))
    )
    band = F.coalesce(F.rint(F.log2(capital) * _BANDS_PER_OCTAVE), F.lit(float("-inf")))
    ranked = with_band_offsets(value_counts, ["cod_porte"], band, "holders").withColumn(
        "last_position", running_total(["capital"], "holders")
    )
    quantiles = [
        F.expr(
            f"min(IF(100 * last_position >= {pct} * group_total, capital, NULL)) AS p{pct}"
        )
        for pct in _PERCENTILES
    ]
    cutoff_rank = "99 * group_total DIV 100"
    top_count = F.expr(f"least(holders, greatest(0, last_position - {cutoff_rank}))")
    top_share = F.try_divide(
        F.sum(capital * top_count), F.sum(capital * F.col("holders"))
    )
    return ranked.groupBy("cod_porte").agg(
        F.sum("holders").alias("companies"),
        *quantiles,
        top_share.alias("top_percent_share"),
    )


def company_enrich_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide company table, including companies without partners and unknown companies."""
    return build_wide_companies(*read_silver(spark, data_dir))


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report companies, partners, targets, foreign presence and capital by segment and subtotal."""
    return aggregate_size_segments(*read_silver(spark, data_dir))


def capital_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quartiles and concentration of share capital for each size code."""
    return compute_capital_quantiles(read_table(spark, data_dir, "empresas"))
