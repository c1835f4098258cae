"""Gold quality audits: rule coverage gaps, a repaired profile and a sample for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.identifiers import normalize_company_id
from firmlake.functions.text import matches
from firmlake.operators.companies import drop_null_keys
from firmlake.operators.profile import DEFAULT_RULE, ProfileRule, summarize_partners
from firmlake.operators.ranking import running_total, with_band_offsets
from firmlake.schemas import FOREIGN_PARTNER, GOLD_SCHEMA, PARTNER_KEY_COLUMNS
from firmlake.session import run_concurrently
from firmlake.sources.register import read_silver, read_table
from firmlake.sources.scratch import truncate_lineage, scratch_path
from firmlake.sources.tables import VersionedTable, new_batch_id

FOREIGN_BY_TYPE = ProfileRule(
    foreign_column="tipo_socio", foreign_marker=FOREIGN_PARTNER
)

_SAMPLE_BAND_BITS = 14


def audit_foreign_markers(partners: DataFrame) -> DataFrame:
    """Count companies per combination of foreign partner flags: exact role, loose role and type."""
    loose_role_pattern = f"(?i) *{DEFAULT_RULE.foreign_marker} *"
    indicators = {
        "by_exact_role": DEFAULT_RULE.is_foreign(),
        "by_loose_role": matches(
            F.col(DEFAULT_RULE.foreign_column), loose_role_pattern
        ),
        "by_type": FOREIGN_BY_TYPE.is_foreign(),
    }
    combinations = (
        drop_null_keys(partners)
        .groupBy("cnpj")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in indicators.items()
            )
        )
        .groupBy(*indicators)
        .agg(F.count("*").alias("companies"))
    )
    # An unpartitioned window is safe here: three flags produce at most eight rows.
    total_companies = F.sum("companies").over(Window.partitionBy())
    return combinations.withColumn(
        "share_of_companies", F.col("companies") / total_companies
    )


def find_role_gaps(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Find companies that have partners, but none with the responsible person's declared role."""
    role_code = F.col("codigo_qualificacao_socio")
    is_numeric = matches(role_code, "[0-9]+")
    join_keys = ["cnpj", "qualificacao_responsavel"]
    roles = drop_null_keys(partners).select(
        "cnpj",
        is_numeric.alias("is_readable"),
        F.when(is_numeric, role_code.try_cast("int")).alias("qualificacao_responsavel"),
    )
    partner_counts = roles.groupBy("cnpj").agg(
        F.count("*").alias("qtde_socios"),
        F.expr("count_if(NOT is_readable) AS unreadable_roles"),
    )
    distinct_roles = roles.select(join_keys).distinct()
    unmatched = (
        companies.select(join_keys)
        .dropna()
        .distinct()
        .join(distinct_roles, join_keys, "left_anti")
    )
    return unmatched.join(partner_counts, "cnpj")


def flag_companies(
    summary: DataFrame, companies: DataFrame, rule: ProfileRule
) -> DataFrame:
    """Build one Gold row per summary row. A company has the target size if any of its rows does."""
    target_size_keys = (
        companies.filter(rule.has_target_size()).select("cnpj").distinct()
    )
    joined = summary.join(
        target_size_keys.withColumn("cod_porte", F.lit(rule.size_code)), "cnpj", "left"
    )
    return joined.withColumn("doc_alvo", rule.is_target()).select(GOLD_SCHEMA.names)


def build_repaired_profile(
    companies: DataFrame, partners: DataFrame, rule: ProfileRule = FOREIGN_BY_TYPE
) -> DataFrame:
    """Build the Gold profile after cleaning the input.

    Keys are stripped of punctuation, size codes are trimmed, and both are zero-padded. Partners are
    deduplicated, and each company has one row. Rows with an unrepairable key are dropped.
    """
    normalized_key = normalize_company_id(F.col("cnpj"))
    size_code = F.trim("cod_porte")
    repaired_size = F.when(
        F.length(size_code) == 1, F.lpad(size_code, 2, "0")
    ).otherwise(size_code)
    summary = (
        drop_null_keys(partners.withColumn("cnpj", normalized_key))
        .groupBy("cnpj", *PARTNER_KEY_COLUMNS)
        .agg(F.bool_or(rule.is_foreign()).alias("is_foreign"))
        .groupBy("cnpj")
        .agg(
            F.count("*").alias("qtde_socios"),
            F.bool_or("is_foreign").alias("flag_socio_estrangeiro"),
        )
    )
    repaired_companies = companies.withColumns(
        {"cnpj": normalized_key, "cod_porte": repaired_size}
    )
    return flag_companies(summary, repaired_companies, rule)


def quarantine_unrepairable_keys(df: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Write the rows with an unrepairable key to ``path`` and return them."""
    unrepairable = df.filter(normalize_company_id(F.col("cnpj")).isNull())
    return VersionedTable(df.sparkSession, path, df.schema).replace(
        unrepairable, batch_id
    )


def draw_audit_sample(
    companies: DataFrame, partners: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of exactly ``ceil(n / one_in)`` companies per Gold flag combination.

    The companies with the lowest ID hashes are selected, so the sample is independent of input
    order and partitioning. Only the hash bands needed to fill the quota are sorted.
    """
    summary = summarize_partners(drop_null_keys(partners))
    profile = truncate_lineage(flag_companies(summary, companies, DEFAULT_RULE))
    hashed_profile = profile.withColumn("ticket", F.xxhash64(F.lit(seed), "cnpj"))
    band = F.shiftright("ticket", 64 - _SAMPLE_BAND_BITS)
    quota = F.expr(f"(group_total + {one_in - 1}) DIV {one_in}")
    return (
        with_band_offsets(hashed_profile, ["flag_socio_estrangeiro", "doc_alvo"], band)
        .filter(F.col("before_band") < quota)
        .withColumn("draw", running_total(["ticket", "cnpj"]))
        .filter(F.col("draw") <= quota)
        .selectExpr(*GOLD_SCHEMA.names, "group_total AS stratum_size")
    )


def foreign_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many companies the Gold foreign partner flag misses."""
    return audit_foreign_markers(read_table(spark, data_dir, "socios"))


def responsible_role_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies whose partners do not include the responsible person's role."""
    return find_role_gaps(*read_silver(spark, data_dir))


def gold_profile_repaired(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rule: ProfileRule = FOREIGN_BY_TYPE,
) -> DataFrame:
    """Quarantine rows with unrepairable keys and build the repaired Gold profile from the rest."""
    companies, partners = read_silver(spark, data_dir)
    root, batch_id = root or scratch_path(spark, "hopeless-keys"), new_batch_id()
    run_concurrently(
        spark,
        lambda: quarantine_unrepairable_keys(companies, f"{root}/companies", batch_id),
        lambda: quarantine_unrepairable_keys(partners, f"{root}/partners", batch_id),
    )
    return build_repaired_profile(companies, partners, rule)


def gold_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the profiled companies for manual review."""
    return draw_audit_sample(*read_silver(spark, data_dir))
