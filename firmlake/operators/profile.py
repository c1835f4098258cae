"""Build the Gold company profile: the partner count, foreign partner flag and target flag for each
company."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import left_join_to_many
from firmlake.schemas import GOLD_SCHEMA


@dataclass(frozen=True)
class ProfileRule:
    """Criteria for foreign partners and target companies. Values must match exactly, untrimmed."""

    foreign_column: str = "codigo_qualificacao_socio"
    foreign_marker: str | int = "foreign"
    size_code: str = "03"
    partner_threshold: int = 1

    def is_foreign(self) -> Column:
        """Return whether a partner is foreign; never null."""
        return F.col(self.foreign_column).eqNullSafe(self.foreign_marker)

    def has_target_size(self) -> Column:
        """Return whether a company has the target size code; never null."""
        return F.col("cod_porte").eqNullSafe(self.size_code)

    def has_enough_partners(self, count_column: str = "qtde_socios") -> Column:
        """Return whether the partner count exceeds the threshold, treating null as zero."""
        return F.coalesce(count_column, F.lit(0)) > self.partner_threshold

    def is_target(self) -> Column:
        """Return whether ``cod_porte`` and ``qtde_socios`` both meet the criteria; never null."""
        return self.has_target_size() & self.has_enough_partners()


DEFAULT_RULE = ProfileRule()


def summarize_partners(
    partners: DataFrame, rule: ProfileRule = DEFAULT_RULE, within: Sequence[str] = ()
) -> DataFrame:
    """Count partner rows per ``cnpj`` and flag whether any partner is foreign.

    Null keys and duplicate rows are included. Both aggregates combine on the map side, so even a
    very large cooperative shuffles only one row per task.
    """
    return partners.groupBy(*within, "cnpj").agg(
        F.count("*").alias("qtde_socios"),
        F.bool_or(rule.is_foreign()).alias("flag_socio_estrangeiro"),
    )


def join_companies(
    summary: DataFrame, companies: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Left join partner summaries to companies on ``cnpj`` and the ``within`` columns.

    Summaries without a matching company are kept, companies without partners are omitted, and
    duplicate company keys duplicate the summary row.
    """
    return left_join_to_many(summary, companies, "cnpj", within)


def flag_targets(
    summary: DataFrame,
    companies: DataFrame,
    rule: ProfileRule = DEFAULT_RULE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the target flag to partner summaries and select the Gold columns."""
    company_sizes = companies.select(*within, "cnpj", "cod_porte")
    flagged = join_companies(summary, company_sizes, within).withColumn(
        "doc_alvo", rule.is_target()
    )
    return flagged.select(*within, *GOLD_SCHEMA.names)


def build_company_profile(
    companies: DataFrame, partners: DataFrame, rule: ProfileRule = DEFAULT_RULE
) -> DataFrame:
    """Build the Gold profile from the two Silver tables. Partners are counted before the join, so
    duplicate company rows never inflate a count."""
    return flag_targets(summarize_partners(partners, rule), companies, rule)
