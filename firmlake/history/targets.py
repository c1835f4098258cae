"""Changes in company target status between pipeline runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.companies import drop_null_keys
from firmlake.operators.profile import DEFAULT_RULE, ProfileRule
from firmlake.plans.gold_history import SilverHistory
from firmlake.sources.register import read_versions


def compute_status_changes(
    silver: SilverHistory, rule: ProfileRule = DEFAULT_RULE
) -> DataFrame:
    """Return the companies that 'entered' or 'left' the target list in each run.

    The cause is 'size', 'partners' or 'both'. The two tables are projected to the rule's inputs per
    company and run, then unioned, so a single aggregation replaces the joins.
    """
    size_matches = silver.companies.filter(rule.has_target_size())
    rule_inputs = silver.company_loads.carried_to(
        silver.runs,
        size_matches.selectExpr(
            "batch_id", "cnpj", "true AS has_size", "0 AS partners"
        ),
    ).unionByName(
        silver.partner_loads.carried_to(
            silver.runs,
            silver.partners.selectExpr(
                "batch_id", "cnpj", "false AS has_size", "1 AS partners"
            ),
        )
    )
    return (
        silver.runs.steps(drop_null_keys(rule_inputs))
        .groupBy("batch_id", "cnpj")
        .agg(
            F.expr("bool_or(has_size AND NOT is_later) AS had_size"),
            F.expr("bool_or(has_size AND is_later) AS has_size"),
            F.expr("sum(IF(is_later, 0, partners)) AS earlier_partners"),
            F.expr("sum(IF(is_later, partners, 0)) AS qtde_socios"),
        )
        .withColumns(
            {
                "had_partners": rule.has_enough_partners("earlier_partners"),
                "has_partners": rule.has_enough_partners(),
            }
        )
        .filter("(had_size AND had_partners) != (has_size AND has_partners)")
        .selectExpr(
            "batch_id",
            "cnpj",
            "IF(has_size AND has_partners, 'entered', 'left') AS movement",
            """CASE WHEN had_size = has_size THEN 'partners'
                    WHEN had_partners = has_partners THEN 'size' ELSE 'both' END AS cause""",
            "qtde_socios",
        )
    )


def target_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that entered or left the target list, with the cause of each change."""
    return compute_status_changes(SilverHistory(*read_versions(spark, data_dir)))
