"""Company changes between batches: change feed, size code transitions and cohort survival."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.operators.companies import max_company_row, drop_null_keys
from firmlake.operators.timeline import Timeline
from firmlake.schemas import COMPANY_VALUE_COLUMNS
from firmlake.sources.register import read_table


def pair_consecutive_versions(versions: DataFrame) -> DataFrame:
    """Pair each company's ``old`` and ``new`` values by the later ``batch_id``; null if absent."""
    is_later = F.col("is_later")
    return (
        Timeline.of(versions)
        .steps(drop_null_keys(versions))
        .groupBy("batch_id", "cnpj")
        .agg(
            max_company_row(~is_later).alias("old"),
            max_company_row(is_later).alias("new"),
        )
    )


def build_change_feed(versions: DataFrame) -> DataFrame:
    """Return the companies 'inserted', 'deleted' or 'updated' per batch, with the changed columns.

    Rows hold the new values, or the last known values for a deleted company.
    """
    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in COMPANY_VALUE_COLUMNS
    )
    changes = pair_consecutive_versions(versions).filter("NOT old <=> new")
    return changes.selectExpr(
        "batch_id",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_kind""",
        f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        "cnpj",
        *(f"coalesce(new, old).{name} AS {name}" for name in COMPANY_VALUE_COLUMNS),
    )


def count_size_transitions(versions: DataFrame) -> DataFrame:
    """Count size code transitions between consecutive batches for companies present in both."""
    transitions = (
        pair_consecutive_versions(versions)
        .filter("old IS NOT NULL AND new IS NOT NULL")
        .selectExpr("cnpj", "old.cod_porte AS from_code", "new.cod_porte AS to_code")
        .groupBy("from_code", "to_code")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("cnpj").alias("companies"),
        )
    )
    from_code_total = F.sum("step_count").over(Window.partitionBy("from_code"))
    return transitions.withColumn(
        "share_of_from", F.col("step_count") / from_code_total
    )


def compute_cohort_survival(versions: DataFrame) -> DataFrame:
    """Count the companies present, and continuously present, per first-seen cohort and batch."""
    timeline = Timeline.of(versions)
    presence_counts = (
        timeline.presence(drop_null_keys(versions), ["cnpj"]).groupBy("seen").count()
    )
    cohort_batches = presence_counts.selectExpr(
        "*",
        "seen[0] AS cohort",
        f"explode(sequence(seen[0], {len(timeline) - 1})) AS place",
    )
    return (
        cohort_batches.groupBy(
            timeline.batch_at(F.col("cohort")).alias("cohort_batch_id"),
            timeline.batch_at(F.col("place")).alias("batch_id"),
        )
        .agg(
            F.expr("sum(count) AS cohort_size"),
            F.expr(
                "sum(IF(array_contains(seen, place), count, 0)) AS companies_present"
            ),
            F.expr(
                "sum(IF(get(seen, place - cohort) = place, count, 0)) AS companies_unbroken"
            ),
        )
        .withColumn("survival_rate", F.expr("companies_present / cohort_size"))
    )


def company_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed from the full snapshots of the company table."""
    return build_change_feed(read_table(spark, data_dir, "empresa_versions"))


def size_code_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count company size code transitions between consecutive batches."""
    return count_size_transitions(read_table(spark, data_dir, "empresa_versions"))


def company_cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each batch's new companies remain in later batches."""
    return compute_cohort_survival(read_table(spark, data_dir, "empresa_versions"))
