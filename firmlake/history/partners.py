"""Partner history, keyed by document number and name. Roles and duplicate rows are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.companies import filter_identified_partners
from firmlake.operators.timeline import Timeline
from firmlake.schemas import PARTNER_KEY_COLUMNS
from firmlake.sources.register import read_table

_MEMBERSHIP_KEY = ["cnpj", *PARTNER_KEY_COLUMNS]


def compute_tenures(versions: DataFrame) -> DataFrame:
    """Return each partner's contiguous batch ranges per company. Rejoining starts a new tenure."""
    timeline = Timeline.of(versions)
    first, last = F.col("first"), F.col("last")
    return timeline.stretches(
        filter_identified_partners(versions), _MEMBERSHIP_KEY
    ).select(
        *_MEMBERSHIP_KEY,
        timeline.batch_at(first).alias("first_batch_id"),
        timeline.batch_at(last).alias("last_batch_id"),
        (last - first + 1).cast("bigint").alias("version_count"),
        (last == len(timeline) - 1).alias("is_current"),
    )


def compute_turnover(versions: DataFrame) -> DataFrame:
    """Count partner changes between consecutive batches for companies with partners in both.

    Unchanged companies are omitted. ``changed_hands`` means that every partner was replaced.
    """
    timeline = Timeline.of(versions)
    transitions = timeline.presence(
        filter_identified_partners(versions), _MEMBERSHIP_KEY
    ).selectExpr(
        "cnpj",
        "seen",
        "explode(array_union(seen, transform(seen, place -> place + 1))) AS step",
    )
    return (
        transitions.selectExpr(
            "cnpj",
            "step",
            "array_contains(seen, step - 1) AS was_in",
            "array_contains(seen, step) AS is_in",
        )
        .groupBy("step", "cnpj")
        .agg(
            F.expr("count_if(NOT was_in) AS partners_joined"),
            F.expr("count_if(NOT is_in) AS partners_left"),
            F.expr("count_if(was_in AND is_in) AS partners_stayed"),
        )
        .filter("partners_joined + partners_left > 0")
        .filter("partners_stayed + least(partners_joined, partners_left) > 0")
        .select(timeline.batch_at(F.col("step")).alias("batch_id"), "*")
        .withColumn("changed_hands", F.col("partners_stayed") == 0)
        .drop("step")
    )


def partner_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each partner joined and left each company."""
    return compute_tenures(read_table(spark, data_dir, "socio_versions"))


def partner_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies whose partners changed between batches."""
    return compute_turnover(read_table(spark, data_dir, "socio_versions"))
