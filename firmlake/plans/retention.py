"""Data retention: expire old Bronze batches and superseded Silver versions.

:func:`plan_retention` identifies expired data in any lake. The library only deletes data from a
lake it has just created; for any other, delete the plan's expired paths with your storage tools.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from firmlake.plans.deliveries import (
    delivery_of,
    get_ingestion_times,
    to_epoch_micros,
    get_latest_delivery,
)
from firmlake.plans.lake import SILVER_NAMES, Lake
from firmlake.plans.snapshots import import_versions
from firmlake.schemas import layout
from firmlake.session import run_concurrently
from firmlake.sources.literals import create_literal_df
from firmlake.sources.register import read_table, read_versions
from firmlake.sources.scratch import TemporaryFolder, materialize

_DECISION_SCHEMA = layout(
    table_name=StringType(), batch_id=StringType(), is_kept=BooleanType()
)


@dataclass(frozen=True)
class Retention:
    """Retention cutoffs. Silver supports time travel back to ``silver_from``. Bronze retains data
    ingested at or after ``bronze_from``, plus the latest delivery, which the next run may need.
    """

    silver_from: str = "20241101_000000"
    bronze_from: datetime = datetime(2025, 5, 1, tzinfo=UTC)


class RetentionDecision(NamedTuple):
    """Whether a batch or version is retained. If not, its ``paths`` must be deleted in order."""

    table_name: str
    batch_id: str
    is_kept: bool
    paths: list[str]


def plan_retention(lake: Lake, retention: Retention) -> list[RetentionDecision]:
    """Decide which Bronze batches and Silver versions to retain, never splitting a delivery."""
    decisions = []
    for category in lake.bronze.partitions():
        ingestion_times = get_ingestion_times(lake, category)
        recent_batches = [
            batch
            for batch in ingestion_times
            if ingestion_times[batch] >= to_epoch_micros(retention.bronze_from)
        ]
        retained_deliveries = {
            get_latest_delivery(ingestion_times),
            *map(delivery_of, recent_batches),
        }
        for batch in sorted(ingestion_times):
            path = f"{lake.bronze.path}/category={category}/batch_id={batch}"
            is_kept = delivery_of(batch) in retained_deliveries
            decisions.append(
                RetentionDecision(f"bronze_{category}", batch, is_kept, [path])
            )
    for category, table in lake.silver.items():
        required_versions = {table.current(), table.as_of(retention.silver_from)}
        for version in dict.fromkeys(table.history()):
            is_kept = (
                version in required_versions or version.batch_id > retention.silver_from
            )
            paths = table.stored_paths(version)
            decisions.append(
                RetentionDecision(
                    SILVER_NAMES[category], version.batch_id, is_kept, paths
                )
            )
    return decisions


def count_stored_rows(lake: Lake, name: str) -> DataFrame:
    """Count stored rows per ``table_name`` and ``batch_id``, aliasing the count as ``name``."""
    table_dfs = [
        lake.bronze.read().selectExpr("'bronze_' || category AS table_name", "batch_id")
    ]
    for category, table in lake.silver.items():
        for version in dict.fromkeys(table.history()):
            label_columns = F.lit(SILVER_NAMES[category]), F.lit(version.batch_id)
            table_dfs.append(table.read(version).select(*label_columns))
    combined = reduce(lambda acc, df: acc.union(df), table_dfs)
    return combined.groupBy("table_name", "batch_id").agg(F.count("*").alias(name))


def lake_retention(
    spark: SparkSession, data_dir: str, retention: Retention = Retention()
) -> DataFrame:
    """Load the history into a new lake, delete expired data, and count rows before and after."""
    temp_dir = TemporaryFolder(spark, "retention")
    lake, (companies, partners) = Lake(spark, temp_dir.path), read_versions(
        spark, data_dir
    )
    run_concurrently(
        spark,
        lambda: lake.bronze.replace_partitions(
            read_table(spark, data_dir, "bronze_lines")
        ),
        lambda: import_versions(companies, lake.companies.path),
        lambda: import_versions(partners, lake.partners.path),
    )
    counts_before = materialize(count_stored_rows(lake, "rows_before"))
    plan = plan_retention(lake, retention)
    for path in (
        path for decision in plan if not decision.is_kept for path in decision.paths
    ):
        temp_dir.remove(path)
    return (
        create_literal_df(spark, [decision[:3] for decision in plan], _DECISION_SCHEMA)
        .join(counts_before, ["table_name", "batch_id"])
        .join(count_stored_rows(lake, "rows_after"), ["table_name", "batch_id"], "left")
        .fillna({"rows_after": 0})
    )
