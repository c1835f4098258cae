"""SCD Type 2 company history table, with one row per company and validity period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from firmlake.errors import BatchConflictError
from firmlake.operators.companies import (
    max_company_row,
    drop_null_keys,
    deduplicate_by_cnpj,
)
from firmlake.operators.timeline import Timeline
from firmlake.schemas import COMPANY_SCHEMA, COMPANY_VALUE_COLUMNS, layout
from firmlake.sources.register import read_table
from firmlake.sources.scratch import scratch_path
from firmlake.sources.tables import VersionedTable

COMPANY_PERIODS_SCHEMA = layout(
    COMPANY_SCHEMA,
    valid_from=StringType(),
    valid_to=StringType(),
    is_current=BooleanType(),
)


class CompanyHistory:
    """SCD Type 2 table with periods from batch ``valid_from`` to batch ``valid_to`` (exclusive).

    A period closes when the company changes or is absent. A company's periods never overlap.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, COMPANY_PERIODS_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read_or_empty()

    def as_of(self, batch_id: str) -> DataFrame:
        """Return the company snapshot as of ``batch_id``."""
        is_unexpired = F.col("is_current") | (F.col("valid_to") > batch_id)
        periods = self.read().filter((F.col("valid_from") <= batch_id) & is_unexpired)
        return periods.select(COMPANY_SCHEMA.names)

    def rebuild(self, versions: DataFrame, timeline: Timeline) -> None:
        """Rebuild the history from the versions in ``timeline`` in a single pass."""
        snapshots = versions.filter(F.col("batch_id").isin(list(timeline.batch_ids)))
        intervals = timeline.stretches(
            deduplicate_by_cnpj(snapshots, ["batch_id"]), COMPANY_SCHEMA.names
        )
        valid_to = timeline.batch_at(F.col("last") + 1)
        periods = intervals.select(
            *COMPANY_SCHEMA.names,
            timeline.batch_at(F.col("first")).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
        self._table.replace(periods, timeline.batch_ids[-1])

    def merge(self, companies: DataFrame, batch_id: str) -> None:
        """Merge the next batch, closing and opening periods. Repeating the latest batch is a no-op.

        Only open periods are shuffled; closed periods are copied unchanged.
        """
        latest = self._table.current()
        if latest and batch_id == latest.batch_id:
            return
        if latest and batch_id < latest.batch_id:
            raise BatchConflictError(
                f"the history is already at {latest.batch_id}, after {batch_id}"
            )
        existing = self.read()
        combined = existing.filter("is_current").unionByName(
            drop_null_keys(companies), allowMissingColumns=True
        )
        is_existing = F.col("is_current").isNotNull()
        pairs = combined.groupBy("cnpj").agg(
            max_company_row(is_existing).alias("old"),
            max_company_row(~is_existing).alias("new"),
            F.max("valid_from").alias("since"),
        )
        changed_at = F.when(~F.col("old").eqNullSafe(F.col("new")), batch_id)
        periods = (
            pairs.withColumn("changed_at", changed_at)
            .selectExpr(
                "cnpj",
                """stack(2, old, since, changed_at, new, changed_at, NULL)
                   AS (row, valid_from, valid_to)""",
            )
            .filter("row IS NOT NULL AND valid_from IS NOT NULL")
            .selectExpr(
                "cnpj",
                *(f"row.{name}" for name in COMPANY_VALUE_COLUMNS),
                "valid_from",
                "valid_to",
                "valid_to IS NULL AS is_current",
            )
        )
        self._table.replace(
            existing.filter("NOT is_current").unionByName(periods), batch_id
        )


def company_history_intervals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the history table from earlier batches, merge the latest batch, and return it."""
    versions = read_table(spark, data_dir, "empresa_versions")
    timeline = Timeline.of(versions)
    history = CompanyHistory(spark, root or scratch_path(spark, "company-history"))
    if len(timeline) > 1:
        history.rebuild(versions, Timeline(timeline.batch_ids[:-1]))
    if timeline:
        history.merge(timeline.version(versions), timeline.batch_ids[-1])
    return history.read()
