"""Gold history: backfill past runs, or update a stored Gold table incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from firmlake.errors import BatchConflictError
from firmlake.operators.multiset import repeat_rows
from firmlake.operators.profile import (
    DEFAULT_RULE,
    ProfileRule,
    build_company_profile,
    flag_targets,
    summarize_partners,
)
from firmlake.operators.timeline import Timeline
from firmlake.schemas import GOLD_SCHEMA, layout
from firmlake.sources.literals import create_empty_df
from firmlake.sources.register import read_versions
from firmlake.sources.scratch import scratch_path
from firmlake.sources.tables import IncrementalTable, PartitionedTable

GOLD_HISTORY_SCHEMA = StructType([StructField("batch_id", StringType()), *GOLD_SCHEMA])
GOLD_CHANGES_SCHEMA = layout(GOLD_SCHEMA, row_delta=LongType())


class SilverHistory:
    """Version history of both Silver tables. A run that missed a load uses the previous version."""

    def __init__(self, companies: DataFrame, partners: DataFrame):
        self.companies = companies
        self.partners = partners
        self.company_loads = Timeline.of(companies)
        self.partner_loads = Timeline.of(partners)
        self.runs = self.company_loads | self.partner_loads

    def gold_at(self, batch_id: str, rule: ProfileRule = DEFAULT_RULE) -> DataFrame:
        """Compute Gold as of the run ``batch_id``."""
        companies = self.company_loads.version(self.companies, batch_id)
        return build_company_profile(
            companies, self.partner_loads.version(self.partners, batch_id), rule
        )

    def gold_of(self, runs: Timeline, rule: ProfileRule = DEFAULT_RULE) -> DataFrame:
        """Compute Gold for multiple runs in one plan, aggregating each partner version once."""
        summaries = summarize_partners(self.partners, rule, within=["batch_id"])
        return flag_targets(
            self.partner_loads.carried_to(runs, summaries),
            self.company_loads.carried_to(runs, self.companies),
            rule,
            within=["batch_id"],
        )


def backfill(
    history: SilverHistory, path: str, batch_ids: Sequence[str] | None = None
) -> DataFrame:
    """Recompute the given runs (all by default) into the Gold history table at ``path``.

    The table is partitioned by ``batch_id``, so a rerun overwrites only its own partition.
    """
    table = PartitionedTable(
        history.companies.sparkSession, path, GOLD_HISTORY_SCHEMA, ["batch_id"]
    )
    runs = history.runs if batch_ids is None else Timeline(sorted(set(batch_ids)))
    table.replace_named_partitions(history.gold_of(runs), runs.batch_ids)
    return table.read()


class IncrementalGold:
    """Gold stored as a changelog, so that each run writes only the rows that changed.

    Gold has no primary key, since duplicate companies produce duplicate rows. Each change is
    therefore a distinct row with a signed ``row_delta``, the number of copies added or removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = IncrementalTable(spark, path, GOLD_CHANGES_SCHEMA, _net_changes)

    def update(self, gold: DataFrame, batch_id: str) -> DataFrame:
        """Diff ``gold`` against the stored table, then commit and return the changes.

        Idempotent: for an already committed run, this only returns its stored changes.
        """
        committed_ids = self._table.increments()
        if batch_id not in committed_ids:
            if committed_ids and batch_id < committed_ids[-1]:
                raise BatchConflictError(
                    f"Gold is already at run {committed_ids[-1]}, after {batch_id}"
                )
            additions = gold.selectExpr(*GOLD_SCHEMA.names, "1L AS row_delta")
            retractions = self._table.unmerged().selectExpr(
                *GOLD_SCHEMA.names, "-row_delta AS row_delta"
            )
            self._table.apply(
                _net_changes(additions.unionByName(retractions)), batch_id
            )
        return self._table.read_increment(batch_id)

    def read(self) -> DataFrame:
        """Return the Gold rows as of the last committed run."""
        return repeat_rows(self._table.read(), "row_delta")


def _net_changes(changes: DataFrame) -> DataFrame:
    net_deltas = changes.groupBy(GOLD_SCHEMA.names).agg(
        F.sum("row_delta").alias("row_delta")
    )
    return net_deltas.filter("row_delta != 0")


def gold_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill Gold for every past run, using the Silver versions as of that run."""
    history = SilverHistory(*read_versions(spark, data_dir))
    return backfill(history, root or scratch_path(spark, "gold-history"))


def gold_incremental_update(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write Gold for the previous run, update it to the latest run, and return the changes."""
    history = SilverHistory(*read_versions(spark, data_dir))
    gold = IncrementalGold(spark, root or scratch_path(spark, "gold"))
    changes = create_empty_df(spark, GOLD_CHANGES_SCHEMA)
    for batch_id in history.runs.batch_ids[-2:]:
        changes = gold.update(history.gold_at(batch_id), batch_id)
    return changes
