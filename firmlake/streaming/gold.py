"""Streaming Gold updates from partner records, and alerts for new partners at target companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StringType

from firmlake.operators.companies import build_company_facts, drop_null_keys
from firmlake.operators.multiset import repeat_rows
from firmlake.operators.profile import DEFAULT_RULE, ProfileRule, summarize_partners
from firmlake.operators.skew import salted_join
from firmlake.schemas import GOLD_SCHEMA, PARTNER_SCHEMA, PARTNER_CATEGORY, layout
from firmlake.sources.delimited import decode, record_lines
from firmlake.sources.scratch import intermediate_path, materialize, scratch_scope
from firmlake.sources.tables import IncrementalTable
from firmlake.streaming.job import StreamJob, format_micro_batch_id
from firmlake.streaming.lookup import BucketedTable, Touched, with_bucket

ALERT_SCHEMA = layout(
    cnpj=StringType(), documento_socio=StringType(), known_partner_rows=LongType()
)

_STORED_ALERT_SCHEMA = layout(ALERT_SCHEMA, bucket=IntegerType())
_PARTNERSHIP_KEY = ["cnpj", "documento_socio"]
_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class GoldProfile(StreamJob):
    """Keeps Gold equal to the batch profile of the static ``companies`` and all partners so far.

    The RocksDB state store holds one count and flag per company off-heap. Each micro-batch looks up
    the size codes of the affected companies and writes new Gold rows only for those companies.
    """

    def __init__(
        self,
        root: str,
        companies: DataFrame,
        rule: ProfileRule = DEFAULT_RULE,
        state_partitions: int | None = None,
    ):
        super().__init__(companies.sparkSession, root, state_partitions)
        size_groups = drop_null_keys(companies).groupBy(
            "cnpj", rule.has_target_size().alias("has_target_size")
        )
        self._sizes = BucketedTable(size_groups.count(), companies)
        self._rule = rule
        self._table = IncrementalTable(
            self.spark, f"{root}/gold", GOLD_SCHEMA, _latest_profiles
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        summaries = summarize_partners(stream_df, self._rule)
        return summaries.writeStream.outputMode("update").foreachBatch(self.apply)

    def session_settings(self) -> dict[str, str]:
        return super().session_settings() | _ROCKSDB_CONFIG

    def apply(self, summaries: DataFrame, epoch_id: int) -> None:
        with scratch_scope(self.spark):
            self._table.apply(
                self.profiles(_stored(summaries, self.spark)),
                format_micro_batch_id(epoch_id),
            )

    def profiles(self, summaries: DataFrame) -> DataFrame:
        """Build the Gold rows for the given partner summaries."""
        joined_df = summaries.join(
            self._sizes.rows_of(Touched.by(summaries)), "cnpj", "left"
        )
        is_target = (
            F.col("has_target_size").eqNullSafe(True) & self._rule.has_enough_partners()
        )
        flagged_df = joined_df.withColumn("doc_alvo", is_target).fillna({"count": 1})
        return repeat_rows(flagged_df.select(*GOLD_SCHEMA.names, "count"), "count")

    def read(self) -> DataFrame:
        return self._table.read()


def _stored(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize a micro-batch in the job's session, as a stateful query's session disables AQE."""
    path = intermediate_path(spark)
    batch_df.write.parquet(path)
    return spark.read.schema(batch_df.schema).parquet(path)


def _latest_profiles(rows: DataFrame) -> DataFrame:
    """Return all rows from each company's latest micro-batch. The struct join key is null-safe."""
    rows = rows.selectExpr("*", "struct(cnpj) AS company", "bigint(increment) AS epoch")
    latest_epochs = rows.groupBy("company").agg(F.max("epoch").alias("latest"))
    return salted_join(rows, latest_epochs, "company").filter("epoch = latest")


class NewPartnershipAlerts(StreamJob):
    """Alerts once for each partnership at a target company that is in Bronze but not in Silver.

    The alert table is the job's only state: each micro-batch is deduplicated against earlier alerts.
    Every ``compact_after`` micro-batches the table is compacted and sorted by bucket, so that
    lookups can skip data for unrelated companies.
    """

    def __init__(
        self,
        root: str,
        companies: DataFrame,
        partners: DataFrame,
        rule: ProfileRule = DEFAULT_RULE,
        compact_after: int = 20,
    ):
        super().__init__(companies.sparkSession, root)
        self._alerts = IncrementalTable(
            self.spark,
            f"{root}/alerts",
            _STORED_ALERT_SCHEMA,
            _sort_by_bucket,
            compact_after,
        )
        # Build the lookup tables from Silver once, instead of once per micro-batch.
        facts = build_company_facts(companies, partners, rule).filter("is_target")
        targets = materialize(
            facts.selectExpr("cnpj", "qtde_socios AS known_partner_rows")
        )
        known_partnerships = salted_join(
            partners.select(_PARTNERSHIP_KEY), targets, "cnpj", "left_semi"
        )
        self._targets = BucketedTable(targets, targets)
        self._known = BucketedTable(known_partnerships.distinct(), partners)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        records = decode(record_lines(stream_df, PARTNER_CATEGORY), PARTNER_SCHEMA)
        return (
            records.select(_PARTNERSHIP_KEY)
            .dropna()
            .writeStream.foreachBatch(self.apply)
        )

    def apply(self, partnerships: DataFrame, epoch_id: int) -> None:
        micro_batch_id = format_micro_batch_id(epoch_id)
        with scratch_scope(self.spark):
            distinct_partnerships = _stored(partnerships.distinct(), self.spark)
            self._alerts.apply(
                with_bucket(self.alerts_for(distinct_partnerships, micro_batch_id)),
                micro_batch_id,
            )

    def alerts_for(self, partnerships: DataFrame, micro_batch_id: str) -> DataFrame:
        """Filter distinct partnerships to those new at a target company as of this micro-batch."""
        batch_keys = Touched.by(partnerships)
        known_partnerships = self._known.rows_of(batch_keys).union(
            self.raised_before(micro_batch_id, batch_keys)
        )
        target_partnerships = salted_join(
            partnerships, self._targets.rows_of(batch_keys), "cnpj"
        )
        return target_partnerships.join(
            known_partnerships, _PARTNERSHIP_KEY, "left_anti"
        )

    def raised_before(self, micro_batch_id: str, batch_keys: Touched) -> DataFrame:
        """Return the affected companies' partnerships that earlier micro-batches alerted on."""
        previous_alerts = self._alerts.unmerged().filter(
            F.col("increment") < micro_batch_id
        )
        return batch_keys.among_sorted(previous_alerts).select(_PARTNERSHIP_KEY)

    def read(self) -> DataFrame:
        return self._alerts.unmerged().select(ALERT_SCHEMA.names)


def _sort_by_bucket(alerts: DataFrame) -> DataFrame:
    """Sort by bucket and the full partnership key, so a skewed company can span several files."""
    return alerts.orderBy("bucket", *_PARTNERSHIP_KEY)
