"""The Bronze job: ingest the raw lines of each delivered archive exactly once."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from firmlake.errors import CorruptArchiveError
from firmlake.functions.text import UTF_8
from firmlake.functions.times import month_bounds, utc_month
from firmlake.operators.timeline import collect_periods
from firmlake.plans.deliveries import record_ingestion_time
from firmlake.plans.lake import Lake
from firmlake.schemas import FILE_IDENTITY_SCHEMA, QUARANTINE_SCHEMA, layout
from firmlake.sources.archives import UnpackResult, unpack_archives, verify_archives
from firmlake.sources.landing import filter_delivery_archives, find_pending_archives
from firmlake.sources.register import read_table
from firmlake.sources.scratch import materialize, scratch_scope
from firmlake.sources.tables import PartitionedTable, checked_batch_id, new_batch_id

log = logging.getLogger(__name__)

MEMBER_LINES_SCHEMA = layout(
    file_path=StringType(),
    category=StringType(),
    member_no=IntegerType(),
    member_name=StringType(),
    line_no=LongType(),
    line=StringType(),
    batch_id=StringType(),
)


@dataclass(frozen=True)
class Ingested:
    """The result of one ingestion run. Corrupt archives are quarantined under ``batch_id``.

    ``pending`` counts archives deferred to the next batch because this one was already committed.
    """

    batch_id: str
    consumed: int
    broken: int
    refused: bool = False
    pending: int = 0

    def accepted(self, lake: Lake) -> "Ingested":
        """Return this result, or raise ``CorruptArchiveError`` if strict mode rejected the batch."""
        if self.refused:
            quarantine_path = lake.quarantine.path
            raise CorruptArchiveError(
                f"{self.broken} broken archives in batch {self.batch_id}; see {quarantine_path}"
            )
        return self


def ingest(
    lake: Lake,
    files: DataFrame,
    batch_id: str,
    *,
    strict: bool = False,
    encoding: str = UTF_8,
) -> Ingested:
    """Ingest the first file member of every archive that is not yet in the ledger, as one batch.

    A corrupt archive is skipped and left out of the ledger, so the next run retries it. With
    ``strict`` the whole batch is rejected: an incomplete delivery would otherwise overwrite Silver
    with a partial register.

    Bronze is written before the ledger. A run that fails between the two writes is retried under
    the same ``batch_id`` and overwrites its own partitions. A batch in the ledger is committed: a
    retry writes nothing, even if new archives have arrived.
    """
    pending = find_pending_archives(files, lake.ledger.read())
    if checked_batch_id(batch_id) in lake.ledger.partitions():
        return Ingested(batch_id, 0, 0, pending=pending.count())
    with scratch_scope(lake.spark):
        unpacked = unpack_archives(pending)
        if unpacked.broken:
            log.warning(
                "batch %s: %d broken archives quarantined", batch_id, unpacked.broken
            )
            quarantine(lake, unpacked.reports(), batch_id)
            if strict:
                return Ingested(batch_id, 0, unpacked.broken, refused=True)
        if unpacked.sound:
            _write_bronze_batch(lake, unpacked, batch_id, encoding)
    return Ingested(batch_id, unpacked.sound, unpacked.broken)


def _write_bronze_batch(
    lake: Lake, unpacked: UnpackResult, batch_id: str, encoding: str
) -> None:
    batch_id_column = F.lit(batch_id).alias("batch_id")
    now = datetime.now(UTC)
    lake.bronze.replace_partitions(
        unpacked.lines(encoding).select(
            F.col("file_path").alias("archive_name"),
            "category",
            batch_id_column,
            F.lit(now).alias("ingested_at"),
            "line_no",
            "line",
        )
    )
    record_ingestion_time(lake, batch_id, now)
    processed = unpacked.reports().filter("outcome != 'broken'")
    lake.ledger.replace_partitions(
        processed.select(*FILE_IDENTITY_SCHEMA.names, batch_id_column).hint("rebalance")
    )


def quarantine(lake: Lake, reports: DataFrame, batch_id: str) -> None:
    """Record corrupt archives and their errors in the quarantine table. Files are not moved."""
    corrupt_df = reports.filter("outcome = 'broken'").withColumn(
        "batch_id", F.lit(batch_id)
    )
    lake.quarantine.replace_partitions(
        corrupt_df.select(QUARANTINE_SCHEMA.names).hint("rebalance")
    )


def recover_all_members(lake: Lake, files: DataFrame, batch_id: str) -> DataFrame:
    """Ingest every file member of every archive, ignoring the ledger, and return the stored lines.

    Members after the first may not contain records, so the output goes to a separate Bronze table
    that Silver does not read. Corruption in any member quarantines the whole archive.
    """
    table = PartitionedTable(
        lake.spark,
        f"{lake.root}/bronze/members",
        MEMBER_LINES_SCHEMA,
        ["category", "batch_id"],
    )
    batch_id_column = F.lit(checked_batch_id(batch_id))
    with scratch_scope(lake.spark):
        unpacked = unpack_archives(filter_delivery_archives(files), all_members=True)
        if unpacked.broken:
            log.warning(
                "batch %s: %d broken archives quarantined", batch_id, unpacked.broken
            )
            quarantine(lake, unpacked.reports(), batch_id)
        lines = unpacked.lines().withColumn("batch_id", batch_id_column)
        table.replace_partitions(lines.select(MEMBER_LINES_SCHEMA.names))
    return table.read().filter(F.col("batch_id") == batch_id_column)


def ingest_deliveries_strictly(lake: Lake, files: DataFrame) -> DataFrame:
    """Ingest each month's archives as an all-or-nothing batch; summarize by month and category."""
    arrival_time = F.col("modified_at")
    archives = filter_delivery_archives(files).withColumn(
        "delivery_month", utc_month(arrival_time)
    )
    results = {}
    for month in collect_periods(archives, "delivery_month"):
        start, end = month_bounds(month)
        delivery = files.filter((arrival_time >= start) & (arrival_time < end))
        results[month] = ingest(lake, delivery, new_batch_id(end), strict=True)
    committed_months = [
        month for month, result in results.items() if not result.refused
    ]
    in_current_run = F.col("batch_id").isin(
        [result.batch_id for result in results.values()]
    )
    corrupt_df = (
        lake.quarantine.read().filter(in_current_run).select("file_path", "error_text")
    )
    lines_by_archive = (
        lake.bronze.read()
        .filter(in_current_run)
        .groupBy(F.col("archive_name").alias("file_path"))
    )
    return (
        archives.join(corrupt_df, "file_path", "left")
        .join(lines_by_archive.count(), "file_path", "left")
        .groupBy("delivery_month", "category")
        .agg(
            F.count("*").alias("archives"),
            F.count("error_text").alias("broken_archives"),
            F.col("delivery_month").isin(committed_months).alias("is_committed"),
            F.expr("coalesce(sum(count), 0) AS lines_landed"),
        )
    )


def ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives pending for the next run: new, modified or previously failed."""
    files = read_table(spark, data_dir, "landing_files")
    pending = find_pending_archives(
        files, read_table(spark, data_dir, "processed_archives")
    )
    return pending.select("file_path", "category", "file_size", "modified_at")


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lines of the first file member of every valid delivery archive."""
    lines = unpack_archives(
        filter_delivery_archives(read_table(spark, data_dir, "landing_files"))
    ).lines()
    return lines.select("file_path", "category", "member_name", "line_no", "line")


def archive_extract_all_members(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Extract the lines of every file member, including those that a normal run ignores."""
    files = read_table(spark, data_dir, "landing_files")
    return recover_all_members(Lake(spark, root), files, new_batch_id()).drop(
        "batch_id"
    )


def archive_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Verify every delivery archive, quarantine the corrupt ones, and report on each."""
    reports = materialize(
        verify_archives(
            filter_delivery_archives(read_table(spark, data_dir, "landing_files"))
        )
    )
    quarantine(Lake(spark, root), reports, new_batch_id())
    return reports.drop("file_size", "modified_at")


def bronze_land(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the archives and return the category and Bronze line count of each."""
    lake = Lake(spark, root)
    ingest(lake, read_table(spark, data_dir, "landing_files"), new_batch_id())
    lines_by_archive = lake.bronze.read().groupBy("category", "archive_name")
    return lines_by_archive.agg(F.count("*").alias("lines_landed"))


def bronze_ingest_strict(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the monthly deliveries into an empty lake, rejecting any with a corrupt archive."""
    files = read_table(spark, data_dir, "landing_files")
    return ingest_deliveries_strictly(Lake(spark, root), files)
